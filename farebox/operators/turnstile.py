"""Turnstile counters: parsing, station names, audit rows, deltas and the normalized model.

A device is ``(control_area, unit, scp)``. Its readings are cumulative entry and exit
counters; net counts come from the difference to the device's previous reading.

Scale notes:

- Exact copies are removed by a hash aggregate that combines them before the shuffle;
  the preferred reading per device and time is then picked in the same device-day
  window order that the deltas use.
- Deltas are computed in per-device *day slices*: the window is partitioned by device
  and calendar day, so no single task ever holds a device's whole history, and the first
  reading of each slice takes its predecessor from a small table holding the last reading
  of every device-day. This keeps a device or station with an outsized share of rows
  from landing in one task.
- Dimensions (stations, devices) are small by nature; their dense ids come from a
  window over the distinct dimension rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import line_characters, normalize_station_text
from farebox.functions import reading_timestamp as reading_ts_expr
from farebox.schemas import DEVICE

# Largest plausible net count between two readings; larger deltas are counter spikes.
MAX_DELTA = 10_000

# Reading types in order of preference when a device reports twice at one time.
READING_TYPE_PRIORITY = ("REGULAR", "RECOVR AUD")


class MissingStation(ValueError):
    """Raised when a turnstile points at a station id absent from the stations table."""


def reading_timestamp(raw: DataFrame) -> DataFrame:
    """All raw columns plus ``reading_ts`` parsed from ``MM/DD/YYYY`` and ``HH:MM:SS`` text."""
    return raw.withColumn("reading_ts", reading_ts_expr("reading_date", "reading_time"))


def numbered_files(raw: DataFrame) -> DataFrame:
    """``source_file`` and ``_file``: the weekly files numbered in the order of their names.

    The least number of a group is found by hashing, while the least of texts would need all its
    rows sorted. There is one row per file, small enough to go to every executor.
    """
    return F.broadcast(raw.select("source_file").distinct().select(
        "source_file", F.row_number().over(Window.orderBy("source_file")).alias("_file")))


def station_name_map(raw: DataFrame, aliases: DataFrame | None = None) -> DataFrame:
    """One row per distinct non-null raw station text with its normalized ``station_name``.

    Spellings are merged by ``normalize_station_text``; a result equal to a normalized
    alias takes that alias's station name (the lowest when an alias has several). The
    map is built from distinct texts, so it is as small as the station vocabulary.
    """
    texts = raw.where(F.col("station").isNotNull()).select("station").distinct()
    norm = texts.withColumn("_norm", normalize_station_text("station"))
    if aliases is None:
        return norm.select("station", F.col("_norm").alias("station_name"))
    alias_map = (aliases.select(normalize_station_text("alias").alias("_norm"), "station_name")
                        .groupBy("_norm").agg(F.min("station_name").alias("_alias")))
    return (norm.join(alias_map, "_norm", "left")
                .select("station", F.coalesce("_alias", "_norm").alias("station_name")))


def audit_priority() -> F.Column:
    """Place of the row's reading type in READING_TYPE_PRIORITY; other types come last."""
    known = F.array(*[F.lit(t) for t in READING_TYPE_PRIORITY])
    pos = F.coalesce(F.array_position(known, F.col("reading_type")), F.lit(0))
    return F.when(pos == 0, F.lit(len(READING_TYPE_PRIORITY) + 1)).otherwise(pos)


def preference() -> F.Column:
    """Smallest for the reading that counts if a device has several at one time."""
    return F.struct(audit_priority().alias("priority"), F.col("entries").isNull().alias("no_entries"), "entries",
                    F.col("exits").isNull().alias("no_exits"), "exits", F.col("reading_type").isNotNull().alias("typed"), "reading_type")


def preferred_readings(readings: DataFrame) -> DataFrame:
    """One reading per device and time, with the day slice ``_day`` kept for the deltas.

    Exact copies are removed first by a hash aggregate, which combines them before the
    shuffle, so even a huge group of copies costs one row per task. The timestamp is
    parsed after that, on the distinct texts (the accepted formats map text to time one
    to one). The remaining rows are ordered within each device and day by time and
    preference, and the first row of every time wins; this partitioning and order are
    exactly what the delta window needs next, so no second shuffle or sort follows.
    """
    text_cols = [*DEVICE, "reading_date", "reading_time", "reading_type", "entries", "exits"]
    # Devices are never null; stating it keeps every consumer of these rows on one plan.
    known = F.col("control_area").isNotNull() & F.col("unit").isNotNull() & F.col("scp").isNotNull()
    distinct = readings.where(known).select(*text_cols).distinct()
    parsed = (distinct.withColumn("reading_ts", reading_ts_expr("reading_date", "reading_time"))
                      .where(F.col("reading_ts").isNotNull())
                      .withColumn("_day", F.col("reading_ts").cast("date")))
    order = Window.partitionBy(*DEVICE, "_day").orderBy(
        "reading_ts", audit_priority(), F.asc_nulls_last("entries"), F.asc_nulls_last("exits"),
        F.asc_nulls_first("reading_type"))
    first_of_time = F.lag("reading_ts").over(order)
    return (parsed.withColumn("_prev_time", first_of_time)
                  .where(F.col("_prev_time").isNull() | (F.col("_prev_time") != F.col("reading_ts")))
                  .select(*DEVICE, "reading_ts", "reading_type", "entries", "exits", "_day"))


def dedup_audit_rows(readings: DataFrame) -> DataFrame:
    """One reading per device and time.

    REGULAR beats RECOVR AUD, which beats any other type; then the lower entries wins,
    then the lower exits, nulls last. An audit row with a regular twin goes; a lone audit
    row stays; exact copies count once. Rows whose time does not parse are left out.
    """
    return preferred_readings(readings).drop("_day")


def with_previous_reading(readings: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Add ``previous_ts``, ``previous_entries`` and ``previous_exits`` of each device.

    ``key`` names the device columns (default ``control_area, unit, scp``; the readings
    table uses ``turnstile_id``). The window runs per device and day; the first reading of
    a day takes the last reading of the device's previous day with data from a carry table
    of one row per device-day. Given the output of ``preferred_readings``, the window
    reuses its partitioning and order. Keys are never null.
    """
    key = list(key or DEVICE)
    slice_key = [*key, "_day"]
    if "_day" not in readings.columns:
        readings = readings.withColumn("_day", F.col("reading_ts").cast("date"))
    w = Window.partitionBy(*slice_key).orderBy("reading_ts")
    point = F.struct(F.col("reading_ts").alias("ts"), F.col("entries").alias("e"),
                     F.col("exits").alias("x"))
    # Plain columns are looked up, since Spark would shuffle a struct built here beside them, and then
    # could not use the same shuffle for the carry table.
    before = F.struct(*[F.lag(c).over(w).alias(n) for c, n in (("reading_ts", "ts"), ("entries", "e"), ("exits", "x"))])
    r = (readings.withColumn("_prev", F.when(F.row_number().over(w) > 1, before))
                 .withColumn("_is_last", F.lead("reading_ts").over(w).isNull()))
    lasts = r.where("_is_last").select(*slice_key, point.alias("_last"))
    carry = lasts.select(
        *slice_key,
        F.lag("_last").over(Window.partitionBy(*key).orderBy("_day")).alias("_carry"))
    # Equal keys let the join take the rows as the window left them, without another shuffle.
    joined = r.join(carry, slice_key, "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    keep = [c for c in readings.columns if c != "_day"]
    return (joined.withColumn("_p", prev)
                  .select(*keep,
                          F.col("_p.ts").alias("previous_ts"),
                          F.col("_p.e").alias("previous_entries"),
                          F.col("_p.x").alias("previous_exits")))


def counter_deltas(readings: DataFrame, keep_previous: bool = False,
                   key: list[str] | None = None) -> DataFrame:
    """Net entries and exits since each device's previous reading.

    A first reading, or a null counter on either side, gives null. Nothing is filtered.
    """
    key = list(key or DEVICE)
    p = with_previous_reading(readings, key)
    out = (p.withColumn("net_entries", F.col("entries") - F.col("previous_entries"))
            .withColumn("net_exits", F.col("exits") - F.col("previous_exits")))
    cols = [*key, "reading_ts", "entries", "exits", "net_entries", "net_exits"]
    return out.select(*cols, "previous_ts") if keep_previous else out.select(*cols)


def counter_resets(deltas: DataFrame) -> DataFrame:
    """Flag negative deltas as counter resets and null them, entries and exits separately.

    The new counter value is never credited, since it would add the device's lifetime count.
    """
    out = deltas
    for c, flag in (("net_entries", "entry_reset"), ("net_exits", "exit_reset")):
        neg = F.coalesce(F.col(c) < 0, F.lit(False))
        out = out.withColumn(flag, neg).withColumn(c, F.when(~F.col(flag), F.col(c)))
    return out


def counter_spikes(resets: DataFrame, max_delta: int = MAX_DELTA) -> DataFrame:
    """Flag deltas above ``max_delta`` as spikes and null them; exactly ``max_delta`` stays."""
    out = resets
    for c, flag in (("net_entries", "entry_spike"), ("net_exits", "exit_spike")):
        big = F.coalesce(F.col(c) > max_delta, F.lit(False))
        out = out.withColumn(flag, big).withColumn(c, F.when(~F.col(flag), F.col(c)))
    return out


def valid_deltas(readings: DataFrame, max_delta: int = MAX_DELTA,
                 key: list[str] | None = None) -> DataFrame:
    """Deltas with resets and spikes removed, keeping ``previous_ts`` and all flags."""
    deltas = counter_deltas(readings, keep_previous=True, key=key)
    return counter_spikes(counter_resets(deltas), max_delta)


def stations_dim(name_map: DataFrame) -> DataFrame:
    """One row per normalized station name; ids 1, 2, 3 ... in byte order of the name."""
    names = name_map.select("station_name").distinct()
    return names.select(F.row_number().over(Window.orderBy("station_name")).cast("long").alias("id"),
                        "station_name")


def extend_stations_dim(existing: DataFrame, name_map: DataFrame) -> DataFrame:
    """Rows for names not yet in ``existing``, numbered after its largest id in name order."""
    new = name_map.select("station_name").distinct().join(existing, "station_name", "left_anti")
    top = existing.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    return new.select((top + F.row_number().over(Window.orderBy("station_name"))).cast("long")
                      .alias("id"), "station_name")


def number_devices(devices: DataFrame) -> DataFrame:
    """Add ids 1, 2, 3 ... in byte order of (control_area, unit, scp) to one row per device.

    Devices are numbered within their booth; only one count per booth meets in one task.
    """
    # Stating that booths are never null lets both uses of the devices share one plan.
    devices = devices.where(F.col("control_area").isNotNull())
    areas = devices.groupBy("control_area").agg(F.count(F.lit(1)).alias("_n"))
    before = areas.select("control_area", (F.sum("_n").over(Window.orderBy("control_area"))
                                           - F.col("_n")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("control_area").orderBy("unit", "scp"))
    return devices.join(before, "control_area").withColumn(
        "id", (F.col("_before") + within).cast("long")).drop("_before")


def turnstiles_dim(with_ts: DataFrame, name_map: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per device linked to the station of its latest reading with a station.

    At equal latest times the lowest normalized name wins. Device ids run 1, 2, 3 ... in
    byte order of (control_area, unit, scp). Per device and spelling only the latest time
    is kept first, so the ranking runs over a table as small as devices times spellings.
    """
    latest = (with_ts.where(F.col("reading_ts").isNotNull() & F.col("station").isNotNull())
                     .groupBy(*DEVICE, "station").agg(F.max("reading_ts").alias("_ts"))
                     .join(name_map, "station"))
    pick = Window.partitionBy(*DEVICE).orderBy(F.desc("_ts"), F.asc("station_name"))
    device_station = (latest.withColumn("_r", F.row_number().over(pick)).where("_r = 1")
                            .join(stations, "station_name")
                            .select(*DEVICE, F.col("id").alias("station_id")))
    return number_devices(device_station).select("id", *DEVICE, "station_id")


def check_turnstile_stations(turnstiles: DataFrame, stations: DataFrame) -> None:
    """Raise ``MissingStation`` unless every turnstile's station id exists in ``stations``."""
    orphans = turnstiles.join(stations.select(F.col("id").alias("station_id")), "station_id",
                              "left_anti").agg(F.count(F.lit(1))).collect()[0][0]
    if orphans:
        raise MissingStation(f"{orphans} turnstiles point at missing stations")


def readings_fact(dedup: DataFrame, turnstiles: DataFrame) -> DataFrame:
    """One parsed, deduplicated reading per turnstile and time, keyed by turnstile id."""
    keys = turnstiles.select(*DEVICE, F.col("id").alias("turnstile_id"))
    return dedup.join(keys, DEVICE).select("turnstile_id", "reading_ts", "reading_type",
                                           "entries", "exits")


def readings_by_id(raw: DataFrame, turnstiles: DataFrame) -> DataFrame:
    """The rows of ``readings_fact`` from raw readings and stored turnstiles.

    Devices are replaced by their ids first, so their texts are not shuffled. Copies and other readings of
    one time are combined before the only shuffle; the order by days that deltas need is not made here.
    """
    keys = turnstiles.select(*DEVICE, F.col("id").alias("turnstile_id"))
    timed = reading_timestamp(raw).where(F.col("reading_ts").isNotNull()).join(keys, DEVICE)
    return timed.groupBy("turnstile_id", "reading_ts").agg(F.min(preference()).alias("_best")).select(
        "turnstile_id", "reading_ts", "_best.reading_type", "_best.entries", "_best.exits")


def daily_ridership(deltas: DataFrame, turnstiles: DataFrame,
                    key: list[str] | None = None) -> DataFrame:
    """Net entries and exits per station and calendar day of the closing reading.

    A station-day is present when one of its devices has a reading that is not the
    device's first; its sums cover the valid deltas and are null when none is valid.
    Devices absent from ``turnstiles`` are left out. With ``key=["turnstile_id"]`` the
    deltas come from the readings table and join the turnstiles by id.
    """
    key = list(key or DEVICE)
    if key == ["turnstile_id"]:
        keys = turnstiles.select(F.col("id").alias("turnstile_id"), "station_id")
    else:
        keys = turnstiles.select(*key, "station_id")
    return (deltas.where(F.col("previous_ts").isNotNull())
                  .join(keys, key)
                  .groupBy("station_id", F.col("reading_ts").cast("date").alias("date"))
                  .agg(F.sum("net_entries").alias("net_entries"),
                       F.sum("net_exits").alias("net_exits")))


def top_stations_by_entries(daily: DataFrame, stations: DataFrame, k: int = 10) -> DataFrame:
    """The k station names with the highest mean daily net entries; nulls last, ties by name."""
    named = daily.join(stations, daily["station_id"] == stations["id"])
    per_name = named.groupBy("station_name").agg(F.avg("net_entries").alias("avg_daily_entries"))
    return (per_name.orderBy(F.desc_nulls_last("avg_daily_entries"), F.asc("station_name"))
                    .limit(k))


def system_daily_entries(daily: DataFrame) -> DataFrame:
    """System net entries per date over dates with at least one non-null value."""
    return (daily.where(F.col("net_entries").isNotNull())
                 .groupBy("date").agg(F.sum("net_entries").alias("riders")))


def station_lines(raw: DataFrame, turnstiles: DataFrame) -> DataFrame:
    """Distinct (station_id, line): one line per letter or digit of the devices' linenames."""
    names = raw.select(*DEVICE, "linename").where(F.col("linename").isNotNull()).distinct()
    return (names.join(turnstiles.select(*DEVICE, "station_id"), DEVICE)
                 .select("station_id", F.explode(line_characters("linename")).alias("line"))
                 .distinct())


def peak_hours_turnstile(deltas: DataFrame, turnstiles: DataFrame) -> DataFrame:
    """Valid net entries per hour of the closing reading for devices with a station, ranked."""
    from farebox.operators.analytics import rank_hours
    known = deltas.join(turnstiles.select(*DEVICE), DEVICE, "left_semi")
    per_hour = (known.where(F.col("net_entries").isNotNull())
                     .groupBy(F.hour("reading_ts").alias("hour"))
                     .agg(F.sum("net_entries").alias("total_entries")))
    return rank_hours(per_hour, "total_entries").select("hour", "total_entries", "rank")
