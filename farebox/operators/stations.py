"""Stations as their turnstiles show them: names that belong together, and hourly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import normalize_station_text
from farebox.schemas import DEVICE
from farebox.session import ensure_checkpoint_root

HOUR = 3600


def _name_groups(pairs: DataFrame) -> DataFrame:
    """(name, group) for names linked by ``pairs`` (name, other), directly or through others.

    Every name takes the lowest group among its neighbours, then the group of that group, until
    nothing changes. The tables are as small as the vocabulary of station names.
    """
    both = pairs.unionByName(pairs.select(F.col("other").alias("name"), F.col("name").alias("other"))).distinct().checkpoint()
    groups = both.select("name", F.col("name").alias("group")).distinct()
    while True:
        lowest = both.join(groups.withColumnRenamed("name", "other"), "other").groupBy("name").agg(F.min("group").alias("_low"))
        nearer = groups.join(lowest, "name").select("name", F.least("group", "_low").alias("_via"), F.col("group").alias("_before"))
        further = groups.select(F.col("name").alias("_via"), F.col("group").alias("_far"))
        moved = nearer.join(further, "_via").select("name", F.least("_via", "_far").alias("group"), "_before").checkpoint()
        groups = moved.drop("_before")
        if moved.where(F.col("group") != F.col("_before")).isEmpty():
            return groups


def proposed_aliases(raw: DataFrame) -> DataFrame:
    """Other names of a station, found by the devices that reported under more than one name.

    Names are compared in normalized form. Of the names that belong together the one with the most
    rows stands for the station, the lowest at equal counts; ``n_devices`` counts the devices seen
    under the alias. Rows without a name say nothing and are left out.
    """
    ensure_checkpoint_root(raw.sparkSession)
    seen = (raw.where(F.col("station").isNotNull()).groupBy(*DEVICE, "station").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("name", normalize_station_text("station")).where("name != ''")
               .groupBy(*DEVICE, "name").agg(F.sum("n").alias("n"))).checkpoint()
    pairs = seen.groupBy(*DEVICE).agg(F.min("name").alias("other"), F.collect_set("name").alias("_names")).where(
        F.size("_names") > 1).select(F.explode("_names").alias("name"), "other").distinct()
    names = seen.groupBy("name").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_devices"))
    ranked = Window.partitionBy("group").orderBy(F.desc("n"), "name")
    return (_name_groups(pairs).join(names, "name").withColumn("station_name", F.first("name").over(ranked))
            .where("name != station_name").select(F.col("name").alias("alias"), "station_name", "n_devices"))


def hourly_entries(deltas: DataFrame, devices: DataFrame) -> DataFrame:
    """Entries and exits per station and clock hour, each count spread evenly over the time it covers.

    ``deltas`` are valid deltas with their previous reading; ``devices`` adds the station_name.
    Devices of a station that were read together are summed before their time is split into hours.
    Periods of one device never overlap, so there are at most as many parts as it has hours and
    readings, outages included. Times are wall-clock seconds, free of any time zone.
    """
    second = lambda c: (F.unix_date(F.col(c).cast("date")).cast("long") * 86400 + F.hour(c) * HOUR + F.minute(c) * 60 + F.second(c))
    counted = deltas.where(F.col("previous_ts").isNotNull() & (F.col("net_entries").isNotNull() | F.col("net_exits").isNotNull()))
    periods = counted.join(devices.select(*DEVICE, "station_name"), DEVICE).groupBy(
        "station_name", second("previous_ts").alias("_from"), second("reading_ts").alias("_to")).agg(
        F.sum("net_entries").alias("_in"), F.sum("net_exits").alias("_out"))
    parts = periods.withColumn("_hour", F.explode(F.expr(f"sequence(_from div {HOUR}, (_to - 1) div {HOUR})")))
    share = (F.least("_to", (F.col("_hour") + 1) * HOUR) - F.greatest("_from", F.col("_hour") * HOUR)) / (F.col("_to") - F.col("_from"))
    return parts.groupBy("station_name", "_hour").agg(F.sum(F.col("_in") * share).alias("entries"), F.sum(F.col("_out") * share).alias("exits")).select(
        "station_name", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, int(_hour))").alias("hour_start"), "entries", "exits")
