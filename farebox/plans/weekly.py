"""A stored turnstile database that takes in weekly files and recomputes only what they change.

Every file that arrives makes one *load*. A load adds rows to each table under its own name and
never rewrites earlier ones; readers take the row of the latest load for each key. A load counts
only once it is listed in ``loads``, which is the last step, so an interrupted one leaves nothing
that is read and can simply be run again.

Tables: ``received`` (distinct rows of the files), ``stations``, ``turnstiles``, ``readings``
(one per turnstile and time), ``device_days`` (net counts and the last counters of each turnstile
and day) and ``daily`` (the changes of station-days, whose latest state is daily ridership).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.timestamps import reading_timestamp
from farebox.operators import turnstile as ts
from farebox.plans.incremental import unseen_readings
from farebox.schemas import DEVICE, TURNSTILE_DATA_COLUMNS
from farebox.sources import fs

_COUNTERS = "reading_type string, entries bigint, exits bigint"
SCHEMAS = {
    "received": ", ".join(f"{c} {'bigint' if c in ('entries', 'exits') else 'string'}" for c in TURNSTILE_DATA_COLUMNS)
                + ", source_file string, reading_ts timestamp_ntz, month date",
    "stations": "id bigint, station_name string",
    "turnstiles": "id bigint, control_area string, unit string, scp string, station_id bigint, named_at timestamp_ntz",
    "readings": f"turnstile_id bigint, reading_ts timestamp_ntz, {_COUNTERS}, month date",
    "device_days": "turnstile_id bigint, date date, net_entries bigint, net_exits bigint, counted boolean, "
                   "last struct<reading_ts: timestamp_ntz, entries: bigint, exits: bigint>",
    "daily": "station_id bigint, date date, change string, old_net_entries bigint, new_net_entries bigint, "
             "old_net_exits bigint, new_net_exits bigint",
}
KEYS = {"stations": ["id"], "turnstiles": ["id"], "readings": ["turnstile_id", "reading_ts", "month"],
        "device_days": ["turnstile_id", "date"], "daily": ["station_id", "date"]}


def month_of(date: Column) -> Column:
    """First day of the month. Dates are sorted into their folders faster than texts."""
    return F.trunc(date, "month")


def first_rows(rows: DataFrame, keys: list[str], *order: Column) -> DataFrame:
    """The first row of every key in the given order.

    Rows are sorted once, where they meet. An aggregate over several columns would sort them before
    the shuffle too, as would a limit on row numbers, though hardly any key has more than one row.
    """
    earlier = F.lag(F.lit(True)).over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_earlier", earlier).where(F.col("_earlier").isNull()).drop("_earlier")


class TurnstileDatabase:
    """The tables under ``folder``, which all executors must reach."""

    def __init__(self, spark: SparkSession, folder: str, aliases: DataFrame | None = None, max_delta: int = ts.MAX_DELTA):
        self.spark, self.folder, self.aliases, self.max_delta = spark, folder.rstrip("/"), aliases, max_delta

    # Loads ----------------------------------------------------------------------------------

    def loads(self) -> list[str]:
        """Names of the finished loads in order."""
        path = f"{self.folder}/loads"
        if not fs.has_data_files(self.spark, path):
            return []
        return sorted(r["load"] for r in self.spark.read.parquet(path).select("load").collect())

    def _rows(self, table: str, loads: list[str]) -> DataFrame:
        path, schema = f"{self.folder}/{table}", f"{SCHEMAS[table]}, load string"
        if not loads or not fs.exists(self.spark, path):
            # A filter that nothing passes lets Spark drop joins with these rows before they run.
            return self.spark.createDataFrame([], schema).where(F.lit(False))
        return self.spark.read.schema(schema).parquet(path).where(F.col("load").isin(loads))

    def _latest(self, table: str, loads: list[str], rows: DataFrame | None = None) -> DataFrame:
        rows = self._rows(table, loads) if rows is None else rows
        if len(loads) < 2:
            return rows.drop("load")
        return first_rows(rows, KEYS[table], F.desc("load")).drop("load")

    def _store(self, table: str, rows: DataFrame, load: str, by: str | None = None) -> None:
        writer = rows.write.partitionBy(by) if by else rows.write
        writer.parquet(f"{self.folder}/{table}/load={load}")

    # Tables as they stand -------------------------------------------------------------------

    def stations(self) -> DataFrame:
        return self._latest("stations", self.loads())

    def turnstiles(self) -> DataFrame:
        """Devices whose station is known."""
        return self._latest("turnstiles", self.loads()).where("station_id is not null").drop("named_at")

    def readings(self) -> DataFrame:
        known = self.turnstiles().select(F.col("id").alias("turnstile_id"))
        return self._latest("readings", self.loads()).drop("month").join(known, "turnstile_id", "left_semi")

    def _daily(self, loads: list[str]) -> DataFrame:
        return self._latest("daily", loads).where("change != 'removed'").select(
            "station_id", "date", F.col("new_net_entries").alias("net_entries"), F.col("new_net_exits").alias("net_exits"))

    def daily_ridership(self) -> DataFrame:
        """Net entries and exits per station and day, as a full rebuild would give them."""
        return self._daily(self.loads())

    def received(self, load: str) -> DataFrame:
        """The rows that one load added."""
        return self._rows("received", [load]).select(*TURNSTILE_DATA_COLUMNS, "source_file")

    def changes(self, load: str) -> DataFrame:
        """The station-days that one load added, removed or changed, with their values before and after."""
        return self._rows("daily", [load]).join(self.stations().withColumnRenamed("id", "station_id"), "station_id").select(
            "station_name", "date", "change", "old_net_entries", "new_net_entries", "old_net_exits", "new_net_exits")

    # Taking in a file -----------------------------------------------------------------------

    def take_in(self, arriving: DataFrame) -> str:
        """Bring all tables up to date with the rows of arriving files; return the name of the load.

        Rows stored before are left out. Only turnstiles with new readings are computed again, from
        the day of their earliest new reading on, with the last counters before it carried forward.
        A file taken in a second time adds a load without rows.
        """
        done = self.loads()
        load = f"{len(done):06d}-{uuid.uuid4().hex[:8]}"
        both = [*done, load]
        self._store("received", self._not_received(arriving, done), load, "month")
        added = self._rows("received", [load])
        names = ts.station_name_map(added, self.aliases)
        timed = added.where(F.col("reading_ts").isNotNull())

        self._store("stations", ts.extend_stations_dim(self._latest("stations", done), names), load)
        self._store("turnstiles", self._linked(timed, names, self._latest("stations", both), self._latest("turnstiles", done)), load)
        self._store("readings", self._better_readings(timed, self._latest("turnstiles", both), done), load, "month")
        self._store("device_days", self._device_days(done, both), load)
        self._store("daily", self._changed_days(done, both), load)
        self.spark.createDataFrame([(load,)], "load string").coalesce(1).write.mode("append").parquet(f"{self.folder}/loads")
        return load

    def _near(self, table: str, done: list[str], rows: DataFrame) -> DataFrame:
        """Stored rows that lie in a calendar month of ``rows``, or like some of them in none."""
        stored = self._rows(table, done)
        if not done:
            return stored
        months = [r["month"] for r in rows.select("month").distinct().collect()]
        return stored.where(F.when(F.col("month").isNull(), F.lit(None in months)).otherwise(F.col("month").isin([m for m in months if m])))

    def _not_received(self, arriving: DataFrame, done: list[str]) -> DataFrame:
        """Distinct arriving rows that equal no stored one, with their time and month."""
        month = month_of(reading_timestamp("reading_date", F.lit("00:00:00")).cast("date"))
        stored = self._near("received", done, arriving.select("reading_date").distinct().withColumn("month", month))
        return ts.reading_timestamp(unseen_readings(arriving, stored)).withColumn(
            "month", F.coalesce(month_of(F.col("reading_ts").cast("date")), month))

    def _linked(self, timed: DataFrame, names: DataFrame, stations: DataFrame, old: DataFrame) -> DataFrame:
        """The turnstiles of the new readings, linked to the station of their latest named reading.

        Old turnstiles keep their ids. Those without a name so far are numbered too, without a station.
        """
        met = timed.select(*DEVICE).distinct()
        fresh = timed.where(F.col("station").isNotNull()).groupBy(*DEVICE, "station").agg(
            F.max("reading_ts").alias("named_at")).join(names, "station").select(*DEVICE, "named_at", "station_name")
        before = old.join(met, DEVICE, "left_semi").join(stations.withColumnRenamed("id", "station_id"), "station_id").select(
            *DEVICE, "named_at", "station_name")
        pick = F.row_number().over(Window.partitionBy(*DEVICE).orderBy(F.desc("named_at"), "station_name"))
        named = fresh.unionByName(before).withColumn("_pick", pick).where("_pick = 1").join(stations, "station_name").select(
            *DEVICE, F.col("id").alias("station_id"), "named_at")
        top = old.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        new = ts.number_devices(met.join(old, DEVICE, "left_anti")).withColumn("id", F.col("id") + top)
        return new.unionByName(old.join(met, DEVICE, "left_semi").select("id", *DEVICE)).join(named, DEVICE, "left").select(
            "id", *DEVICE, "station_id", "named_at")

    def _better_readings(self, timed: DataFrame, turnstiles: DataFrame, done: list[str]) -> DataFrame:
        """New readings at times without one, and those preferred to the stored reading of their time."""
        keys = turnstiles.select(*DEVICE, F.col("id").alias("turnstile_id"))
        fresh = first_rows(timed.join(keys, DEVICE).select("turnstile_id", "reading_ts", ts.preference().alias("new")),
                           ["turnstile_id", "reading_ts"], F.col("new")).withColumn("month", month_of(F.col("reading_ts").cast("date")))
        old = self._latest("readings", done, self._near("readings", done, timed)).select("turnstile_id", "reading_ts", ts.preference().alias("old"))
        return fresh.join(old, ["turnstile_id", "reading_ts"], "left").where("old is null or new < old").select(
            "turnstile_id", "reading_ts", "new.reading_type", "new.entries", "new.exits", "month")

    def _device_days(self, done: list[str], both: list[str]) -> DataFrame:
        """Net counts of every turnstile with changed readings for each day from the first change on."""
        day = F.col("reading_ts").cast("date")
        starts = self._rows("readings", both[-1:]).groupBy("turnstile_id").agg(F.min(day).alias("start"))
        first = starts.agg(month_of(F.min("start"))).first()[0]
        starts = F.broadcast(starts)  # one row per turnstile, so that the readings are shuffled only once, by turnstile and day
        later = self._latest("readings", both, self._rows("readings", both).where(F.col("month") >= F.lit(first)))
        current = later.join(starts, "turnstile_id").where(day >= F.col("start")).select("turnstile_id", "reading_ts", "entries", "exits")
        carried = self._latest("device_days", done).join(starts, "turnstile_id").where("date < start").groupBy("turnstile_id").agg(
            F.max_by("last", "date").alias("last")).select("turnstile_id", "last.*")
        deltas = ts.valid_deltas(current.unionByName(carried), self.max_delta, key=["turnstile_id"])
        days = deltas.groupBy("turnstile_id", day.alias("date")).agg(
            F.sum("net_entries").alias("net_entries"), F.sum("net_exits").alias("net_exits"),
            F.max(F.col("previous_ts").isNotNull()).alias("counted"),
            F.max_by(F.struct("reading_ts", "entries", "exits"), "reading_ts").alias("last"))
        return days.join(starts, "turnstile_id").where("date >= start").drop("start")

    def _changed_days(self, done: list[str], both: list[str]) -> DataFrame:
        """Station-days whose sums differ from the stored ones, compared only where a turnstile changed."""
        days = self._latest("device_days", both)
        station = lambda loads, name: self._latest("turnstiles", loads).select(F.col("id").alias("turnstile_id"), F.col("station_id").alias(name))
        now = station(both, "station_id")
        moved = now.join(station(done, "former"), "turnstile_id").where("not station_id <=> former")
        touched = self._rows("device_days", both[-1:]).join(now, "turnstile_id").select("station_id", "date").unionByName(
            days.join(moved, "turnstile_id").select(F.explode(F.array("station_id", "former")).alias("station_id"), "date")).distinct()
        after = days.where("counted").join(now, "turnstile_id").join(touched, ["station_id", "date"], "left_semi").groupBy("station_id", "date").agg(
            F.sum("net_entries").alias("new_net_entries"), F.sum("net_exits").alias("new_net_exits"), F.lit(True).alias("is_new"))
        before = self._daily(done).join(touched, ["station_id", "date"], "left_semi").select(
            "station_id", "date", F.col("net_entries").alias("old_net_entries"), F.col("net_exits").alias("old_net_exits"), F.lit(True).alias("is_old"))
        change = F.when(F.col("is_old").isNull(), "added").when(F.col("is_new").isNull(), "removed").otherwise("changed")
        return after.join(before, ["station_id", "date"], "full").withColumn("change", change).where(
            "change != 'changed' or not (old_net_entries <=> new_net_entries and old_net_exits <=> new_net_exits)").select(
            "station_id", "date", "change", "old_net_entries", "new_net_entries", "old_net_exits", "new_net_exits")
