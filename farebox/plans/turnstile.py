"""Turnstile jobs over a data folder: from raw weekly readings to the normalized model
and the turnstile analytics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import analytics
from farebox.operators import turnstile as ts
from farebox.schemas import DEVICE
from farebox.session import work_area
from farebox.sources.tables import read_table

MODEL_TABLES = ("stations", "turnstiles", "readings", "daily_ridership")


@dataclass
class TurnstileChain:
    """The lazily built turnstile chain over raw readings and station aliases."""

    raw: DataFrame
    aliases: DataFrame | None = None
    max_delta: int = ts.MAX_DELTA

    def __post_init__(self):
        self.with_ts = ts.reading_timestamp(self.raw)
        self.name_map = ts.station_name_map(self.raw, self.aliases)
        self.stations = ts.stations_dim(self.name_map)
        self.turnstiles = ts.turnstiles_dim(self.with_ts, self.name_map, self.stations)
        self.preferred = ts.preferred_readings(self.raw)
        self.dedup = self.preferred.drop("_day")
        self.deltas = ts.valid_deltas(self.preferred, self.max_delta)
        self.readings = ts.readings_fact(self.dedup, self.turnstiles)
        self.daily = ts.daily_ridership(self.deltas, self.turnstiles)


def chain(spark: SparkSession, folder: str) -> TurnstileChain:
    return TurnstileChain(read_table(spark, folder, "turnstile_raw"),
                          read_table(spark, folder, "station_aliases"))


def write_model(model: TurnstileChain, out: str) -> dict[str, str]:
    """Write stations, turnstiles, readings and daily ridership under ``out``.

    The dimensions are written first and read back, so the fact and daily tables join
    against stored ids rather than recomputing them; every stored turnstile's station is
    checked before the readings and daily tables are written. Daily ridership is then rebuilt from the
    stored readings table, as the model intends, so raw files are parsed only for the
    dimensions and the readings.
    """
    spark = model.raw.sparkSession
    paths = {name: f"{out.rstrip('/')}/{name}" for name in MODEL_TABLES}
    model.stations.write.mode("overwrite").parquet(paths["stations"])
    stations = spark.read.parquet(paths["stations"])
    ts.turnstiles_dim(model.with_ts, model.name_map, stations).write.mode(
        "overwrite").parquet(paths["turnstiles"])
    turnstiles = spark.read.parquet(paths["turnstiles"])
    ts.check_turnstile_stations(turnstiles, stations)
    ts.readings_by_id(model.raw, turnstiles).write.mode("overwrite").parquet(paths["readings"])
    # Stating that ids are never null lets both uses of the readings share one shuffle.
    readings = spark.read.parquet(paths["readings"]).where(F.col("turnstile_id").isNotNull() & F.col("reading_ts").isNotNull())
    deltas = ts.valid_deltas(readings, model.max_delta, key=["turnstile_id"])
    daily = ts.daily_ridership(deltas, turnstiles, key=["turnstile_id"])
    daily.write.mode("overwrite").parquet(paths["daily_ridership"])
    return paths


# The station ranking over the normalized tables, in SQL: the ten stations with the
# highest average daily net entries.
REPORT_TOP_STATIONS_SQL = """
SELECT s.station_name, AVG(d.net_entries) AS avg_daily_entries
FROM daily_ridership d
JOIN stations s ON d.station_id = s.id
GROUP BY s.station_name
ORDER BY avg_daily_entries DESC NULLS LAST, s.station_name ASC
LIMIT 10
"""


def report_top_stations(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Run the station ranking SQL on the stored model tables, registered as temporary views."""
    for name in ("stations", "turnstiles", "readings", "daily_ridership"):
        spark.read.parquet(paths[name]).createOrReplaceTempView(name)
    return spark.sql(REPORT_TOP_STATIONS_SQL)


def build_turnstile_model(spark: SparkSession, folder: str) -> DataFrame:
    """The turnstile job: write the four model tables and return the stored daily table."""
    out = work_area(spark, "turnstile-model")
    paths = write_model(chain(spark, folder), out)
    return spark.read.parquet(paths["daily_ridership"])


def turnstile_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "turnstile_raw")


def reading_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw reading with its parsed timestamp."""
    return ts.reading_timestamp(turnstile_raw(spark, folder))


def normalize_station_name(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw station text with its normalized name."""
    return chain(spark, folder).name_map


def dedup_audit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One reading per device and time."""
    return ts.dedup_audit_rows(turnstile_raw(spark, folder))


def counter_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Net counts since each device's previous reading."""
    return ts.counter_deltas(ts.preferred_readings(turnstile_raw(spark, folder)))


def counter_resets(spark: SparkSession, folder: str) -> DataFrame:
    """Deltas with counter resets flagged and nulled."""
    d = ts.counter_resets(counter_deltas(spark, folder))
    return d.select(*DEVICE, "reading_ts", "net_entries", "net_exits", "entry_reset",
                    "exit_reset")


def counter_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Deltas with resets and spikes flagged and nulled."""
    d = ts.counter_spikes(ts.counter_resets(counter_deltas(spark, folder)))
    return d.select(*DEVICE, "reading_ts", "net_entries", "net_exits", "entry_reset",
                    "exit_reset", "entry_spike", "exit_spike")


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` in a new work folder (overwriting) and read it back."""
    spark = df.sparkSession
    path = f"{work_area(spark, name)}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stations_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the stations table."""
    return _stored(chain(spark, folder).stations, "stations")


def turnstiles_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Build the turnstiles table, check every station id, and write it."""
    c = chain(spark, folder)
    stations = _stored(c.stations, "stations")
    turnstiles = ts.turnstiles_dim(c.with_ts, c.name_map, stations)
    ts.check_turnstile_stations(turnstiles, stations)
    return _stored(turnstiles, "turnstiles")


def readings_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the readings table."""
    return _stored(chain(spark, folder).readings, "readings")


def daily_ridership(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild net entries and exits per station and day and overwrite the stored table."""
    return _stored(chain(spark, folder).daily, "daily_ridership")


def top_stations_by_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The station ranking: ten station names with the highest mean daily net entries."""
    c = chain(spark, folder)
    return ts.top_stations_by_entries(c.daily, c.stations)


def peak_hours_turnstile(spark: SparkSession, folder: str) -> DataFrame:
    """Valid net entries per hour of day, ranked."""
    c = chain(spark, folder)
    return ts.peak_hours_turnstile(c.deltas, c.turnstiles)


def weekday_profile_turnstile(spark: SparkSession, folder: str) -> DataFrame:
    """System net entries by weekday."""
    daily = ts.system_daily_entries(chain(spark, folder).daily)
    return analytics.weekday_summary(daily, "riders", "total_entries", "n_days",
                                     "avg_daily_entries")


def holiday_effect_turnstile(spark: SparkSession, folder: str) -> DataFrame:
    """Holiday net entries against ordinary days of the same weekday, month and year."""
    daily = ts.system_daily_entries(chain(spark, folder).daily)
    return analytics.holiday_comparison(daily, read_table(spark, folder, "holidays"), "riders")


def station_distribution_turnstile(spark: SparkSession, folder: str) -> DataFrame:
    """Station totals, shares and quartiles of daily net entries."""
    c = chain(spark, folder)
    named = c.daily.join(c.stations, c.daily["station_id"] == c.stations["id"])
    out = analytics.distribution(named, "station_name", "net_entries", "total_entries")
    return out


def line_ridership_turnstile(spark: SparkSession, folder: str) -> DataFrame:
    """Net entries per line, in full at every line of a station and split evenly."""
    c = chain(spark, folder)
    totals = (c.daily.groupBy("station_id").agg(F.sum("net_entries").alias("entries"))
                     .where(F.col("entries").isNotNull()))
    lines = ts.station_lines(c.raw, c.turnstiles)
    return analytics.apportion_to_lines(totals, "station_id", "entries", lines).select(
        "line", "served", "apportioned")
