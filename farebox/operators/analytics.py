"""Ridership analytics over clean, deduplicated hourly rows.

Every report first sums rows to a small grain (station and day, day, or hour)
with partial aggregation before the shuffle, so a station holding a large share
of all rows costs one pre-aggregated row per task rather than a hot partition.
Rankings over the handful of resulting rows (24 hours, k stations) use a global
window, which is bounded by that row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import day_name

UNKNOWN_LINE = "UNKNOWN"


def lowest_names(rides: DataFrame, keys: list[str]) -> DataFrame:
    """Lowest ``station_complex`` (byte order) per key.

    Distinct (key, name) pairs are taken first with a hash aggregate, so the string
    minimum, which Spark evaluates with a sort-based aggregate, only sorts that small set.
    """
    pairs = rides.select(*keys, "station_complex").distinct()
    return pairs.groupBy(*keys).agg(F.min("station_complex").alias("station_complex"))


def daily_station_totals(rides: DataFrame) -> DataFrame:
    """One row per station and date: summed ridership, rows summed and lowest name that day."""
    keys = ["station_complex_id", "date"]
    sums = (rides.groupBy(*keys)
                 .agg(F.sum("ridership").alias("riders"), F.count(F.lit(1)).alias("n_rows")))
    return (sums.join(lowest_names(rides, keys), keys)
                .select("station_complex_id", "date", "station_complex", "riders", "n_rows"))


def top_stations(rides: DataFrame, k: int = 10) -> DataFrame:
    """The k stations with the highest average daily ridership.

    The average is over the dates on which a station has rows; an absent date is not
    a zero. Ties go to the lower station id; ranks are 1..k without gaps. The name is
    the station's lowest ``station_complex``, looked up for the k winners only.
    """
    daily = rides.groupBy("station_complex_id", "date").agg(F.sum("ridership").alias("riders"))
    per_station = daily.groupBy("station_complex_id").agg(
        F.avg("riders").alias("avg_daily_ridership"))
    order = [F.desc("avg_daily_ridership"), F.asc("station_complex_id")]
    top = per_station.orderBy(*order).limit(k)
    names = lowest_names(rides, ["station_complex_id"]).withColumnRenamed("station_complex_id", "_id")
    # Null-safe keys infer no filter for the name side alone, so both sides read one shuffle.
    named = top.join(names, top["station_complex_id"].eqNullSafe(names["_id"]), "left").drop("_id")
    return named.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                        "station_complex_id", "station_complex", "avg_daily_ridership")


def station_hour_profile(rides: DataFrame) -> DataFrame:
    """Per station and hour of day: total ridership, dates with rows at that hour, and the
    average over those dates (an absent date is not a zero)."""
    per_day = (rides.groupBy("station_complex_id", "hour", "date")
                    .agg(F.sum("ridership").alias("riders")))
    return (per_day.groupBy("station_complex_id", "hour")
                   .agg(F.sum("riders").alias("total_ridership"),
                        F.count(F.lit(1)).alias("n_days"))
                   .withColumn("avg_ridership", F.col("total_ridership") / F.col("n_days")))


def rank_hours(per_hour: DataFrame, total: str) -> DataFrame:
    """Add ``rank`` (1 = largest total; ties share a rank and the next one skips)."""
    order = Window.orderBy(F.desc(total))
    return per_hour.withColumn("rank", F.rank().over(order).cast("int"))


def peak_hours(rides: DataFrame) -> DataFrame:
    """Total ridership per hour of day, ranked busiest first."""
    per_hour = rides.groupBy("hour").agg(F.sum("ridership").alias("total_ridership"))
    return rank_hours(per_hour, "total_ridership").select("hour", "total_ridership", "rank")


def weekday_summary(daily_system: DataFrame, value: str, total: str, n_days: str,
                    average: str) -> DataFrame:
    """Sum, count and mean of a per-date system total by weekday, Monday first."""
    days = daily_system.withColumn("day_of_week", day_name("date"))
    order = (F.dayofweek(F.col("any_date")) + 5) % 7
    return (days.groupBy("day_of_week")
                .agg(F.sum(value).alias(total), F.count(F.lit(1)).alias(n_days),
                     F.min("date").alias("any_date"))
                .withColumn(average, F.col(total) / F.col(n_days))
                .orderBy(order)
                .select("day_of_week", total, n_days, average))


def system_daily_totals(rides: DataFrame) -> DataFrame:
    """System ridership per date over the dates with rows."""
    return rides.groupBy("date").agg(F.sum("ridership").alias("riders"))


def weekday_profile(rides: DataFrame) -> DataFrame:
    """Ridership by day of week: total, dates counted and average daily ridership."""
    return weekday_summary(system_daily_totals(rides), "riders", "total_ridership", "n_days",
                           "avg_daily_ridership")


def normalized_station_lines(station_lines: DataFrame) -> DataFrame:
    """Distinct (station, line) pairs with trimmed, upper-cased line codes."""
    return (station_lines
            .select("station_complex_id", F.upper(F.trim("line_code")).alias("line"))
            .where(F.col("line").isNotNull() & (F.col("line") != ""))
            .distinct())


def apportion_to_lines(station_totals: DataFrame, station_key: str, value: str,
                       lines: DataFrame) -> DataFrame:
    """Credit each station's total to its lines, in full and split evenly.

    ``lines`` holds distinct (station_key, line) pairs. A station with no line is on
    the single line UNKNOWN. The even split preserves the system total.
    """
    counted = lines.groupBy(station_key).agg(F.count(F.lit(1)).alias("n_lines"))
    joined = (station_totals
              .join(lines, station_key, "left")
              .join(counted, station_key, "left")
              .select(F.coalesce("line", F.lit(UNKNOWN_LINE)).alias("line"),
                      F.col(value), F.coalesce("n_lines", F.lit(1)).alias("n_lines")))
    return (joined.groupBy("line")
                  .agg(F.sum(value).alias("served"),
                       F.sum(F.col(value) / F.col("n_lines")).alias("apportioned")))


def line_ridership(rides: DataFrame, station_lines: DataFrame) -> DataFrame:
    """Ridership per line: ``served`` credits every line at a station in full, ``apportioned``
    splits a station's ridership evenly over its lines."""
    totals = rides.groupBy("station_complex_id").agg(F.sum("ridership").alias("riders"))
    result = apportion_to_lines(totals, "station_complex_id", "riders",
                                normalized_station_lines(station_lines))
    return result.select("line", "served", "apportioned")


def holiday_comparison(daily_system: DataFrame, holidays: DataFrame, value: str) -> DataFrame:
    """Each holiday's total against the mean of ordinary days of its weekday, month and year."""
    h = holidays.select(F.col("holiday_date").alias("date"), "holiday_name")
    keyed = daily_system.where(F.col("date").isNotNull()).select(
        "date", F.col(value).alias("riders"),
        F.year("date").alias("_y"), F.month("date").alias("_m"), F.dayofweek("date").alias("_d"))
    # One pass over the daily totals: holidays are marked and left out of the mean of their group.
    marked = keyed.join(h.withColumn("_holiday", F.lit(True)), "date", "left")
    ordinary = F.when(F.col("_holiday").isNull(), F.col("riders"))
    return (marked.withColumn("baseline", F.avg(ordinary).over(Window.partitionBy("_y", "_m", "_d")))
                  .where("_holiday")
                  .select("date", "holiday_name", "riders", "baseline",
                          (F.try_divide(F.col("riders"), F.col("baseline")) - 1).alias("change")))


def holiday_effect(rides: DataFrame, holidays: DataFrame) -> DataFrame:
    """System ridership on each holiday against ordinary days of the same weekday, month, year."""
    return holiday_comparison(system_daily_totals(rides), holidays, "riders")


def distribution(daily: DataFrame, key: str, value: str, total: str, exact: bool = True,
                 accuracy: int = 10000) -> DataFrame:
    """Per key: total, share of the system, day count and quartiles of the daily values.

    Exact quartiles interpolate between order statistics; Spark keeps one counter per
    distinct daily value of a key, which is bounded by the number of days. The share is null
    when the system total is zero. The approximate
    form uses a quantile sketch whose rank error is at most ``1 / accuracy``.
    """
    if exact:
        q = F.percentile(value, [0.25, 0.5, 0.75])
    else:
        q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    per_key = (daily.where(F.col(value).isNotNull())
                    .groupBy(key)
                    .agg(F.sum(value).alias(total), F.count(F.lit(1)).alias("n_days"),
                         q.alias("_q")))
    system = per_key.agg(F.sum(total)).scalar()
    return per_key.select(
        key, total, F.try_divide(F.col(total).cast("double"), F.lit(system).cast("double")).alias("share"), "n_days",
        F.col("_q")[0].cast("double").alias("q1_daily"),
        F.col("_q")[1].cast("double").alias("median_daily"),
        F.col("_q")[2].cast("double").alias("q3_daily"))


def station_distribution(rides: DataFrame, exact: bool = True) -> DataFrame:
    """Each station's total ridership, share of the system and quartiles of its daily totals."""
    daily = rides.groupBy("station_complex_id", "date").agg(F.sum("ridership").alias("riders"))
    return distribution(daily, "station_complex_id", "riders", "total_ridership", exact)


# What a dashboard lets its reader choose; each choice may be left open.
DASHBOARD_CHOICES = ["station_complex_id", "payment_method", "fare_class_category"]


def dashboard_totals(rides: DataFrame) -> DataFrame:
    """Monthly riders and transfers for every combination of DASHBOARD_CHOICES, open ones included.

    ``level`` names the choices made, or is ALL. ``share`` is the part of the riders of the same month
    and station choice. Rows are summed once to the finest level, from which all others derive.
    """
    station, *others = DASHBOARD_CHOICES
    finest = rides.groupBy(F.trunc("date", "month").alias("month"), *DASHBOARD_CHOICES).agg(
        F.sum("ridership").alias("riders"), F.sum("transfers").alias("transfers"))
    levels = [[c for i, c in enumerate(DASHBOARD_CHOICES) if chosen >> i & 1] for chosen in range(2 ** len(DASHBOARD_CHOICES))]
    made = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in DASHBOARD_CHOICES])
    totals = finest.groupingSets([["month", *level] for level in levels], "month", *DASHBOARD_CHOICES).agg(
        F.sum("riders").alias("riders"), F.sum("transfers").alias("transfers"), F.coalesce(F.nullif(made, F.lit("")), F.lit("ALL")).alias("level"),
        F.grouping(station).alias("_any_station"), sum(F.grouping(c) for c in others).alias("_open"))
    whole = F.sum(F.when(F.col("_open") == len(others), F.col("riders"))).over(Window.partitionBy("month", "_any_station", station))
    return totals.withColumn("share", F.col("riders") / F.nullif(whole, F.lit(0.0))).select(
        "level", "month", *DASHBOARD_CHOICES, "riders", "transfers", "share")
