"""Plan shape and the approximate reports' accuracy laws."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from farebox.plans import hourly, profiling


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_analytics_read_only_needed_columns(spark, small):
    plan = _plan(hourly.top_stations(spark, small))
    assert "georeference" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_no_cross_join_in_distribution(spark, small):
    plan = _plan(hourly.station_distribution(spark, small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def _within_rank(values, q, p):
    n = len(values)
    tol = math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == q]
    return bool(ranks) and min(abs(r - p * n) for r in ranks) <= tol + 1


def test_approximate_station_quartiles(spark, data_root):
    folder = f"{data_root}/sf0.01"
    approx = {r["station_complex_id"]: r for r in hourly.station_distribution_approx(spark, folder).collect()}
    exact = {r["station_complex_id"]: r for r in hourly.station_distribution(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    rides = hourly.clean_unique(spark, folder)
    daily = rides.groupBy("station_complex_id", "date").agg(F.sum("ridership").alias("r"))
    per = {r["station_complex_id"]: sorted(r["v"]) for r in
           daily.groupBy("station_complex_id").agg(F.collect_list("r").alias("v")).collect()}
    for sid, row in approx.items():
        assert row["total_ridership"] == exact[sid]["total_ridership"]
        assert row["n_days"] == exact[sid]["n_days"]
        for p, col in ((0.25, "q1_daily"), (0.5, "median_daily"), (0.75, "q3_daily")):
            assert _within_rank(per[sid], row[col], p), (sid, col)


def test_approximate_describe(spark, data_root):
    folder = f"{data_root}/sf0.01"
    approx = {r["column_name"]: r for r in profiling.describe_numeric_approx(spark, folder).collect()}
    exact = {r["column_name"]: r for r in profiling.describe_numeric(spark, folder).collect()}
    rides = hourly.clean_unique(spark, folder)
    for c, row in approx.items():
        e = exact[c]
        assert (row["count"], row["min"], row["max"]) == (e["count"], e["min"], e["max"])
        assert math.isclose(row["mean"], e["mean"], rel_tol=1e-9)
        assert math.isclose(row["stddev"], e["stddev"], rel_tol=1e-9)
        values = sorted(r[0] for r in rides.where(F.col(c).isNotNull()).select(F.col(c).cast("double")).collect())
        for p, col in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            assert _within_rank(values, row[col], p), (c, col)


def test_apportioned_lines_preserve_the_system_total(spark, small):
    lines = hourly.line_ridership(spark, small).agg(F.sum("apportioned")).first()[0]
    total = hourly.clean_unique(spark, small).agg(F.sum("ridership")).first()[0]
    assert math.isclose(lines, total, rel_tol=1e-9)


def test_global_dedup_ignores_page_assignment(spark, small):
    from farebox.operators import cleaning
    raw = spark.read.parquet(f"{small}/hourly_raw.parquet")
    moved = raw.withColumn("page", (F.col("page") * 7 + F.length("transit_timestamp")) % 3)
    a = cleaning.clean_unique_rows(raw)
    b = cleaning.clean_unique_rows(moved)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
