"""Turnstile counters: audit rows, deltas, resets, spikes, dimensions and the station ranking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from farebox.operators import turnstile as ts
from farebox.schemas import DEVICE, TURNSTILE_SCHEMA


def readings(spark, rows):
    """Rows of (scp, 'MM/DD/YYYY', 'HH:MM:SS', type, entries, exits, station)."""
    data = [("A001", "R001", scp, station, "ACE", "IND", d, t, typ, e, x, "turnstile_230107.txt")
            for scp, d, t, typ, e, x, station in rows]
    return spark.createDataFrame(data, TURNSTILE_SCHEMA)


def entry_deltas(spark, counters, max_delta=10_000):
    rows = [("01-00-00", "01/02/2023", f"{4 * i:02d}:00:00", "REGULAR", c, 0, "STOP 1 ST")
            for i, c in enumerate(counters)]
    dedup = ts.dedup_audit_rows(ts.reading_timestamp(readings(spark, rows)))
    out = ts.valid_deltas(dedup, max_delta).orderBy("reading_ts").collect()
    return [r["net_entries"] for r in out], [r["entry_reset"] for r in out], \
        [r["entry_spike"] for r in out]


def test_readings_are_shuffled_once_for_their_deltas(spark, scratch):
    """The carry table uses the shuffle that the deltas need anyway."""
    rows = [("01-00-00", f"01/{day:02d}/2023", "04:00:00", "REGULAR", 100 * day, 7 * day, "PIER") for day in range(1, 9)]
    ts.dedup_audit_rows(readings(spark, rows)).write.parquet(f"{scratch}/readings")
    stored = spark.read.parquet(f"{scratch}/readings").where("scp is not null and unit is not null and control_area is not null and reading_ts is not null")
    kept = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = ts.valid_deltas(stored)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", kept)
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_ids_replace_devices_before_the_readings_are_shuffled(spark):
    rows = [("01-00-00", "01/02/2023", t, typ, e, 0, "PIER") for t, typ, e in (
        ("04:00:00", "REGULAR", 5), ("04:00:00", "RECOVR AUD", 4), ("08:00:00", "RECOVR AUD", 9), ("bad", "REGULAR", 1))]
    raw = readings(spark, rows)
    turnstiles = spark.createDataFrame([(7, "A001", "R001", "01-00-00", 1)], "id long, control_area string, unit string, scp string, station_id long")
    by_id = ts.readings_by_id(raw, turnstiles)
    assert sorted(map(tuple, by_id.collect())) == sorted(map(tuple, ts.readings_fact(ts.dedup_audit_rows(raw), turnstiles).collect()))
    assert [(r.turnstile_id, r.entries) for r in by_id.orderBy("reading_ts").collect()] == [(7, 5), (7, 9)]


def test_counter_reset(spark):
    net, reset, _ = entry_deltas(spark, [100, 150, 20, 50])
    assert net == [None, 50, None, 30]
    assert reset == [False, False, True, False]


def test_counter_spike(spark):
    net, reset, spike = entry_deltas(spark, [100, 5000150, 200, 230])
    assert net == [None, None, None, 30]
    assert spike == [False, True, False, False]
    assert reset == [False, False, True, False]


def test_spike_cap_is_inclusive(spark):
    net, _, spike = entry_deltas(spark, [0, 10_000, 20_001])
    assert net == [None, 10_000, None] and spike == [False, False, True]


def test_audit_rows(spark):
    rows = [("01-00-00", "01/02/2023", "04:00:00", "RECOVR AUD", 105, 5, "S"),
            ("01-00-00", "01/02/2023", "04:00:00", "REGULAR", 110, 5, "S"),
            ("01-00-00", "01/02/2023", "06:13:00", "RECOVR AUD", 120, 6, "S"),
            ("01-00-00", "01/02/2023", "08:00:00", "REGULAR", None, 7, "S"),
            ("01-00-00", "01/02/2023", "08:00:00", "REGULAR", 130, 7, "S"),
            ("01-00-00", "01/02/2023", "08:00:00", "REGULAR", 130, 7, "S")]
    out = ts.dedup_audit_rows(ts.reading_timestamp(readings(spark, rows))).orderBy("reading_ts")
    got = [(r["reading_ts"].hour, r["reading_type"], r["entries"]) for r in out.collect()]
    assert got == [(4, "REGULAR", 110), (6, "RECOVR AUD", 120), (8, "REGULAR", 130)]


def test_deltas_cross_day_slices_and_outages(spark):
    rows = [("01-00-00", "01/01/2023", "20:00:00", "REGULAR", 100, 10, "S"),
            ("01-00-00", "01/02/2023", "00:00:00", "REGULAR", 130, 12, "S"),
            ("01-00-00", "01/05/2023", "08:00:00", "REGULAR", 190, 20, "S"),
            ("02-00-00", "01/05/2023", "08:00:00", "REGULAR", 7, 1, "S")]
    dedup = ts.dedup_audit_rows(ts.reading_timestamp(readings(spark, rows)))
    out = ts.counter_deltas(dedup).orderBy("scp", "reading_ts").collect()
    assert [(r["net_entries"], r["net_exits"]) for r in out] == [
        (None, None), (30, 2), (60, 8), (None, None)]


def test_sliced_deltas_equal_one_window_per_device(spark, small):
    raw = spark.read.parquet(f"{small}/turnstile_raw.parquet")
    dedup = ts.dedup_audit_rows(ts.reading_timestamp(raw))
    w = Window.partitionBy(*DEVICE).orderBy("reading_ts")
    brute = dedup.select(*DEVICE, "reading_ts", "entries", "exits",
                         (F.col("entries") - F.lag("entries").over(w)).alias("net_entries"),
                         (F.col("exits") - F.lag("exits").over(w)).alias("net_exits"))
    ours = ts.counter_deltas(dedup)
    assert ours.count() == brute.count()
    assert ours.exceptAll(brute).count() == 0 and brute.exceptAll(ours).count() == 0


def test_clean_counter_deltas_sum_to_last_minus_first(spark):
    counters = [10, 15, 15, 40, 41]
    net, _, _ = entry_deltas(spark, counters)
    assert sum(n for n in net if n is not None) == counters[-1] - counters[0]


def test_dimensions_and_daily(spark):
    rows = [("01-00-00", "01/02/2023", "04:00:00", "REGULAR", 100, 10, "Stop 1 Street"),
            ("01-00-00", "01/02/2023", "08:00:00", "REGULAR", 150, 20, "STOP 1 ST"),
            ("01-00-00", "01/03/2023", "00:00:00", "REGULAR", 170, 25, "stop-1 st."),
            ("02-00-00", "01/02/2023", "04:00:00", "REGULAR", 5, 1, "ELM AVENUE"),
            ("02-00-00", "01/02/2023", "08:00:00", "REGULAR", 9, 2, "Oak Av"),
            ("03-00-00", "01/02/2023", "08:00:00", "REGULAR", 9, 2, None)]
    raw = readings(spark, rows)
    aliases = spark.createDataFrame([("OAK AVE", "ELM AV")], "alias string, station_name string")
    names = ts.station_name_map(raw, aliases)
    stations = ts.stations_dim(names)
    assert [tuple(r) for r in stations.orderBy("id").collect()] == [(1, "ELM AV"), (2, "STOP 1 ST")]
    with_ts = ts.reading_timestamp(raw)
    turnstiles = ts.turnstiles_dim(with_ts, names, stations)
    assert [tuple(r) for r in turnstiles.orderBy("id").collect()] == [
        (1, "A001", "R001", "01-00-00", 2), (2, "A001", "R001", "02-00-00", 1)]
    ts.check_turnstile_stations(turnstiles, stations)
    daily = ts.daily_ridership(ts.valid_deltas(ts.dedup_audit_rows(with_ts)), turnstiles)
    got = sorted(tuple(r) for r in daily.collect())
    assert got == [(1, dt.date(2023, 1, 2), 4, 1), (2, dt.date(2023, 1, 2), 50, 10),
                   (2, dt.date(2023, 1, 3), 20, 5)]


def test_missing_station_is_refused(spark):
    turnstiles = spark.createDataFrame([(1, "A", "R", "S", 9)],
                                       "id long, control_area string, unit string, scp string, station_id long")
    stations = spark.createDataFrame([(1, "X")], "id long, station_name string")
    try:
        ts.check_turnstile_stations(turnstiles, stations)
    except ts.MissingStation:
        return
    raise AssertionError("an orphan turnstile must be refused")


def test_top_stations_tie_goes_to_lower_name(spark):
    stations = spark.createDataFrame([(i, f"S{i:02d}") for i in range(1, 13)],
                                     "id long, station_name string")
    daily = spark.createDataFrame(
        [(i, dt.date(2023, 1, 1), 100 - i, 0) for i in range(1, 10)]
        + [(11, dt.date(2023, 1, 1), 50, 0), (10, dt.date(2023, 1, 1), 50, 0),
           (12, dt.date(2023, 1, 1), None, 0)],
        "station_id long, date date, net_entries long, net_exits long")
    top = ts.top_stations_by_entries(daily, stations).collect()
    assert [r["station_name"] for r in top][-1] == "S10"
    assert len(top) == 10


def test_report_sql_on_stored_model_equals_operator(spark, small, scratch):
    from farebox.plans import turnstile as plans
    model = plans.chain(spark, small)
    paths = plans.write_model(model, scratch)
    via_sql = [tuple(r) for r in plans.report_top_stations(spark, paths).collect()]
    via_ops = [tuple(r) for r in ts.top_stations_by_entries(model.daily, model.stations).collect()]
    assert via_sql == via_ops


def test_stored_daily_equals_lazy_daily(spark, small, scratch):
    from farebox.plans import turnstile as plans
    model = plans.chain(spark, small)
    paths = plans.write_model(model, scratch)
    stored = spark.read.parquet(paths["daily_ridership"])
    assert stored.exceptAll(model.daily).count() == 0
    assert model.daily.exceptAll(stored).count() == 0
    readings = spark.read.parquet(paths["readings"])
    assert readings.count() == model.dedup.count()


def test_stations_extend_without_renumbering(spark):
    early = readings(spark, [("01-00-00", "01/02/2023", "04:00:00", "REGULAR", 1, 1, "B ST"),
                             ("01-00-00", "01/02/2023", "08:00:00", "REGULAR", 2, 2, "D ST")])
    late = readings(spark, [("01-00-00", "01/09/2023", "04:00:00", "REGULAR", 3, 3, "A ST"),
                            ("01-00-00", "01/09/2023", "08:00:00", "REGULAR", 4, 4, "d street"),
                            ("01-00-00", "01/09/2023", "09:00:00", "REGULAR", 5, 5, "C ST")])
    first = ts.stations_dim(ts.station_name_map(early))
    added = ts.extend_stations_dim(first, ts.station_name_map(late))
    got = sorted(tuple(r) for r in first.union(added).collect())
    assert got == [(1, "B ST"), (2, "D ST"), (3, "A ST"), (4, "C ST")]


def test_carried_readings_leave_the_other_rows_where_they_are(spark, small):
    readings = ts.preferred_readings(spark.read.parquet(f"{small}/turnstile_raw.parquet"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = ts.counter_deltas(readings)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joined = plan.split("Join", 1)[1].split("Window", 1)[0]
    assert "Exchange" not in joined
