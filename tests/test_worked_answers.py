"""Reports and text rules against answers worked out by hand, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farebox.functions.text import INTEGER_PATTERN
from farebox.functions.timestamps import parse_timestamp_lenient, reading_timestamp
from farebox.operators import analytics, turnstile
from farebox.plans import storage
from farebox.schemas import CLEAN_SCHEMA
from farebox.sources import warehouse


def rides(spark, rows):
    """Clean hourly rows from (station, day of January 2023, hour, riders)."""
    names = {f.name for f in CLEAN_SCHEMA.fields}
    df = spark.createDataFrame(rows, "station_complex_id string, day int, hour int, ridership double")
    df = df.withColumns({"date": F.make_date(F.lit(2023), F.lit(1), "day"), "station_complex": F.concat(F.lit("St "), "station_complex_id")})
    df = df.withColumns({"transit_timestamp": F.make_timestamp_ntz(F.lit(2023), F.lit(1), "day", "hour", F.lit(0), F.lit(0)),
                         "day_of_week": F.date_format("date", "EEEE")})
    return df.select(*[F.col(n) if n in df.columns else F.lit(None).alias(n) for n in names])


def test_top_stations_average_days_with_data_and_break_ties_by_id(spark):
    rows = [("B", 1, 8, 10.0), ("B", 1, 9, 20.0), ("B", 3, 8, 10.0), ("A", 2, 8, 20.0), ("C", 2, 8, 5.0)]
    found = [tuple(r) for r in analytics.top_stations(rides(spark, rows), 2).collect()]
    assert found == [(1, "A", "St A", 20.0), (2, "B", "St B", 20.0)]


def test_station_shares_and_a_system_without_riders(spark):
    rows = [("A", 1, 8, 1.0), ("A", 2, 8, 2.0), ("B", 1, 8, 9.0)]
    found = {r.station_complex_id: r for r in analytics.station_distribution(rides(spark, rows)).collect()}
    assert (found["A"].share, found["A"].n_days, found["A"].median_daily, found["B"].share) == (0.25, 2, 1.5, 0.75)
    nobody = analytics.station_distribution(rides(spark, [("A", 1, 8, 0.0)])).first()
    assert nobody.total_ridership == 0 and nobody.share is None


def test_busy_hours_share_a_rank_and_the_next_one_skips(spark):
    rows = [("A", 1, 8, 10.0), ("B", 2, 8, 5.0), ("A", 1, 17, 15.0), ("A", 1, 3, 1.0)]
    assert sorted(tuple(r) for r in analytics.peak_hours(rides(spark, rows)).collect()) == [(3, 1.0, 3), (8, 15.0, 1), (17, 15.0, 1)]


def test_weekdays_average_over_their_dates_with_data(spark):
    rows = [("A", 2, 8, 10.0), ("B", 2, 9, 20.0), ("A", 9, 8, 50.0), ("A", 3, 8, 7.0)]  # two Mondays and a Tuesday
    assert {tuple(r) for r in analytics.weekday_profile(rides(spark, rows)).collect()} == {("Monday", 80.0, 2, 40.0), ("Tuesday", 7.0, 1, 7.0)}


def test_lines_get_full_credit_or_an_even_split(spark):
    lines = spark.createDataFrame([("A", "4"), ("A", " w"), ("A", "W"), ("B", "4")], "station_complex_id string, line_code string")
    found = {tuple(r) for r in analytics.line_ridership(rides(spark, [("A", 1, 8, 10.0), ("B", 1, 8, 3.0), ("C", 1, 8, 2.0)]), lines).collect()}
    assert {r[1:] for r in found if r[0] == "4"} == {(13.0, 8.0)} and {r[1:] for r in found if r[0] == "W"} == {(10.0, 5.0)}
    assert sum(r[2] for r in found) == 15.0 and len(found) == 3


def test_holidays_are_compared_with_ordinary_days_of_their_weekday(spark):
    holidays = spark.createDataFrame([(dt.date(2023, 1, 16), "Made-up Day"), (dt.date(2023, 1, 2), "Other Day")], "holiday_date date, holiday_name string")
    rows = [("A", 16, 8, 30.0), ("A", 9, 8, 50.0), ("B", 23, 8, 70.0), ("A", 2, 8, 1.0), ("A", 10, 8, 999.0)]
    found = {r.holiday_name: (r.riders, r.baseline) for r in analytics.holiday_effect(rides(spark, rows), holidays).collect()}
    assert found == {"Made-up Day": (30.0, 60.0), "Other Day": (1.0, 60.0)}


def test_pages_of_rides_follow_time_then_all_other_columns(spark):
    rows = rides(spark, [("B", 1, 9, 1.0), ("B", 1, 8, 2.0), ("A", 1, 8, 3.0), ("A", 2, 8, 4.0), ("A", 1, 8, 1.0)]).withColumn("year", F.lit(2023))
    found = [(r.position, r.station_complex_id, r.ridership) for r in storage.ordered_page(rows, offset=1, limit=3).orderBy("position").collect()]
    assert found == [(2, "A", 3.0), (3, "B", 2.0), (4, "B", 1.0)]
    assert storage.ordered_page(rows, offset=5, limit=3).collect() == []


def test_text_that_ends_in_a_line_break_is_no_value(spark):
    df = spark.createDataFrame([("2023-01-01T08:00:00\n", "01/02/2023\n", "12\n")], "t string, d string, n string")
    row = df.select(parse_timestamp_lenient("t"), reading_timestamp("d", F.lit("08:00:00")), F.col("n").rlike(INTEGER_PATTERN)).first()
    assert tuple(row) == (None, None, False)


def test_export_keeps_white_space_line_breaks_and_microseconds(spark, scratch):
    row = {"transit_timestamp": dt.datetime(2023, 1, 1, 8, 0, 0, 123456), "station_complex": " Harlow\n Av ", "station_complex_id": "T01"}
    clean = spark.createDataFrame([tuple(row.get(f.name) for f in CLEAN_SCHEMA.fields)], CLEAN_SCHEMA)
    warehouse.export_clean_csv(clean, f"{scratch}/export")
    assert warehouse.read_clean_csv(spark, f"{scratch}/export").collect() == clean.collect()


def test_devices_are_numbered_in_byte_order_without_gathering_them(spark):
    devices = [("B1", "R1", "00"), ("A1", "R2", "01"), ("A1", "R2", "00"), ("A1", "R1", "09")]
    readings = spark.createDataFrame([(*d, "X", dt.datetime(2023, 1, 1)) for d in devices],
                                     "control_area string, unit string, scp string, station string, reading_ts timestamp_ntz")
    names = spark.createDataFrame([("X", "X")], "station string, station_name string")
    dim = turnstile.turnstiles_dim(readings, names, turnstile.stations_dim(names))
    assert [(r.control_area, r.unit, r.scp) for r in dim.orderBy("id").collect()] == sorted(devices)
    assert sorted(r.id for r in dim.collect()) == [1, 2, 3, 4]


def test_ids_do_not_depend_on_the_layout_of_the_rows(spark):
    rows = spark.createDataFrame([(dt.date(2023, 1, 1 + i % 3), i) for i in range(200)], "date date, n int")
    one, many = (sorted(tuple(r) for r in warehouse.with_surrogate_ids(rows.repartition(n), 10).collect()) for n in (1, 7))
    assert one == many and sorted(r[-1] for r in one) == list(range(11, 211))
