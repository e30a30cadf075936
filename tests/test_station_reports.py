"""Station reports against answers worked out by hand, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from farebox.operators import analytics, stations

RIDES = "transit_timestamp timestamp_ntz, transit_mode string, station_complex_id string, payment_method string, " \
        "fare_class_category string, ridership double, transfers double, date date"


def ride(day, station="1", payment="card", fare="full", riders=1.0, transfers=None, hour=8):
    when = dt.datetime(2023, 1, day, hour)
    return when, "subway", station, payment, fare, riders, transfers, when.date()


def test_dashboard_levels_keep_missing_values_apart_from_open_choices(spark):
    rides = spark.createDataFrame([ride(1, riders=6.0, transfers=1.0), ride(2, payment=None, riders=2.0), ride(2, "2", riders=0.0)], RIDES)
    found = {tuple(r[i] for i in (0, 2, 3, 4)): tuple(r[5:]) for r in analytics.dashboard_totals(rides).collect()}
    assert found["ALL", None, None, None] == (8.0, 1.0, 1.0)
    assert found["payment_method", None, None, None] == (2.0, None, 0.25)
    assert found["station_complex_id+payment_method", "1", "card", None] == (6.0, 1.0, 0.75)
    assert found["station_complex_id", "2", None, None] == (0.0, None, None)
    assert len({level for level, *_ in found}) == 8
    sums = {level: sum(v[0] for k, v in found.items() if k[0] == level) for level, *_ in found}
    assert set(sums.values()) == {8.0}


def test_names_are_linked_by_devices_and_chains_of_them(spark):
    seen = [("a", "Pier", 3), ("a", "Pier Ave", 1), ("b", "PIER AVENUE", 1), ("b", "Old Pier", 1), ("c", "Old  pier!", 1), ("c", "Wharf", 3),
            ("d", "King Street", 2), ("d", "KING ST", 5), ("e", "...", 2), ("e", "Hill", 1), ("f", None, 1)]
    raw = spark.createDataFrame([("B", "R", device, name) for device, name, n in seen for _ in range(n)],
                                "control_area string, unit string, scp string, station string")
    found = sorted(tuple(r) for r in stations.proposed_aliases(raw).collect())
    assert found == [("OLD PIER", "PIER", 2), ("PIER AV", "PIER", 2), ("WHARF", "PIER", 1)]
    assert stations.proposed_aliases(raw.limit(0)).collect() == []


def test_long_chains_of_names_end_in_one_group(spark):
    raw = spark.createDataFrame([("B", "R", str(i), f"N{i + j:02}") for i in range(40) for j in (0, 1)],
                                "control_area string, unit string, scp string, station string")
    found = stations.proposed_aliases(raw).collect()
    assert {r.station_name for r in found} == {"N01"} and len(found) == 40


def test_counts_are_spread_over_the_hours_they_cover(spark):
    at = lambda h, m, day=12: dt.datetime(2023, 3, day, h, m)
    deltas = spark.createDataFrame([
        ("B", "R", "0", None, at(3, 30), None, None), ("B", "R", "0", at(3, 30), at(7, 30), 60, None), ("B", "R", "1", at(7, 0), at(8, 0), 10, 4),
        ("B", "R", "1", at(8, 0), at(12, 0), None, None), ("B", "R", "9", at(8, 0), at(9, 0), 5, 5), ("C", "R", "0", at(23, 0), at(1, 0, 14), 26, 0)],
        "control_area string, unit string, scp string, previous_ts timestamp_ntz, reading_ts timestamp_ntz, net_entries bigint, net_exits bigint")
    devices = spark.createDataFrame([("B", "R", "0", "PIER"), ("B", "R", "1", "PIER"), ("C", "R", "0", "HILL")],
                                    "control_area string, unit string, scp string, station_name string")
    rows = stations.hourly_entries(deltas, devices).orderBy("hour_start").collect()
    pier = [(r.hour_start.hour, r.entries, r.exits) for r in rows if r.station_name == "PIER"]
    assert pier == [(3, 7.5, None), (4, 15.0, None), (5, 15.0, None), (6, 15.0, None), (7, 17.5, 4.0)]
    hill = [r for r in rows if r.station_name == "HILL"]
    assert len(hill) == 26 and hill[0].hour_start == at(23, 0) and sum(r.entries for r in hill) == pytest.approx(26)
