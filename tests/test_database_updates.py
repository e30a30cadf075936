"""The turnstile database, the hourly run and backups: updates equal full builds, and restarts repeat nothing."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from farebox.plans import backup, hourly_run
from farebox.plans.turnstile import TurnstileChain
from farebox.plans.weekly import TurnstileDatabase
from farebox.schemas import TURNSTILE_SCHEMA
from farebox.sources import warehouse
from farebox.sources.tables import read_table


def readings(spark, seed):
    """Made-up readings of five devices in three files: late, repeated, audited, unnamed, reset and moved ones."""
    pick, rows = random.Random(seed), []
    for _ in range(160):
        device, week = pick.randrange(5), pick.randrange(3)
        day = 1 + 7 * week + pick.randrange(7) - pick.choice([0, 0, 0, 7 * week])
        station = None if device == 4 and week < 2 else ["HARLOW ST", "Harlow  Street", "KING AVE", "" if week else "PIER"][(device + (week == 2)) % 4]
        rows.append((f"A{device % 2}", "R1", f"0{device}", station, "A", "IND", pick.choice([f"01/{day:02d}/2023"] * 9 + ["bad"]),
                     f"{pick.choice([3, 7, 11]):02d}:00:00", pick.choice(["REGULAR", "REGULAR", "RECOVR AUD", None]),
                     pick.choice([day * 100 + pick.randrange(50), None, 900_000]), day * 90, f"turnstile_{week}.txt"))
    return spark.createDataFrame(rows + rows[:20], TURNSTILE_SCHEMA)


def named(daily, stations):
    return {(r.station_name, r.date): (r.net_entries, r.net_exits)
            for r in daily.join(stations.withColumnRenamed("id", "station_id"), "station_id").collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_taking_in_files_one_by_one_equals_a_full_build(spark, scratch, seed):
    raw, stored = readings(spark, seed), TurnstileDatabase(spark, f"{scratch}/database")
    before = {}
    for week in range(3):
        load = stored.take_in(raw.where(F.col("source_file") == f"turnstile_{week}.txt"))
        full = TurnstileChain(raw.where(F.col("source_file") <= f"turnstile_{week}.txt"))
        after = named(full.daily, full.stations)
        assert named(stored.daily_ridership(), stored.stations()) == after
        changes = {(r.station_name, r.date): r for r in stored.changes(load).collect()}
        assert set(changes) == {k for k in before.keys() | after.keys() if before.get(k, "none") != after.get(k, "none")}
        assert all((r.new_net_entries, r.new_net_exits) == after.get(k, (None, None)) for k, r in changes.items())
        before = after
    assert stored.readings().count() == full.readings.count() and stored.turnstiles().count() == full.turnstiles.count()
    again = stored.take_in(raw)
    assert stored.changes(again).count() == stored.received(again).count() == 0


def test_a_first_file_is_compared_with_nothing(spark, scratch):
    stored = TurnstileDatabase(spark, f"{scratch}/database")
    arriving = readings(spark, 4)
    plan = arriving.join(stored._rows("received", []), "scp", "left_anti")._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan


def test_months_are_dates_also_in_folders_named_without_a_day(spark, scratch):
    stored = TurnstileDatabase(spark, f"{scratch}/database")
    load = stored.take_in(readings(spark, 5).where("reading_date like '01/%'"))
    spark.sql("select 1L as turnstile_id").write.parquet(f"{scratch}/database/readings/load=older/month=2022-11")
    months = stored._rows("readings", [load, "older"]).select("month").distinct().collect()
    assert {r.month for r in months} == {dt.date(2023, 1, 1), dt.date(2022, 11, 1)}


def test_an_interrupted_load_leaves_nothing_behind(spark, scratch, monkeypatch):
    raw, stored = readings(spark, 3), TurnstileDatabase(spark, f"{scratch}/database")
    with monkeypatch.context() as patch:
        patch.setattr(TurnstileDatabase, "_changed_days", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            stored.take_in(raw.where("source_file = 'turnstile_1.txt'"))
    assert stored.loads() == [] and stored.stations().count() == 0
    stored.take_in(raw)
    full = TurnstileChain(raw)
    assert named(stored.daily_ridership(), stored.stations()) == named(full.daily, full.stations)


def test_a_restarted_run_repeats_no_finished_stage(spark, small, scratch, monkeypatch):
    inputs = read_table(spark, small, "api_pages"), read_table(spark, small, "hourly_raw")
    run = hourly_run.HourlyRun(spark, f"{scratch}/run")
    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "load_ridership_rows", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run.finish(*inputs)
    first = run.stages()
    assert list(first) == ["collect", "clean"]
    monkeypatch.setattr(hourly_run, "run_cleaning", None)
    reports = hourly_run.HourlyRun(spark, f"{scratch}/run").finish(*inputs)
    assert {name: reports[name] for name in first} == first
    assert sum(reports["load"]["rows_per_year"].values()) == run.table().count() > 0
    assert reports["clean"]["raw_rows"] == inputs[1].count() + reports["collect"]["rows"]["fetched"]


def test_only_complete_backups_are_restored_and_repeated_rows_count(spark, scratch, monkeypatch):
    table = lambda rows: spark.createDataFrame(rows, "a int, year int")
    table([(1, 1), (1, 1), (None, 2)]).write.partitionBy("year").parquet(f"{scratch}/live")
    with pytest.raises(backup.BackupError):
        backup.restore(spark, f"{scratch}/backups", f"{scratch}/none")
    backup.back_up(spark, {"t": f"{scratch}/live"}, f"{scratch}/backups")
    with monkeypatch.context() as patch:
        patch.setattr(backup, "_fingerprint", lambda _: object())
        with pytest.raises(backup.BackupError):
            backup.back_up(spark, {"t": f"{scratch}/live"}, f"{scratch}/backups")
    table([(5, 5)]).write.mode("append").partitionBy("year").parquet(f"{scratch}/live")
    restored = spark.read.parquet(backup.restore(spark, f"{scratch}/backups", f"{scratch}/new", {"t": ["year"]})["t"])
    report = lambda old: tuple(backup.compare_tables({"t": old}, {"t": restored}).first())
    assert report(table([(1, 1), (1, 1), (None, 2)])) == ("t", 3, 3, 0, 0)
    assert report(table([(1, 1), (7, 7)])) == ("t", 2, 3, 1, 2)
    assert report(table([]))[1:] == (0, 3, 0, 3)


def test_equal_tables_are_compared_without_shuffling_their_rows(spark):
    rows = [(i, None if i % 3 else i, f"row {i % 50}") for i in range(2000)]
    table = lambda rows: spark.createDataFrame(rows, "a int, b int, c string").repartition(3)
    sides = lambda new: table(rows).withColumn("_n", F.lit(1)).unionByName(table(new).withColumn("_n", F.lit(-1)))
    assert backup.differing_rows(sides(rows[::-1]), ["a", "b", "c"])[1].count() == 0
    few = backup.differing_rows(sides([*rows[1:], rows[5]]), ["a", "b", "c"])[1]
    assert 2 <= few.count() < 40
    report = lambda new: tuple(backup.compare_tables({"t": table(rows)}, {"t": table(new)}).first())
    assert report(rows) == ("t", 2000, 2000, 0, 0)
    assert report([*rows[1:], rows[5], rows[5]]) == ("t", 2000, 2001, 1, 2)


def test_a_value_that_changes_places_with_a_null_is_a_change(spark):
    table = lambda *row: spark.createDataFrame([row], "a int, b int")
    assert tuple(backup.compare_tables({"t": table(1, None)}, {"t": table(None, 1)}).first()) == ("t", 1, 1, 1, 1)
    assert backup._fingerprint(table(1, None)) != backup._fingerprint(table(None, 1))
