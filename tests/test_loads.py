"""Loads are idempotent, reloads replace only their day, and plans stay distributed."""

import contextlib
import io
from collections import Counter

import pytest

from cellscope import runs
from cellscope.layout import RawFeeds
from cellscope.plans import inputs, loads
from cellscope.sources.warehouse import EVENT_SCHEMA, FULL_EVENTS, Warehouse


def test_loading_twice_leaves_one_copy(spark, data_dir, scratch):
    feeds = RawFeeds.under(f"{data_dir}/odd")
    wh = Warehouse(spark, f"{scratch}/wh")
    first = Counter(tuple(r) for r in loads.load_uncompressed_events(wh, spark, feeds).collect())
    second = Counter(tuple(r) for r in loads.load_uncompressed_events(wh, spark, feeds).collect())
    assert first == second
    compressed = loads.compress_events_job(spark, feeds, f"{scratch}/comp")
    a = Counter(tuple(r) for r in loads.load_compressed_events(wh, compressed).collect())
    b = Counter(tuple(r) for r in loads.load_compressed_events(wh, compressed).collect())
    assert a == b and sum(a.values()) % 2 == 0


def test_refill_keeps_definition(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    good = spark.createDataFrame([], EVENT_SCHEMA)
    wh.refill(good, "t", EVENT_SCHEMA)
    with pytest.raises(ValueError):
        wh.refill(good.drop("date"), "t", EVENT_SCHEMA)


def test_reloading_a_day_replaces_only_that_day(spark, data_dir, scratch):
    feeds = RawFeeds.under(f"{data_dir}/odd")
    wh = Warehouse(spark, f"{scratch}/wh")
    days = ["2024-09-30", "2024-10-01"]
    once = Counter(tuple(r) for r in loads.load_event_days(wh, spark, feeds, days).collect())
    again = Counter(tuple(r) for r in loads.load_event_days(wh, spark, feeds, days + ["2024-10-01"]).collect())
    assert once == again
    per_day = sum(inputs.full_day(spark, feeds, d).count() for d in days)
    assert sum(once.values()) == per_day
    assert wh.read(FULL_EVENTS).select("load_day").distinct().count() == 2


def test_plans_use_no_python_udf_and_prune_folders(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    plan = runs.users_per_lau_day_night(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EqualTo(day,1)" in explained(runs.read_day(spark, root))


def explained(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_day_folders_are_pruned(spark, data_dir, scratch):
    from cellscope.sources.events import read_day, read_events

    spark.read.parquet(f"{data_dir}/odd/net_events.parquet").write.partitionBy("year", "month", "day") \
        .parquet(f"{scratch}/events")
    day = read_day(read_events(spark, f"{scratch}/events"), "2024-10-01")
    plan = explained(day)
    assert "PartitionFilters" in plan and "(day#" in plan.split("PartitionFilters")[1].split("\n")[0]
    expected = spark.read.parquet(f"{data_dir}/odd/net_events.parquet").where("year = 2024 AND month = 10 AND day = 1")
    assert day.count() == expected.count()


def test_spatial_join_plans_equi_joins(spark, data_dir):
    plan = runs.cells_in_areas(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scale_settings_cover_the_input():
    from cellscope.session import scale_settings

    small = scale_settings(10 << 20, 8)
    big = scale_settings(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)


def test_command_line_runs_a_job(data_dir, scratch, spark):
    from cellscope.__main__ import job_names, main

    assert "users_per_lau_day_night" in job_names() and "_feeds" not in job_names()
    out = f"{scratch}/out"
    assert main(["events_per_hour_on_day", f"{data_dir}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).count() == runs.events_per_hour_on_day(spark, f"{data_dir}/sf0.001").count()


def test_reloading_an_emptied_day_clears_it(spark, scratch):
    import datetime as dt

    wh = Warehouse(spark, f"{scratch}/wh")
    rows = spark.createDataFrame([("u", "c", dt.datetime(2024, 10, 1, 8), dt.date(2024, 10, 1), dt.date(2024, 10, 1)),
                                  ("u", "c", dt.datetime(2024, 10, 2, 8), dt.date(2024, 10, 2), dt.date(2024, 10, 2))],
                                 "user_id STRING, cell_id STRING, timestamp TIMESTAMP_NTZ, date DATE, load_day DATE")
    wh.replace(rows, "t", partition_by=("load_day",))
    empty = rows.where("false")
    after = wh.replace_partition(empty, "t", "load_day", "2024-10-02")
    assert [r.load_day for r in after.collect()] == [dt.date(2024, 10, 1)]


def test_work_dir_reads_the_session_setting(spark):
    from cellscope.session import new_run_dir, work_dir

    configured = spark.conf.get("spark.checkpoint.dir")
    assert work_dir(spark) == configured.rstrip("/")
    first, second = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert first != second and first.startswith(configured.rstrip("/") + "/x-")
