"""Views survive reloads, empty days load, and the published lookup holds each pair once."""

import datetime as dt

from pyspark.sql import functions as F

from cellscope import runs
from cellscope.functions.time import parse_event_time
from cellscope.layout import RawFeeds
from cellscope.plans import inputs, loads, views
from cellscope.sources.warehouse import CELL_PLAN, COMPRESSED_EVENTS, FULL_EVENTS, LAU, Warehouse


def test_views_show_reloaded_tables(spark, data_dir, scratch):
    feeds, wh = RawFeeds.under(f"{data_dir}/sf0.001"), Warehouse(spark, f"{scratch}/warehouse")
    loads.load_all(spark, feeds, wh, scratch)
    views.register_views(wh)
    before = spark.table("agg_events_per_hour").count()
    loads.load_all(spark, feeds, wh, scratch)
    assert spark.table("agg_events_per_hour").count() == before > 0
    lookup = spark.table("cell_lau")
    assert lookup.columns == ["cell_id", "lau_id", "lau_name"] and lookup.count() == lookup.distinct().count()


def test_views_place_cells_that_a_later_load_added(spark, data_dir, scratch):
    feeds, wh = RawFeeds.under(f"{data_dir}/sf0.001"), Warehouse(spark, f"{scratch}/warehouse")
    loads.load_all(spark, feeds, wh, scratch)
    mapping = inputs.cell_mapping(spark, feeds)
    busy = spark.read.parquet(feeds.events).groupBy("cell_id").count().join(mapping.where("lau_id IS NOT NULL"), "cell_id") \
        .orderBy(F.desc("count"), "cell_id").first()["cell_id"]
    users = lambda: spark.table("unique_users_per_lau_per_day").agg(F.sum("user_count")).first()[0]
    loads.load_cell_plan(wh, mapping.where(F.col("cell_id") != busy))
    views.register_views(wh)
    before = users()
    loads.load_cell_plan(wh, mapping)
    assert users() > before > 0


def test_day_folders_shared_by_both_feeds_load_the_same_tables(spark, data_dir, scratch):
    flat = RawFeeds.under(f"{data_dir}/sf0.001")
    events = spark.read.parquet(flat.events)
    for month, day in ((9, 30), (10, 1)):
        own = events.where((F.col("month") == month) & (F.col("day") == day)).drop("year", "month", "day")
        own.repartition(3).write.parquet(f"{scratch}/events/year=2024/month={month}/day={day}")
    spark.read.parquet(flat.events_text).write.mode("append").parquet(f"{scratch}/events/year=2024/month=10/day=1")
    tree = RawFeeds.tree(f"{scratch}/events", flat.cell_files, flat.boundaries)
    for day in ("2024-09-30", "2024-10-01"):
        tables = []
        for name, feeds in (("flat", flat), ("tree", tree)):
            wh = Warehouse(spark, f"{scratch}/{name}")
            loads.load_all(spark, feeds, wh, f"{scratch}/{name}-stage", day)
            tables.append([wh.read(table) for table in (COMPRESSED_EVENTS, FULL_EVENTS, CELL_PLAN, LAU)])
        for one, two in zip(*tables):
            assert one.columns == two.columns and one.count() == two.count() > 0
            assert one.exceptAll(two).isEmpty()
    checked = [loads.load_with_quarantine(Warehouse(spark, f"{scratch}/{name}-checked"), spark, feeds, f"{scratch}/{name}-bad")
               for name, feeds in (("flat", flat), ("tree", tree))]
    assert checked[0].count() == checked[1].count() > 0 and checked[0].exceptAll(checked[1]).isEmpty()


def test_empty_first_day_leaves_a_readable_table(spark, data_dir, scratch):
    feeds, wh = RawFeeds.under(f"{data_dir}/sf0.001"), Warehouse(spark, f"{scratch}/warehouse")
    assert loads.load_event_days(wh, spark, feeds, ["2023-01-01"]).count() == 0
    assert loads.load_event_days(wh, spark, feeds, ["2023-01-01", "2024-10-02"]).count() > 0


def test_time_text_with_a_trailing_line_break_is_no_time(spark):
    texts = spark.createDataFrame([("2024-10-01 10:00:00\n",), ("2024-10-01 10:00:00",)], "t string")
    parsed = [r[0] for r in texts.select(parse_event_time(F.col("t"), texts.schema["t"].dataType)).collect()]
    assert parsed == [None, dt.datetime(2024, 10, 1, 10)]


def test_homes_count_the_nights_of_every_event_day(spark, data_dir):
    homes = runs.home_area_per_user(spark, f"{data_dir}/sf0.01")
    assert homes.agg(F.max("nights")).first()[0] == 4
