"""Laws that tie the queries to each other, checked on the dirty tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellscope import runs
from cellscope.layout import RawFeeds
from cellscope.operators.normalize import normalize_events
from cellscope.plans import activity, areas, inputs, quality

DAY = "2024-10-01"


@pytest.fixture(scope="module")
def world(spark, data_dir):
    root = f"{data_dir}/odd"
    feeds = RawFeeds.under(root)
    binary_full = normalize_events(inputs.raw_day(spark, feeds, DAY))
    return {"root": root, "feeds": feeds, "comp": inputs.compressed_day(spark, feeds),
            "binary_full": binary_full, "full": inputs.full_day(spark, feeds),
            "lookup": inputs.area_lookup(spark, feeds), "areas": inputs.areas(spark, feeds),
            "raw": inputs.raw_events(spark, feeds)}


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_distribution_sums_to_users(world):
    full = world["full"]
    users = full.select("user_id").distinct().count()
    assert sum(r.user_count for r in activity.user_location_distribution(full).collect()) == users


def test_compressed_and_full_agree_on_distinct_counts(world):
    comp, full = world["comp"], world["binary_full"]
    assert rows(activity.unique_users_per_hour(comp)) == rows(activity.unique_users_per_hour(full))
    per_user = activity.unique_locations_per_user_per_day(full).withColumnRenamed("unique_locations", "unique_cell_count")
    assert rows(activity.cell_count_per_user_per_day(comp)) == rows(per_user)
    assert rows(areas.users_per_lau_per_day(comp, world["lookup"])) == \
        rows(areas.unique_users_per_lau_per_day(full, world["lookup"]))


def test_event_counts_are_even_and_twice_the_groups(world):
    counts = [r.event_count for r in activity.events_per_hour(world["comp"]).collect()]
    assert all(c % 2 == 0 for c in counts)
    ratio = {r.folder_day.isoformat(): r for r in quality.compression_ratio_per_day(world["raw"]).collect()}
    assert activity.table_row_count(world["comp"]).first()["count"] == ratio[DAY].compressed_rows


def test_area_on_day_bounds_day_and_night(world):
    on_day = {r.lau_id: r.user_count for r in
              areas.unique_users_per_lau_on_day(world["comp"], world["lookup"], DAY).collect()}
    dn = areas.users_per_lau_day_night(world["binary_full"], world["lookup"], world["areas"], DAY).collect()
    for r in dn:
        total = on_day.get(r.lau_id, 0)
        assert max(r.day_users, r.night_users) <= total <= r.day_users + r.night_users


def test_hourly_area_counts_stay_within_daily(world):
    daily = {(r.lau_id, r.date): r.user_count
             for r in areas.unique_users_per_lau_per_day(world["full"], world["lookup"]).collect()}
    for r in areas.unique_users_per_lau_per_hour(world["full"], world["lookup"]).collect():
        if r.hour is not None:
            assert r.user_count <= daily[(r.lau_id, r.hour.date())]


def test_events_with_area_contains_the_inner_join(world):
    enriched = areas.events_with_area(world["full"], world["lookup"])
    inner = areas.with_area(world["full"], world["lookup"]).select(*enriched.columns)
    assert rows(enriched.where(F.col("lau_id").isNotNull())) == rows(inner)
    unplaced = enriched.where(F.col("lau_id").isNull()).count()
    assert enriched.count() - unplaced == inner.count()


def test_late_and_on_time_rows_cover_the_feed(world):
    raw = world["raw"]
    late = sum(r.row_count for r in quality.late_events_report(raw).collect())
    on_time = raw.where(F.to_date("timestamp") == F.make_date("year", "month", "day")).count()
    assert late + on_time == raw.count()


def test_duplicate_report_law(world):
    raw = world["raw"]
    dup = quality.duplicate_events_report(raw).collect()
    assert sum(r.copies for r in dup) - len(dup) == raw.count() - raw.distinct().count()


def test_quarantine_and_loadable_rows_cover_the_folder(world, spark):
    root = world["root"]
    bad = runs.quarantine_bad_events(spark, root).count()
    good = world["full"].where("user_id IS NOT NULL AND user_id <> '' AND cell_id IS NOT NULL "
                               "AND timestamp IS NOT NULL").count()
    assert bad + good == world["full"].count()
