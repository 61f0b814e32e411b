"""Approximate counts, the GeoJSON export, the published views and the quarantine load."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellscope import runs
from cellscope.functions.time import hour_bucket
from cellscope.layout import RawFeeds
from cellscope.plans import export, inputs, loads, quality, views
from cellscope.sources.events import read_text_day
from cellscope.sources.warehouse import Warehouse


def within(approx, exact):
    return abs(approx - exact) <= (2 if exact < 40 else 0.05 * exact)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_approximate_counts(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    full = inputs.full_day(spark, RawFeeds.under(root))
    exact = {r.hour: r.n for r in full.groupBy(hour_bucket("timestamp").alias("hour"))
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    approx = {r.hour: r.approx_user_count for r in runs.approx_unique_users_per_hour(spark, root).collect()}
    assert approx.keys() == exact.keys()
    assert all(within(approx[h], exact[h]) for h in exact)

    exact = {(r.lau_id, r.date): r.user_count for r in runs.unique_users_per_lau_per_day(spark, root).collect()}
    approx = {(r.lau_id, r.date): r.approx_user_count for r in runs.approx_users_per_lau_per_day(spark, root).collect()}
    assert approx.keys() == exact.keys()
    assert all(within(approx[k], exact[k]) for k in exact)

    exact_hist = runs.user_location_distribution(spark, root).collect()
    approx_hist = runs.approx_user_location_distribution(spark, root).collect()
    assert sum(r.user_count for r in approx_hist) == sum(r.user_count for r in exact_hist)


def test_geojson_round_trip(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    population = runs.lau_population_map(spark, root)
    path = export.write_geojson(population, f"{scratch}/export")
    with open(path.replace("file:", ""), encoding="utf-8") as handle:
        collection = json.load(handle)
    assert collection["type"] == "FeatureCollection"
    assert "3035" in collection["crs"]["properties"]["name"]
    back = {r.lau_id: (r.lau_name, r.user_count, r.n_vertices)
            for r in export.read_population_geojson(spark, path).collect()}
    expected = {r.lau_id: (r.lau_name, r.user_count, sum(len(ring) for part in r.geometry for ring in part))
                for r in population.collect()}
    assert back == expected and len(collection["features"]) == len(expected)


def test_views_answer_through_sql(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    feeds = RawFeeds.under(root)
    wh = Warehouse(spark, f"{scratch}/wh")
    counts = {r.table: r.row_count for r in loads.load_all(spark, feeds, wh, f"{scratch}/stage").collect()}
    assert counts == {
        "mobile_events_compressed": runs.table_row_count(spark, root).first()["count"],
        "mobile_events_uncompressed": inputs.full_day(spark, feeds).count(),
        "cell_plan": inputs.cell_mapping(spark, feeds).count(),
        "lau": inputs.areas(spark, feeds).count(),
    }
    names = views.register_views(wh)
    assert len(names) == 10
    via_sql = Counter(tuple(r) for r in spark.sql("SELECT * FROM view_users_per_lau_day_night").collect())
    direct = Counter(tuple(r) for r in runs.users_per_lau_day_night(spark, root).collect())
    assert via_sql == direct
    hours = [tuple(r) for r in spark.sql("SELECT * FROM agg_events_per_hour").collect()]
    assert hours == [tuple(r) for r in runs.events_per_hour(spark, root).collect()]


def test_quarantine_load_splits_rows(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    feeds = RawFeeds.under(root)
    wh = Warehouse(spark, f"{scratch}/wh")
    bad = loads.load_with_quarantine(wh, spark, feeds, f"{scratch}/quarantine")
    good = wh.read("mobile_events_uncompressed")
    flagged = quality.quarantine_bad_events(inputs.raw_day(spark, feeds), read_text_day(spark, feeds, "2024-10-01"))
    assert Counter(tuple(r) for r in bad.collect()) == Counter(tuple(r) for r in flagged.collect())
    assert good.count() + bad.count() == inputs.full_day(spark, feeds).count()
    assert good.where("user_id IS NULL OR user_id = '' OR cell_id IS NULL OR timestamp IS NULL").count() == 0
