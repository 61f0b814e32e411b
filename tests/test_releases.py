"""Tables change in one switch: stopped loads stay hidden, and earlier versions come back whole."""

import datetime as dt
from itertools import islice

import pytest
from pyspark.sql import functions as F

from cellscope import runs
from cellscope.layout import RawFeeds
from cellscope.plans import loads
from cellscope.sources.releases import Releases

DAY, NEXT = dt.date(2024, 9, 30), dt.date(2024, 10, 1)


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "n long")


def test_readers_see_whole_versions(spark, scratch):
    releases = Releases(spark, f"{scratch}/tables")
    releases.publish([releases.write(numbers(spark, 1, 2), "events", DAY), releases.write(numbers(spark, 5), "areas")])
    names = releases.register("whole_versions")
    seen = lambda: {name: sorted((r["n"], r["version"]) for r in spark.newSession().table(f"whole_versions.{name}").collect())
                    for name in names}
    first = seen()
    assert first == {"events": [(1, 1), (2, 1)], "areas": [(5, 1)]}
    began = releases.read("events")
    hidden = releases.write(numbers(spark, 3), "events", NEXT)
    assert seen() == first
    releases.publish([hidden, releases.write(numbers(spark, 6, 7), "areas")], keep_others=True)
    assert seen() == {"events": [(1, 2), (2, 2), (3, 2)], "areas": [(6, 2), (7, 2)]}
    assert sorted(r["n"] for r in began.collect()) == [1, 2]
    releases.publish([releases.write(numbers(spark), "events", DAY)], keep_others=True)
    assert [tuple(r) for r in releases.read("events").collect()] == [(3, NEXT)]
    releases.republish(1)
    assert seen() == first
    with pytest.raises(ValueError):
        releases.republish(9)


def test_a_stopped_refresh_loses_nothing(spark, data_dir, scratch):
    root, stored = f"{data_dir}/sf0.001", f"{scratch}/warehouse"
    before = sorted(runs.refresh_warehouse_day(spark, root, stored, "2024-10-01").collect())
    releases, feeds = Releases(spark, stored), RawFeeds.under(root)
    for written in range(1, 5):
        list(islice(loads.written_tables(spark, feeds, releases, "2024-10-01"), written))
        assert sorted(loads.stored_event_days(releases).collect()) == before


def test_stored_results_equal_the_queries(spark, data_dir, scratch):
    root, stored = f"{data_dir}/sf0.001", f"{scratch}/warehouse"
    runs.refresh_warehouse_day(spark, root, stored, "2024-10-01")
    first = {(r["query_name"], str(r["day"])): (r["row_count"], r["total"])
             for r in runs.store_view_results(spark, root, stored).collect()}
    assert len(first) == 7 + 3 * 4
    for query, last in ((runs.events_per_hour, "event_count"), (runs.users_per_lau_per_day, "user_count"),
                        (runs.user_location_distribution, None), (runs.unique_users_per_lau_per_day, "user_count")):
        rows = query(spark, root)
        total = rows.agg(F.count("*"), F.sum(last or rows.columns[-1])).first()
        assert first[query.__name__, "None"] == tuple(total)
    night = runs.users_per_lau_day_night(spark, root)
    assert first["users_per_lau_day_night", "2024-10-01"] == tuple(night.agg(F.count("*"), F.sum("night_users")).first())
    again = {(r["query_name"], str(r["day"])): (r["row_count"], r["total"])
             for r in runs.store_view_results(spark, root, stored).collect()}
    assert again == first
