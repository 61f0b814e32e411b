"""Adding days to a stored warehouse, and the indicators whose numbers need a tolerance."""

import os

import pytest

from cellscope import runs


def test_days_are_added_once_and_kept(spark, data_dir, scratch):
    root, stored = os.path.join(data_dir, "odd"), f"{scratch}/warehouse"
    first = runs.refresh_warehouse_day(spark, root, stored, "2024-09-30").collect()
    assert {(r.table_name, str(r.load_day)) for r in first} == {
        ("mobile_events_uncompressed", "2024-09-30"), ("mobile_events_compressed", "2024-09-30")}
    both = sorted(runs.refresh_warehouse_day(spark, root, stored, "2024-10-01").collect())
    assert len(both) == 4 and set(first) < set(both)
    assert sorted(runs.refresh_warehouse_day(spark, root, stored, "2024-09-30").collect()) == both
    assert sorted(runs.refresh_warehouse_day(spark, root, stored, "2031-01-01").collect()) == both
