"""Normalisation of both feeds and compression laws."""

import datetime as dt


from cellscope.operators.compress import compress_events
from cellscope.operators.normalize import normalize_events


def test_binary_feed(spark):
    # Made-up ids: two bytes, empty bytes and NULL.
    raw = spark.createDataFrame(
        [(bytes.fromhex("0aff"), "007", dt.datetime(2024, 10, 1, 7, 0)), (b"", "7", None), (None, None, None)],
        "user_id BINARY, cell_id STRING, timestamp TIMESTAMP_NTZ")
    rows = normalize_events(raw).collect()
    assert [(r.user_id, r.cell_id, r.date) for r in rows] == [
        ("0aff", "007", dt.date(2024, 10, 1)), ("", "7", None), (None, None, None)]


def test_text_feed_time_formats(spark):
    # Made-up times, some deliberately malformed.
    texts = ["2024-10-01 07:05:09", "2024-10-01T07:05:09.250", "01.10.2024 07:05:09", "", None,
             "2024-13-01 07:05:09", "2024-10-01"]
    raw = spark.createDataFrame([("0AFF", 248010000001001, t) for t in texts],
                                "user_id STRING, cell_id BIGINT, timestamp STRING")
    rows = normalize_events(raw).collect()
    assert rows[0].timestamp == dt.datetime(2024, 10, 1, 7, 5, 9)
    assert rows[1].timestamp == dt.datetime(2024, 10, 1, 7, 5, 9, 250000)
    assert [r.timestamp for r in rows[2:]] == [None] * 5
    assert {r.user_id for r in rows} == {"0AFF"}
    assert {r.cell_id for r in rows} == {"248010000001001"}
    assert len(rows) == len(texts)


def test_compression_laws(spark):
    t = dt.datetime(2024, 10, 1, 7, 0)
    raw = spark.createDataFrame(
        [(b"\x01", "c", t), (b"\x01", "c", t + dt.timedelta(minutes=10)), (b"\x01", "c", t + dt.timedelta(minutes=50)),
         (b"\x01", "c", t + dt.timedelta(days=1)), (b"\x01", "c", t), (None, None, None), (None, None, None),
         (b"\x02", None, t)],
        "user_id BINARY, cell_id STRING, timestamp TIMESTAMP_NTZ")
    once = compress_events(raw)
    rows = sorted((r.user_id or b"", r.cell_id or "", r.timestamp or dt.datetime.min) for r in once.collect())
    assert len(rows) % 2 == 0
    assert len(rows) == 8
    assert (b"\x01", "c", t + dt.timedelta(minutes=10)) not in rows
    twice = sorted((r.user_id or b"", r.cell_id or "", r.timestamp or dt.datetime.min)
                   for r in compress_events(once).collect())
    assert twice == rows
    assert once.schema == raw.schema


def test_hour_bucket_ignores_session_zone(spark):
    from cellscope.functions.time import hour_bucket

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Tallinn")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 3, 30),)], "ts TIMESTAMP_NTZ")
        assert df.select(hour_bucket("ts").alias("h")).first().h == dt.datetime(2024, 3, 31, 3, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
