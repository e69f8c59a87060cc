"""Values at the edge of what the parsers and fetch rules accept. All are made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from livecast.functions.parse import duration_seconds, integer_id, string_list, utc_timestamp
from livecast.functions.times import utc_date, utc_text, utc_wall_clock
from livecast.operators import fetches, series
from livecast.sources.csv_files import read_csv, write_csv


def one(spark, value, parse):
    return spark.createDataFrame([(value,)], "v string").select(parse("v").alias("x")).first().x


def test_long_lists_parse(spark):
    tag = "x" * 100_000
    assert one(spark, f"['{tag}']", string_list) == [tag]
    assert one(spark, str(["a'b", *["tag"] * 10_000]), string_list) == ["a'b", *["tag"] * 10_000]
    assert one(spark, f"['{tag}", string_list) is None


@pytest.mark.parametrize("parse, text", [
    (duration_seconds, "58s"), (integer_id, "5"), (utc_timestamp, "2025-01-01T00:00:00Z"), (string_list, "['a']"),
])
def test_a_trailing_newline_is_other_text(spark, parse, text):
    assert one(spark, text, parse) is not None and one(spark, text + "\n", parse) is None


def test_utc_text_where_summer_time_ends(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        seconds = [1761438600 + 1800 * i for i in range(5)]  # 00:30 to 02:30 UTC on 2025-10-26
        df = spark.createDataFrame([(s,) for s in seconds], "s long").withColumn("t", F.timestamp_seconds("s"))
        rows = df.select("s", utc_text("t").alias("x"), utc_date("t").alias("d"), utc_wall_clock("t").alias("w")).collect()
        for r in rows:
            expected = dt.datetime.fromtimestamp(r.s, dt.timezone.utc).replace(tzinfo=None)
            assert r.x == expected.strftime("%Y-%m-%dT%H:%M:%SZ") and r.d == expected.date() and r.w == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def page(more, **keys):
    return json.dumps({"data": [{"id": "1", "stream_id": None}], "pagination": {"cursor": "x"} if more else {}} | keys)


@pytest.mark.parametrize("pages, complete", [
    ([page(True), page(True), page(False)], True),
    ([page(True), "<html>busy</html>", page(False)], False),
    ([page(True), page(True)[:40], page(False)], False),
    ([page(True), page(True, pagination=None), page(False)], False),
    ([page(False, data=[])], True),
    ([page(True), None], False),
])
def test_page_chains(spark, pages, complete):
    rows = [(1, 1, i, None, body) for i, body in enumerate(pages)]
    df = spark.createDataFrame(rows, "user_id long, attempt int, page_no int, fetched_at timestamp, body string")
    assert fetches.attempt_status(fetches.parse_bodies(df)).first().complete is complete


def test_a_copy_without_a_body_never_wins(spark):
    rows = [(1, 1, 0, None, None), (1, 1, 0, None, page(False)), (1, 1, 0, None, None)]
    df = spark.createDataFrame(rows, "user_id long, attempt int, page_no int, fetched_at timestamp, body string")
    assert fetches.flatten(fetches.parse_bodies(df)).count() == 1


def test_exported_lists_keep_null_elements(spark, scratch):
    df = spark.createDataFrame([(1, ["a", None]), (2, []), (3, None), (4, [""])], "id long, tags array<string>")
    write_csv(df, f"{scratch}/lists")
    assert sorted(map(str, read_csv(spark, f"{scratch}/lists", df.schema).collect())) == sorted(map(str, df.collect()))


def test_positions_of_rows_without_a_group(spark):
    df = spark.createDataFrame([(None, 2, 5), (None, 1, 6), ("a", None, 7)], "g string, v long, id long")
    found = series.ordered_positions(df, ["g"], F.col("v"), ["id"], chunks=3).collect()
    assert {(r.g, r.id, r.position) for r in found} == {(None, 5, 2), (None, 6, 1), ("a", 7, 1)}
