"""Stored video-fetch responses: flattening and completeness of page chains.

Each response body is ``{"data": [video, ...], "pagination": {"cursor": ...}}``
with an empty pagination object on the last page. A failed request stores
a null body and ends its attempt; the next attempt restarts at page 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from livecast.functions.parse import integer_id, utc_timestamp
from livecast.functions.times import utc_date

# Elements are read as string maps so that a key present with a null value
# can be told apart from a missing key.
BODY_SCHEMA = T.StructType([
    T.StructField("data", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
    T.StructField("pagination", T.MapType(T.StringType(), T.StringType())),
])

PAGE_KEYS = ["user_id", "attempt", "page_no"]


def parse_bodies(pages: DataFrame) -> DataFrame:
    """Parse each stored body once; copies of a page are kept once.

    A copy with a body beats one without; ``fetched_at`` is the earliest.
    """
    once = pages.groupBy(*PAGE_KEYS).agg(F.max("body").alias("body"), F.min("fetched_at").alias("fetched_at"))
    return once.withColumn("_body", F.from_json("body", BODY_SCHEMA))


def flatten(parsed: DataFrame) -> DataFrame:
    """One row per listed video, with its 0-based place in the page."""
    items = parsed.where(F.col("body").isNotNull()).select(
        *PAGE_KEYS, F.posexplode("_body.data").alias("item_pos", "m")
    )
    m = F.col("m")
    return items.select(
        *PAGE_KEYS,
        F.col("item_pos").cast("int").alias("item_pos"),
        integer_id(m["id"]).alias("id"),
        integer_id(m["stream_id"]).alias("stream_id"),
        F.coalesce(F.map_contains_key(m, "stream_id"), F.lit(False)).alias("has_stream_id_key"),
        integer_id(m["user_id"]).alias("video_user_id"),
        utc_timestamp(m["created_at"]).alias("created_at"),
        m["view_count"].try_cast("long").alias("view_count"),
        m["type"].alias("type"),
        m["duration"].alias("duration"),
    )


def attempt_status(parsed: DataFrame) -> DataFrame:
    """Per (user_id, attempt): whether its page chain succeeded.

    Complete when pages 0..k are all present with a list of videos, page k
    has an empty pagination object and all others a filled one, and every
    page with videos has the stream_id key in at least one of them. An empty
    listing succeeds; an error page, cut-off JSON or a page without
    pagination fails the attempt.
    """
    data = F.col("_body.data")
    page_ok = (F.coalesce(F.size(data), F.lit(-1)) == 0) | F.exists(
        data, lambda m: F.coalesce(F.map_contains_key(m, "stream_id"), F.lit(False))
    )
    pages = parsed.select(
        "user_id", "attempt", "page_no",
        data.isNull().alias("_failed"),
        (F.coalesce(F.size("_body.pagination"), F.lit(-1)) == 0).alias("_last_marker"),
        (F.coalesce(F.size("_body.pagination"), F.lit(-1)) > 0).alias("_more"),
        F.coalesce(page_ok, F.lit(False)).alias("_page_ok"),
    )
    per = pages.groupBy("user_id", "attempt").agg(
        F.count("*").alias("_pages"),
        F.min("page_no").alias("_first"),
        F.max("page_no").alias("_last"),
        F.count_if("_failed").alias("_failures"),
        F.count_if("_last_marker").alias("_markers"),
        F.count_if("_more").alias("_followed"),
        F.max(F.when(F.col("_last_marker"), F.col("page_no"))).alias("_marker_page"),
        F.bool_and("_page_ok").alias("_all_ok"),
    )
    complete = (
        (F.col("_first") == 0)
        & (F.col("_pages") == F.col("_last") + 1)
        & (F.col("_failures") == 0)
        & (F.col("_markers") == 1)
        & (F.col("_followed") == F.col("_last"))
        & (F.col("_marker_page") == F.col("_last"))
        & F.col("_all_ok")
    )
    return per.select("user_id", "attempt", F.coalesce(complete, F.lit(False)).alias("complete"))


def first_complete_attempts(status: DataFrame) -> DataFrame:
    """Per user, the lowest-numbered complete attempt."""
    return status.where("complete").groupBy("user_id").agg(F.min("attempt").alias("attempt"))


def response_fields(pages: DataFrame) -> DataFrame:
    """Per UTC fetch day and field of the listed videos: how many carry it, and with which JSON types.

    ``pages_without`` counts the pages with videos none of which carries the
    field. A field found on any day has a row for every day with videos. Pages
    that aren't JSON, or hold no list of videos, add nothing. Call ``checkpoint_dir`` first.
    """
    items = F.try_variant_get(F.try_parse_json("body"), "$.data", "array<variant>")
    videos = F.filter(F.transform(items, lambda v: F.try_variant_get(v, "$", "map<string,variant>")), lambda m: m.isNotNull())

    def entry(field: Column, kind: Column) -> Column:
        return F.struct(field.alias("field"), kind.alias("kind"))

    # A video and a page each count once without a field, for the day's totals.
    unnamed = F.lit(None).cast("string")
    fields = F.flatten(F.transform("videos", lambda m: F.transform(F.map_entries(m), lambda e: entry(e["key"], F.schema_of_variant(e["value"])))))
    found = F.concat(
        fields,
        F.transform(F.array_distinct(F.transform(fields, lambda e: e["field"])), lambda k: entry(k, F.lit("page"))),
        F.transform("videos", lambda _: entry(unnamed, F.lit("video"))),
        F.array(entry(unnamed, F.lit("page"))),
    )
    rows = pages.select(utc_date("fetched_at").alias("day"), videos.alias("videos")).where(F.size("videos") > 0)
    kind = F.col("kind")
    tests = {
        "nulls": kind == "VOID", "strings": kind == "STRING", "booleans": kind == "BOOLEAN",
        "nested": kind.startswith("OBJECT") | kind.startswith("ARRAY"), "pages": kind == "page",
    }
    counted = rows.select("day", F.inline(found)).groupBy("day", "field").agg(
        F.count_if(kind != "page").alias("present"), *(F.count_if(test).alias(name) for name, test in tests.items())
    ).checkpoint()
    days = counted.where("field is null").select("day", F.col("present").alias("videos"), F.col("pages").alias("all_pages"))
    named = counted.where("field is not null")
    calendar = F.broadcast(days.agg(F.collect_list(F.struct(*days.columns)).alias("days")))  # one row
    grid = named.select("field").distinct().join(calendar).select("field", F.inline("days"))
    same_day = F.col("n.day").eqNullSafe(F.col("g.day")) & (F.col("n.field") == F.col("g.field"))

    def number(name: str) -> Column:
        return F.coalesce(F.col(f"n.{name}"), F.lit(0))

    numbers = number("present") - number("nulls") - number("strings") - number("booleans") - number("nested")
    return grid.alias("g").join(named.alias("n"), same_day, "left").select(
        "g.day", "g.field", number("present").alias("present"), (F.col("videos") - number("present")).alias("absent"),
        number("nulls").alias("nulls"), number("strings").alias("strings"), numbers.alias("numbers"),
        number("booleans").alias("booleans"), number("nested").alias("nested"),
        (F.col("all_pages") - number("pages")).alias("pages_without"),
    )
