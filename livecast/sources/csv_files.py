"""Daily CSV files whose header changed over time, and CSV export.

The collector wrote one CSV file per day with a header line. Its column
set changed (``is_mature`` appeared before the last column), so a single
positional read would shift values into the wrong columns. Files are
grouped by header and each group is read under its own names, then the
groups are unioned by name.
"""

from __future__ import annotations

import csv
import io
import time
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from livecast.functions.parse import integer_id, string_list, utc_timestamp
from livecast.functions.times import utc_text

CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "mode": "PERMISSIVE"}

# Export keeps values byte for byte: no trimming, nulls as empty fields and
# empty strings as a quoted "". On reading, a quoted "" comes back as
# EMPTY_MARK, which is turned back into an empty string.
EMPTY_MARK = "\u0000"
EXPORT_OPTIONS = {
    **CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def new_export(path: str) -> str:
    """A folder for the next export under ``path``; names sort by time."""
    return f"{path.rstrip('/')}/export={time.time_ns():020d}"


def _header_names(line: str) -> list[str]:
    return next(csv.reader(io.StringIO(line)))


def file_headers(spark: SparkSession, path: str, suffix: str = "csv") -> DataFrame:
    """One row per file under ``path`` ending in ``suffix``: (file, header).

    The header is the first line of each file, found by Spark itself: the
    first row, in read order, of the split that starts at offset 0.
    """
    lines = (
        spark.read.option("pathGlobFilter", f"*{suffix}")
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("line_no"),
            "value",
        )
    )
    return (
        lines.where(F.col("block_start") == 0)
        .groupBy("file")
        .agg(F.min_by("value", "line_no").alias("header"))
    )


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Union keeping duplicates, aligned by name; missing columns become null."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def read_daily_csv(
    spark: SparkSession,
    path: str,
    required: tuple[str, ...] = ("id",),
    suffix: str = "csv",
    header_col: str | None = None,
) -> DataFrame | None:
    """Read every ``*csv`` file under ``path``, each under its own header.

    All values are strings. Files whose header lacks a ``required`` column
    are skipped, as are files with other suffixes. Folders named like
    ``cohort=a`` under ``path`` become columns. With ``header_col``, each row
    carries the header of its file. Returns None when no file qualifies.
    """
    headers = file_headers(spark, path, suffix).collect()
    groups: dict[str, list[str]] = defaultdict(list)
    for row in headers:
        if row["header"] is not None:
            groups[row["header"]].append(row["file"])
    frames = []
    for header, files in sorted(groups.items()):
        names = _header_names(header)
        if not set(required) <= set(names):
            continue
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        frame = spark.read.options(**CSV_OPTIONS).option("basePath", path).schema(schema).csv(sorted(files))
        frames.append(frame.withColumn(header_col, F.lit(header)) if header_col else frame)
    if not frames:
        return None
    return union_by_name(frames)


def _boolean_text(c: str) -> F.Column:
    lowered = F.lower(F.trim(F.col(c)))
    return F.when(lowered == "true", True).when(lowered == "false", False)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give string columns the types of ``schema``; add missing columns as null.

    Integer columns accept zero decimals ('771203.0'), booleans accept
    'True'/'False', timestamps accept 'yyyy-MM-ddTHH:mm:ssZ' and string
    arrays accept list literals or JSON arrays. Anything else becomes null.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        name, dtype = field.name, field.dataType
        if name not in present:
            cols.append(F.lit(None).cast(dtype).alias(name))
            continue
        source = dict(df.dtypes)[name]
        if source != "string" or isinstance(dtype, T.StringType):
            cols.append(F.col(name).cast(dtype).alias(name))
        elif isinstance(dtype, (T.LongType, T.IntegerType)):
            cols.append(integer_id(name).cast(dtype).alias(name))
        elif isinstance(dtype, T.BooleanType):
            cols.append(_boolean_text(name).alias(name))
        elif isinstance(dtype, T.TimestampType):
            cols.append(utc_timestamp(name).alias(name))
        elif isinstance(dtype, T.DateType):
            cols.append(F.try_to_date(F.col(name), "yyyy-MM-dd").alias(name))
        elif isinstance(dtype, T.ArrayType):
            # Exported lists are JSON, in which an element may be null.
            as_json = F.from_json(F.col(name), dtype, {"mode": "PERMISSIVE"})
            cols.append(F.coalesce(string_list(name), as_json).alias(name))
        else:
            cols.append(F.col(name).try_cast(dtype).alias(name))
    return df.select(cols)


def to_csv_frame(df: DataFrame) -> DataFrame:
    """Render a typed frame as CSV-safe text: lists as JSON, times as UTC text."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c)
        elif isinstance(field.dataType, T.TimestampType):
            c = utc_text(c)
        cols.append(c.alias(field.name))
    return df.select(cols)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a header CSV copy that :func:`read_csv` reads back unchanged.

    By default an existing folder is left alone (the write fails).
    """
    to_csv_frame(df).write.mode(mode).options(**EXPORT_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV copy written by :func:`write_csv` back into ``schema``."""
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.options(**EXPORT_OPTIONS).option("emptyValue", EMPTY_MARK).schema(as_text).csv(path)
    restored = raw.select([
        F.when(F.col(f.name) == EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        for f in as_text.fields
    ])
    return conform(restored, schema)
