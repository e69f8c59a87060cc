"""CSV export of the curated tables for the analysis notebooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livecast.operators import curate, profiles
from livecast.plans.profiles import profiles_of
from livecast.plans.streams import curated
from livecast.plans.videos import curated_videos
from livecast.session import output_dir
from livecast.sources.csv_files import new_export, read_csv, write_csv


def export_curated_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export curated broadcasts, videos and profiles as header CSV files.

    Lists are written as JSON text and times as 'yyyy-MM-ddTHH:mm:ssZ'. Each
    file set is read back under its typed schema and compared with what was
    exported; one row per table reports rows written, rows read back and
    rows that differ in either direction (0 when the round trip is exact).
    """
    exports = {
        "streams": curated(spark, root).select(*curate.CURATED_STREAM_COLUMNS),
        "videos": curated_videos(spark, root),
        "profiles": profiles_of(spark, root).select(*profiles.PROFILE_COLUMNS),
    }
    reports = []
    for name, table in exports.items():
        path = new_export(output_dir(spark, f"export_{name}_csv", root))
        write_csv(table, path)
        back = read_csv(spark, path, table.schema)
        reports.append(round_trip_report(table, back).select(
            F.lit(name).alias("table"), F.lit(path).alias("path"), "rows", "read_back", "differing"
        ))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def round_trip_report(table: DataFrame, back: DataFrame) -> DataFrame:
    """Rows exported, rows read back, and rows in one but not the other.

    Both sides are unioned with a +1/-1 mark and grouped on every column:
    a group whose marks do not cancel holds differing rows. One shuffle,
    instead of a multiset difference in each direction.
    """
    marked = table.withColumn("_side", F.lit(1)).unionByName(back.withColumn("_side", F.lit(-1)))
    groups = marked.groupBy(*table.columns).agg(
        F.count_if(F.col("_side") == 1).alias("_out"),
        F.count_if(F.col("_side") == -1).alias("_in"),
    )
    return groups.agg(
        F.coalesce(F.sum("_out"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("_in"), F.lit(0)).cast("long").alias("read_back"),
        F.coalesce(F.sum(F.abs(F.col("_out") - F.col("_in"))), F.lit(0)).cast("long").alias("differing"),
    )
