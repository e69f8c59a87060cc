"""Curated broadcasts, kept up to date from a stream of stored stream-end rows.

The streaming aggregation holds, per (cohort, id), the best row seen so far
(latest end, a null end beating every time, then most viewers, then the
smallest title) in the checkpointed state store: that state is the curated
table. Update mode emits only the keys a micro-batch changed, and each
micro-batch appends them to the table's change log under its batch id. A
replayed batch rewrites its own folder, so restarts neither lose nor repeat
rows. Readers take the newest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from livecast.operators import curate
from livecast.streaming import common

CURATED_COLUMNS = [
    "cohort", "id", "user_id", "game_id", "title", "viewer_count", "started_at", "ended_at", "tags",
]


def best_rows_stream(stream_ends: DataFrame) -> DataFrame:
    """Per (cohort, id), the best typed row seen so far (a streaming aggregate)."""
    typed = curate.typed_stream_ends(stream_ends).where(F.col("id").isNotNull()) \
        .select(*curate.CURATED_STREAM_COLUMNS)
    return curate.pick_one(typed, ["cohort", "id"], curate.stream_order())


def write_changes(batch: DataFrame, batch_id: int, path: str) -> None:
    """Append a micro-batch's changed rows to the change log, idempotently."""
    (
        batch.withColumn("batch", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def _newest(log: DataFrame) -> DataFrame:
    rest = [c for c in log.columns if c not in ("cohort", "id", "batch")]
    return (
        log.groupBy("cohort", "id")
        .agg(F.max_by(F.struct(*rest, "batch"), "batch").alias("_row"))
        .select("cohort", "id", *[F.col(f"_row.{c}").alias(c) for c in rest], F.col("_row.batch").alias("batch"))
    )


def read_curated(spark: SparkSession, path: str, base: str | None = None) -> DataFrame:
    """The curated table: the newest row per (cohort, id).

    With ``base``, a table written by :func:`compact_changes`, only change-log
    batches newer than the base are read on top of it.
    """
    log = spark.read.parquet(path)
    if base is not None:
        compacted = spark.read.parquet(base)
        upto = compacted.agg(F.max("batch")).first()[0]
        if upto is not None:
            log = compacted.unionByName(log.where(F.col("batch") > F.lit(upto)))
    return _newest(log).drop("batch")


def compact_changes(spark: SparkSession, path: str, out: str) -> None:
    """Write the newest row per key of the change log at ``path`` (with its
    batch id) to the new folder ``out``, to serve as ``base`` for readers."""
    _newest(spark.read.parquet(path)).write.mode("errorifexists").parquet(out)


def start_curated_streams(
    stream_ends: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
    state_store: str | None = None,
) -> StreamingQuery:
    """Upsert arriving stream-end rows into the curated table at ``out``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            write_changes(batch, batch_id, out)

    writer = (
        best_rows_stream(stream_ends)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return common.start(stream_ends.sparkSession, writer, state_partitions, state_store)
