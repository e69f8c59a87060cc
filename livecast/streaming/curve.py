"""The concurrency curve, kept current while stream ends arrive.

The curve's time axis begins at a cohort's first start, which a late row can
move, so buckets aren't stored. What is stored is how many broadcasts start and
end in each second. A row that replaces an earlier one takes back the old times
and adds the new ones, so a micro-batch writes only the seconds it changes.
Reading sums the changes and lays the axis over them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from livecast.config import GRID_STEP_S
from livecast.operators import curate, series
from livecast.streaming import common

# After these, rows of equal rank have equal times.
_TIES = ["user_id", "user_login", "user_name", "game_id", "game_name"]
_COUNTS = ["starts", "ends", "opened", "closed"]
_SUMMED = f"cohort string, at long, {', '.join(f'{c} long' for c in _COUNTS)}, batch long"
_CHANGE = "cohort string, started long, ended long, change int"
_change = Row("cohort", "started", "ended", "change")


def _rank(row: tuple) -> list[tuple]:
    """Sorts rows as Spark sorts structs: nulls first."""
    return [(value is not None, value) for value in row]


class BroadcastTimes(StatefulProcessor):
    """State of one broadcast: its canonical row so far, whose last two columns are its times."""

    def __init__(self, columns: T.StructType):
        self.columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.best = handle.getValueState("best", self.columns)

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        old = tuple(self.best.get()) if self.best.exists() else None
        new = min((tuple(row[name] for name in self.columns.names) for row in rows), key=_rank)
        if old is not None and _rank(old) <= _rank(new):
            return
        self.best.update(new)
        if old is None or old[-2:] != new[-2:]:
            if old is not None:
                yield _change(key[0], *old[-2:], -1)
            yield _change(key[0], *new[-2:], 1)

    def close(self) -> None:
        pass


def changes_by_second(changes: DataFrame) -> DataFrame:
    """Per cohort and second, by how much the numbers of broadcasts that start and end there change.

    ``starts`` and ``ends`` count all known times, which bound the axis;
    ``opened`` and ``closed`` only those of broadcasts that count in the curve.
    """
    valid = F.coalesce(F.col("ended") >= F.col("started"), F.lit(False)).cast("int") * F.col("change")
    none = F.lit(0)

    def edge(at: str, *counts: Column) -> Column:
        return F.struct(F.col(at).alias("at"), *(c.cast("long").alias(n) for n, c in zip(_COUNTS, counts)))

    edges = F.array(edge("started", F.col("change"), none, valid, none), edge("ended", none, F.col("change"), none, valid))
    rows = changes.select("cohort", F.inline(edges)).where("at is not null")
    return _summed(rows)


def _summed(rows: DataFrame) -> DataFrame:
    total = rows.groupBy("cohort", "at").agg(*(F.sum(c).alias(c) for c in _COUNTS))
    return total.where(F.greatest(*(F.abs(c) for c in _COUNTS)) > 0)


def start_concurrency(
    stream_ends: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Write to ``out`` what arriving stream ends change in the curve.

    Each micro-batch has its own folder, which a replay rewrites, so a restart
    from the checkpoint neither loses nor repeats a broadcast.
    """
    order = [c.alias(f"rank_{i}") for i, c in enumerate(curate.stream_order())]
    times = [F.unix_seconds(c).alias(name) for name, c in (("started", F.col("started_at")), ("ended", F.col("ended_at")))]
    ranked = curate.typed_stream_ends(stream_ends).where("id is not null").select("cohort", "id", *order, *_TIES, *times)
    state = T.StructType([T.StructField(f.name, f.dataType) for f in ranked.schema if f.name not in ("cohort", "id")])
    changes = ranked.groupBy("cohort", "id").transformWithState(BroadcastTimes(state), _CHANGE, "Update", "None")

    def write(batch: DataFrame, batch_id: int) -> None:
        changes_by_second(batch).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    if trigger:
        writer = writer.trigger(**trigger)
    return common.start(stream_ends.sparkSession, writer, state_partitions, "rocksdb")


def _changes(spark: SparkSession, path: str, base: str | None) -> DataFrame:
    log = spark.read.schema(_SUMMED).parquet(path)
    if base is None:
        return log
    folded = spark.read.schema(_SUMMED).parquet(base)
    upto = folded.agg(F.max("batch")).first()[0]
    return log if upto is None else folded.unionByName(log.where(F.col("batch") > upto))


def fold_changes(spark: SparkSession, path: str, out: str, base: str | None = None) -> None:
    """Sum all changes so far into the new folder ``out``, to serve as ``base`` for readers.

    It has at most one row for each cohort and second, however many broadcasts there are.
    """
    log = _changes(spark, path, base)
    last = log.agg(F.max("batch")).first()[0]
    upto = log.where(F.col("batch") <= F.lit(last))
    _summed(upto).withColumn("batch", F.lit(last).cast("long")).write.mode("errorifexists").parquet(out)


def read_concurrency(spark: SparkSession, path: str, base: str | None = None, step_s: int = GRID_STEP_S) -> DataFrame:
    """The curve as it stands: broadcasts live in each bucket of :func:`series.time_grid`."""
    seconds = _summed(_changes(spark, path, base))
    when = F.timestamp_seconds("at")
    bounds = seconds.select(
        "cohort", F.when(F.col("starts") > 0, when).alias("started_at"), F.when(F.col("ends") > 0, when).alias("ended_at")
    )
    grid = series.time_grid(bounds, step_s)
    first = F.broadcast(grid.groupBy(F.col("cohort").alias("_cohort")).agg(F.unix_seconds(F.first("t0")).alias("t0")))
    steps = (F.col("at") - F.col("t0")) / step_s
    deltas = seconds.join(first, F.col("cohort").eqNullSafe(F.col("_cohort"))).select("cohort", F.inline(F.array(
        F.struct(F.floor(steps).alias("i"), F.col("opened").alias("delta")),
        F.struct(F.ceil(steps).alias("i"), (-F.col("closed")).alias("delta")),
    )))
    return series.running_total(grid, deltas.groupBy("cohort", "i").agg(F.sum("delta").alias("delta")))
