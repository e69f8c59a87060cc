"""Intermediate tables in the shared folder, and joins with small tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livecast.session import checkpoint_dir, fresh_dir
from livecast.sources.table_log import Files


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps then neither repeat the work nor depend on the executors
    that did it.
    """
    return _written(df, fresh_dir(df.sparkSession, name))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like ``stored`` whose tables are deleted when the block ends.

    For tables that only lead to a result which is itself stored or checkpointed by then.
    """
    made = []

    def keep(df: DataFrame, name: str) -> DataFrame:
        made.append(fresh_dir(spark, name))
        return _written(df, made[-1])

    try:
        yield keep
    finally:
        for path in made:
            Files(spark, path).delete(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, for narrow tables."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_up_to(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``rows`` rows, else unchanged.

    Pass a stored or checkpointed frame of a few narrow columns: it is counted.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
