"""Mix the sources of a corpus to target weights, without sorting documents.

Every document has a fixed random-looking place, the hash of its id. A
source is cut to its target by a threshold on that place: Spark sums the
words of each source in 1,024 hash buckets, finds the bucket in which the
budget runs out, and looks again only at the documents of that bucket, in
buckets a thousand times finer, until a single document decides. Applying the
mix is then a filter on the hash, and a larger budget always keeps what a
smaller one took.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from livecast.llm.stored import broadcast_up_to, checkpointed, stored
from livecast.llm.words import blocks

WEIGHTS = (5, 2, 1)
BUDGET = 1.5  # of the corpus
MAX_REPEATS = 2
PLACE_BITS, LEVEL_BITS = 60, 10
SMALL_TABLE_ROWS = 100_000


def _place(id_col: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit("mixture"), F.col(id_col)), 64 - PLACE_BITS)


def document_sizes(df: DataFrame, id_col: str, source_col: str, text_col: str) -> DataFrame:
    """Id, source and number of words of each document; null texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [b.n_words for b in blocks(batch.column(2))]
            size = pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), size], [id_col, source_col, "size"])

    schema = T.StructType([df.schema[id_col], df.schema[source_col], T.StructField("size", T.LongType())])
    return df.select(id_col, source_col, text_col).mapInArrow(run, schema)


def source_targets(
    sizes: DataFrame, source_col: str = "source", weights: tuple[float, ...] = WEIGHTS,
    budget: float = BUDGET, max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """Target words of each source: its share of ``budget`` times all words, by weight.

    Sources take the weights in turn, ordered by name with null last. No
    target exceeds ``max_repeats`` times its source; what a capped source
    leaves is shared among the others by weight. The level at which that
    settles comes from one pass over the sources ordered by cap per weight.
    One task holds a row per source.
    """
    order = F.row_number().over(Window.orderBy(F.asc_nulls_last(source_col))) - 1
    table = F.array(*(F.lit(float(w)) for w in weights))
    everything = Window.partitionBy()
    by_level = Window.orderBy("_full_at", "_order").rowsBetween(Window.unboundedPreceding, -1)
    onwards = Window.orderBy("_full_at", "_order").rowsBetween(0, Window.unboundedFollowing)
    left = F.lit(budget) * F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(by_level), F.lit(0.0))
    settled = F.min(F.when(F.col("_full_at") >= F.col("_level"), F.struct("_full_at", "_order", "_level")))
    return (
        sizes.groupBy(source_col).agg(F.sum("size").alias("source_size"))
        .withColumn("_order", order)
        .withColumn("_weight", table[F.col("_order") % len(weights)])
        .withColumn("_cap", F.col("source_size") * float(max_repeats))
        .withColumn("_full_at", F.col("_cap") / F.col("_weight"))
        .withColumn("_level", left / F.sum("_weight").over(onwards))
        .withColumn("_level", settled.over(everything)["_level"])
        .withColumn("target", F.coalesce(F.least("_cap", F.col("_level") * F.col("_weight")), "_cap"))
        .select(source_col, "source_size", "target")
    )


def mixture_plan(sizes: DataFrame, targets: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """For each source, how many times all of it is taken and the hash below which documents come once more.

    ``sizes`` has the id, source and ``size`` of each document and is read
    once for each level, so pass a stored frame. The words taken from a source
    differ from its target by half a document at most.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = (
        targets.withColumn("times", whole.cast("int"))
        .withColumn("_need", F.col("target") - F.col("times") * F.col("source_size"))
        .withColumn("_low", F.lit(0).cast("long"))
    )
    state = checkpointed(state)
    docs = sizes.select(F.col(source_col).alias("_source"), "size", _place(id_col).alias("_at")).where("size > 0")
    same = F.col("_source").eqNullSafe(F.col(source_col))
    kept = [source_col, "source_size", "target", "times"]
    for bits in range(PLACE_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        width = 1 << bits
        inside = (F.col("_at") >= F.col("_low")) & (F.col("_at") < F.col("_low") + (width << LEVEL_BITS))
        before = F.coalesce(
            F.sum("_words").over(Window.partitionBy(*kept).orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )
        found = (
            docs.join(broadcast_up_to(state, SMALL_TABLE_ROWS), same & inside)
            .groupBy(*kept, "_need", (F.col("_at") - F.col("_at") % width).alias("_from"))
            .agg(F.sum("size").alias("_words"), F.min("_at").alias("_first"), F.max("_at").alias("_last"))
            .withColumn("_before", before)
            .where("_before <= _need")
            .groupBy(*kept)
            .agg(F.max(F.struct("_from", "_before", "_need", "_words", "_first", "_last")).alias("_b"))
            .select(
                *kept, F.col("_b._from").alias("_low"), (F.col("_b._need") - F.col("_b._before")).alias("_need"),
                F.col("_b._words").alias("_words"), (F.col("_b._first") == F.col("_b._last")).alias("_single"),
                F.col("_b._last").alias("_last"),
            )
        )
        state = checkpointed(found)
        if not state.where("not _single").limit(1).count():
            break
    # Take the deciding document when that comes nearer to the target than leaving it.
    below = F.when(2 * F.col("_need") >= F.col("_words"), F.col("_last") + 1).otherwise(F.col("_low"))
    cuts = state.select(F.col(source_col).alias("_source"), below.alias("below"))
    # Sources without a word have no threshold.
    return checkpointed(
        targets.withColumn("times", whole.cast("int")).join(cuts, same, "left").drop("_source").fillna(0, ["below"])
    )


def _joined(df: DataFrame, plan: DataFrame, id_col: str, source_col: str) -> DataFrame:
    """Each row of ``df`` as a struct, so that no column clashes, with the plan of its source and its copies."""
    rows = df.select(F.struct(*df.columns).alias("_row"), F.col(source_col).alias("_source"), _place(id_col).alias("_at"))
    table = plan.withColumnRenamed(source_col, "_planned")
    joined = rows.join(broadcast_up_to(table, SMALL_TABLE_ROWS), F.col("_source").eqNullSafe(F.col("_planned")))
    return joined.withColumn("copies", F.col("times") + (F.col("_at") < F.col("below")).cast("int"))


def take(df: DataFrame, plan: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The rows of ``df``, each as often as the mix takes it."""
    taken = _joined(df, plan, id_col, source_col).where("copies > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")


def mix_sources(
    df: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", **shares
) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents with the ``copies`` that the mix takes, and the plan behind them.

    ``shares`` are the arguments of ``source_targets``. Documents without a
    word have size 0 and change nothing. Rows that repeat an id are taken or
    left together. An empty table gives an empty result.
    """
    sizes = stored(document_sizes(df, id_col, source_col, text_col), "document-sizes")
    targets = checkpointed(source_targets(sizes, source_col, **shares))
    plan = mixture_plan(sizes, targets, id_col, source_col)
    counted = _joined(sizes, plan, id_col, source_col).select("_row.*", "source_size", "target", "copies")
    return counted, plan
