"""Regular series: time grid, concurrency, discovery curves and distributions.

The fact tables are always reduced by a hash aggregate (with map-side
combine) before anything is ordered. Windows without a data key only ever
run over grid-sized tables (one row per time bucket, histogram bin or
ordering chunk), never over the facts themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from livecast.config import GRID_STEP_S
from livecast.session import checkpoint_dir

POINTS = 4096  # of a time axis, made at once


def time_grid(streams: DataFrame, step_s: int = GRID_STEP_S, group: str = "cohort") -> DataFrame:
    """Per group: points t0 + i*step for i = 0..n.

    t0 is the earliest start (not a round time) and
    n = floor((latest non-null end - t0) / step) + 1. A group with no start
    or no end has no rows.
    """
    bounds = streams.groupBy(group).agg(
        F.min("started_at").alias("t0"),
        F.max("ended_at").alias("t_end"),
    )
    n = F.floor((F.unix_seconds("t_end") - F.unix_seconds("t0")) / step_s) + 1
    return (
        bounds.where(F.col("t0").isNotNull() & F.col("t_end").isNotNull())
        .withColumn("n", n)
        .where(F.col("n") >= 0)
        # In two steps, so that no array holds the whole axis.
        .select(group, "t0", "n", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n"), F.lit(POINTS))).alias("_from"))
        .select(group, "t0", F.explode(F.sequence("_from", F.least(F.col("_from") + POINTS - 1, "n"))).alias("i"))
        .select(
            group,
            "i",
            F.timestamp_seconds(F.unix_seconds("t0") + F.col("i") * step_s).alias("point"),
            "t0",
        )
    )


def concurrency(streams: DataFrame, step_s: int = GRID_STEP_S, group: str = "cohort") -> DataFrame:
    """How many broadcasts overlap each bucket of :func:`time_grid`.

    A broadcast with both times and end >= start adds 1 to buckets
    floor((start - t0)/step) <= i < ceil((end - t0)/step). Each broadcast
    emits two deltas, summed per bucket, then a running sum over the grid;
    a range join to the grid would touch every (broadcast, bucket) pair.
    """
    grid = time_grid(streams, step_s, group)
    # One row per group (a cohort): broadcast, so broadcasts are never
    # shuffled by their group alone.
    t0 = F.broadcast(grid.groupBy(group).agg(F.first("t0").alias("t0")))
    valid = streams.where(
        F.col("started_at").isNotNull()
        & F.col("ended_at").isNotNull()
        & (F.col("ended_at") >= F.col("started_at"))
    ).join(t0.withColumnRenamed(group, "_group"), F.col(group).eqNullSafe(F.col("_group"))).drop("_group")
    start_off = F.unix_seconds("started_at") - F.unix_seconds("t0")
    end_off = F.unix_seconds("ended_at") - F.unix_seconds("t0")
    a = F.floor(start_off / step_s)
    b = F.ceil(end_off / step_s)
    deltas = (
        valid.select(group, a.alias("a"), b.alias("b"))
        .where(F.col("a") < F.col("b"))
        .select(group, F.explode(F.array(
            F.struct(F.col("a").alias("i"), F.lit(1).alias("d")),
            F.struct(F.col("b").alias("i"), F.lit(-1).alias("d")),
        )).alias("x"))
        .groupBy(group, F.col("x.i").alias("i"))
        .agg(F.sum("x.d").alias("delta"))
    )
    return running_total(grid, deltas, group)


def running_total(grid: DataFrame, deltas: DataFrame, group: str = "cohort") -> DataFrame:
    """Broadcasts live in each bucket of ``grid``, from how far each bucket ``i`` changes their number."""
    running = Window.partitionBy(group).orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    changed = deltas.select(F.col(group).alias("_group"), F.col("i").alias("_i"), "delta")
    return (
        grid.join(changed, F.col(group).eqNullSafe(F.col("_group")) & (F.col("i") == F.col("_i")), "left")
        .withColumn("live", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(running).cast("long"))
        .select(group, "i", "point", "live")
    )


def peak_of(curve: DataFrame, group: str = "cohort") -> DataFrame:
    """Peak value, the first bucket reaching it, total, empty and all buckets."""
    top = F.max(F.struct(F.col("live"), (-F.col("i")).alias("neg_i")))
    return curve.groupBy(group).agg(
        top.alias("top"),
        F.sum("live").alias("total"),
        F.count_if(F.col("live") == 0).alias("empty_buckets"),
        F.count("*").alias("buckets"),
    ).select(
        group,
        F.col("top.live").alias("peak"),
        (-F.col("top.neg_i")).alias("peak_i"),
        F.col("total").cast("long").alias("total"),
        "empty_buckets",
        "buckets",
    )


def ordered_positions(
    df: DataFrame,
    group: list[str],
    order_value: Column,
    tiebreak: list[str],
    chunks: int | None = None,
    name: str = "position",
    chunk_col: str | None = None,
) -> DataFrame:
    """Number rows from 1 within each group, by ``order_value`` (nulls last)
    then ``tiebreak`` columns, without sorting a whole group in one task.

    Spark range-partitions the rows on the whole sort key, so one order value
    held by many rows still spreads over many partitions. Rows are numbered
    within their partition, and the partition sizes give exact offsets. There
    are as many partitions as for shuffles unless ``chunks`` says otherwise.
    With ``chunk_col``, each row also carries its partition's number.
    """
    spark = df.sparkSession
    if chunks is None:
        chunks = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keys = [
        *[F.col(c) for c in group],
        order_value.isNull(),
        order_value,
        *[F.col(c) for c in tiebreak],
    ]
    named = [k.alias(f"_k{i}") for i, k in enumerate(keys)]
    keyed = df.select("*", *named).repartitionByRange(chunks, *[f"_k{i}" for i in range(len(keys))])
    # Stored once: the bounds come from a sample, and a second run may cut elsewhere.
    checkpoint_dir(spark)
    keyed = keyed.withColumn("_part", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy(*group, "_part").orderBy(*[f"_k{i}" for i in range(len(group), len(keys))])
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        keyed.groupBy(*group, "_part").count()
        .withColumn("_offset", F.coalesce(F.sum("count").over(before), F.lit(0)))
        .select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(group)], F.col("_part").alias("_at"), "_offset")
    )
    same = F.col("_part") == F.col("_at")
    for i, c in enumerate(group):
        same = same & F.col(c).eqNullSafe(F.col(f"_g{i}"))
    out = (
        keyed.withColumn("_rn", F.row_number().over(within))
        .join(F.broadcast(offsets), same)  # one row per group and partition
        .withColumn(name, (F.col("_offset") + F.col("_rn")).cast("long"))
    )
    kept = [*df.columns, name]
    return out.select(*kept, *([F.col("_part").alias(chunk_col)] if chunk_col else []))


def first_seen(streams: DataFrame, group: str = "cohort") -> DataFrame:
    """Earliest non-null start per (group, user_id)."""
    return streams.groupBy(group, "user_id").agg(F.min("started_at").alias("first_started"))


def discovery_by_time(streams: DataFrame, group: str = "cohort") -> DataFrame:
    """Broadcasters numbered from 1 by first start, then user_id."""
    firsts = first_seen(streams, group).where(F.col("first_started").isNotNull())
    return ordered_positions(
        firsts, [group], F.unix_micros("first_started"), ["user_id"], name="discovered"
    ).select(group, "user_id", "first_started", "discovered")


def discovery_by_broadcast(streams: DataFrame, group: str = "cohort") -> DataFrame:
    """Position (from 0) of each broadcaster's first broadcast among all
    broadcasts ordered by (started_at, id), and their discovery rank from 0."""
    started = streams.where(F.col("started_at").isNotNull()).select(group, "id", "user_id", "started_at")
    positioned = ordered_positions(started, [group], F.unix_micros("started_at"), ["id"])
    firsts = positioned.groupBy(group, "user_id").agg((F.min("position") - 1).alias("first_position"))
    ranked = ordered_positions(firsts, [group], F.col("first_position"), ["user_id"], name="rank")
    return ranked.select(
        group, "user_id", "first_position", (F.col("rank") - 1).alias("discovery_rank")
    )


def grid_cdf(
    values: DataFrame,
    value_col: str,
    start: int,
    stop: int,
    step: int,
) -> DataFrame:
    """Share of rows whose value is <= each grid point start, start+step, ..., stop.

    Every row is in the denominator; null values and values past the grid
    never count. Rows are bucketed once, then summed along the grid.
    """
    points = (stop - start) // step
    spark = values.sparkSession
    grid = spark.range(0, points + 1).select(
        F.col("id").alias("k"), (F.lit(start) + F.col("id") * step).alias("point_s")
    )
    d = F.col(value_col)
    # greatest() skips nulls, so a null value is kept null explicitly.
    k = F.when(d.isNotNull(), F.greatest(F.lit(0), F.ceil((d - start) / F.lit(step)))).cast("long")
    counts = values.select(k.alias("k")).where(F.col("k").isNotNull() & (F.col("k") <= points)) \
        .groupBy("k").count()
    total = values.agg(F.count("*").alias("total"))
    running = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(counts, "k", "left")
        .withColumn("at_most", F.sum(F.coalesce(F.col("count"), F.lit(0))).over(running))
        .crossJoin(F.broadcast(total))  # one row: the denominator
        .select(
            F.col("point_s").cast("long").alias("point_s"),
            F.try_divide(F.col("at_most").cast("double"), F.col("total").cast("double")).alias("share"),
        )
    )


def cumulative_histogram(values: DataFrame, value_col: str, bins: int = 100) -> DataFrame:
    """Cumulative share over equal-width bins from min to max.

    Bin i covers [edge_(i-1), edge_i) with edge_i = lo + i*(hi-lo)/bins; the
    last bin also holds hi. A constant column spans value +/- 0.5. Nulls
    are dropped; no values give no rows.
    """
    v = values.select(F.col(value_col).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = v.agg(F.min("v").alias("mn"), F.max("v").alias("mx"), F.count("*").alias("n")) \
        .where(F.col("n") > 0).select(
            F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
            F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
            "n",
        )

    def edge(i: Column) -> Column:
        return F.col("lo") + (i * (F.col("hi") - F.col("lo"))) / bins

    guess = F.floor((F.col("v") - F.col("lo")) / ((F.col("hi") - F.col("lo")) / bins)).cast("int") + 1
    guess = F.least(F.greatest(guess, F.lit(1)), F.lit(bins))
    # stats is one row (range and count), attached to every distinct value.
    per_value = v.groupBy("v").count().crossJoin(F.broadcast(stats)).withColumn("g", guess)
    # Settle values that rounding put one bin off: bin i holds edge_(i-1) <= v < edge_i.
    fixed = F.when((F.col("g") > 1) & (F.col("v") < edge(F.col("g") - 1)), F.col("g") - 1) \
        .when((F.col("g") < bins) & (F.col("v") >= edge(F.col("g"))), F.col("g") + 1) \
        .otherwise(F.col("g"))
    counts = per_value.select(fixed.alias("bin"), "count").groupBy("bin").agg(F.sum("count").alias("c"))
    spark = values.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(stats))
    running = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(counts, "bin", "left")
        .withColumn("cum", F.sum(F.coalesce(F.col("c"), F.lit(0))).over(running))
        .select(
            "bin",
            edge(F.col("bin")).alias("upper_edge"),
            (F.col("cum") / F.col("n")).alias("cumulative_share"),
        )
    )
