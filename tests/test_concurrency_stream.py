"""The maintained curve against the batch job, after every arrival of made-up stream ends."""

import os
import random

import pyarrow.parquet as pq

import rows as R
from livecast.operators import curate, series
from livecast.streaming import curve


def made_up_ends(rng, n):
    def time(hour):
        return f"2025-02-{10 + hour // 24:02d}T{hour % 24:02d}:{rng.randrange(60):02d}:{rng.randrange(60):02d}Z"

    return [
        R.stream_end(
            rng.randrange(n // 3), rng.choice([time(rng.randrange(48)), time(60), None, "bad time"]),
            cohort=rng.choice(["tagIds", "tagIds_tags", "tagIds_tags"]), viewers=rng.choice([None, 1, 2]), title=rng.choice([None, "é", "t"]),
            # Later rows can start before all earlier ones, which moves the whole axis.
            started=rng.choice([time(rng.randrange(48)), None]), user=rng.choice([None, 1]),
        )
        for _ in range(n)
    ]


def test_curve_equals_the_batch_job_after_each_arrival(spark, scratch):
    rows = made_up_ends(random.Random(8), 120)
    source, out, checkpoint, base = (os.path.join(scratch, name) for name in ("in", "out", "checkpoint", "base"))
    spark.createDataFrame([], R.STREAM_END_SCHEMA).write.parquet(f"{source}/init")

    def start():
        ends = spark.readStream.schema(R.STREAM_END_SCHEMA).option("recursiveFileLookup", "true").parquet(source)
        return curve.start_concurrency(ends, out, checkpoint, state_partitions=2)

    def same(found, upto):
        expected = series.concurrency(curate.curated_streams(spark.createDataFrame(rows[:upto], R.STREAM_END_SCHEMA)))
        assert sorted(found.collect(), key=str) == sorted(expected.collect(), key=str)

    query = start()
    for k in range(4):
        spark.createDataFrame(rows[k * 30 : k * 30 + 30], R.STREAM_END_SCHEMA).coalesce(1).write.parquet(f"{source}/f{k}")
        query.processAllAvailable()
        same(curve.read_concurrency(spark, out), k * 30 + 30)
        if k == 1:
            query.stop()
            query = start()
            curve.fold_changes(spark, out, base)
    same(curve.read_concurrency(spark, out, base), 120)

    # One more row changes one broadcast, so at most its old and new times are written.
    spark.createDataFrame([R.stream_end(1, None, viewers=9)], R.STREAM_END_SCHEMA).write.parquet(f"{source}/last")
    query.processAllAvailable()
    query.stop()
    newest = max((name for name in os.listdir(out) if name.startswith("batch=")), key=lambda name: int(name[6:]))
    assert pq.read_table(os.path.join(out, newest), partitioning=None).num_rows <= 4


def test_no_rows(spark, scratch):
    out = os.path.join(scratch, "out")
    curve.changes_by_second(spark.createDataFrame([], curve._CHANGE)).write.parquet(f"{out}/batch=0")
    assert curve.read_concurrency(spark, out).count() == 0
