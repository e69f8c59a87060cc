"""The command-line runner runs a job by name and saves its result."""

import os

import pytest

from livecast.__main__ import find_job, main


def test_runs_a_job_into_parquet_and_refuses_to_overwrite(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "peaks")
    main(["peak_concurrency", root, out])
    written = spark.read.parquet(out)
    assert written.columns == ["cohort", "peak", "peak_i", "total", "empty_buckets", "buckets"]
    assert written.count() == find_job("peak_concurrency")(spark, root).count()
    with pytest.raises(Exception):
        main(["peak_concurrency", root, out])


def test_unknown_job_is_an_error():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
