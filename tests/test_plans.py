"""Shape of the physical plans: keys that cannot be hot, pruned scans, pushed filters."""

import os
import re

from livecast.plans import snapshots, streams
from livecast.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffle_keys(plan: str) -> list[str]:
    return re.findall(r"hashpartitioning\(([^)]*)\)", plan)


def test_session_detection_never_shuffles_by_broadcast_alone(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for job in (snapshots.ended_sessions, snapshots.poll_metrics, snapshots.recently_live,
                snapshots.vanished_broadcasts_strict):
        for keys in _shuffle_keys(_plan(job(spark, root))):
            names = [k.split("#")[0].strip() for k in keys.split(",")[:-1]]
            assert names != ["id"], (job.__name__, keys)


def test_snapshot_scans_read_only_needed_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = _plan(snapshots.repeated_in_poll(spark, root))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("thumbnail_url" not in s and "title" not in s for s in schemas)


def test_cohort_filter_reaches_the_scan(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = _plan(tables.read_streams(spark, root, "tagIds_tags").select("id"))
    assert "PushedFilters: [IsNotNull(cohort), EqualTo(cohort,tagIds_tags)]" in plan


def test_fact_windows_are_partitioned(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for job in (streams.chronological_streams, streams.discovery_by_broadcast):
        plan = _plan(job(spark, root))
        for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", plan):
            # Every window over facts is keyed by cohort and an ordering chunk.
            if "_chunk" in spec or "unboundedpreceding" not in spec:
                continue
            assert "cohort" in spec, spec
