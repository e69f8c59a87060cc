"""Properties on generated input: brute-force agreement, idempotence and
independence from input order and partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import rows as R
from livecast.operators import curate, series, sessions

SIGHTINGS = st.lists(
    st.tuples(st.integers(1, 4), st.integers(0, 40), st.integers(0, 1), st.integers(0, 3), st.booleans()),
    max_size=40,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, sightings):
    data = [R.sighting(p, i, page=g, pos=q, viewers=g * 10 + q, tagged=t) for i, p, g, q, t in sightings]
    return spark.createDataFrame(data, R.SNAPSHOT_SCHEMA)


def _brute_ends(sightings, max_poll, misses=5):
    polls = {}
    for i, p, _, _, t in sightings:
        if t:
            polls.setdefault(i, set()).add(p)
    ends = set()
    for i, ps in polls.items():
        for p in ps:
            if p + misses <= max_poll and not any(q in ps for q in range(p + 1, p + misses + 1)):
                ends.add((i, p))
    return ends


def _brute_sessions(sightings, misses=5):
    polls = {}
    for i, p, _, _, t in sightings:
        if t:
            polls.setdefault(i, set()).add(p)
    out = {}
    for i, ps in polls.items():
        start = None
        prev = None
        for p in sorted(ps):
            if prev is None or p - prev > misses:
                start = p
            out[(i, p)] = start
            prev = p
    return out


@SETTINGS
@given(sightings=SIGHTINGS, max_poll=st.integers(0, 45))
def test_ended_sightings_match_brute_force(spark, sightings, max_poll):
    snaps = _frame(spark, sightings).repartition(3)
    per_poll = sessions.last_listing(sessions.tagged(snaps))
    got = {(r["id"], r["poll_seq"]) for r in sessions.ended_sightings(per_poll, R.polls(spark, max_poll + 1)).collect()}
    assert got == _brute_ends(sightings, max_poll)


@SETTINGS
@given(sightings=SIGHTINGS)
def test_session_starts_match_brute_force(spark, sightings):
    snaps = _frame(spark, sightings)
    per_poll = sessions.tagged(snaps).select("id", "poll_seq").distinct()
    got = {(r["id"], r["poll_seq"]): r["session_start"]
           for r in sessions.assign_sessions(per_poll, 5, chunk_polls=4).collect()}
    assert got == _brute_sessions(sightings)


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(0, 20)), max_size=60), chunks=st.integers(1, 6))
def test_ordered_positions_match_sorting(spark, values, chunks):
    data = [("g", i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(data, "g string, id long, v long").repartition(4)
    got = {r["id"]: r["position"] for r in series.ordered_positions(df, ["g"], F.col("v"), ["id"], chunks=chunks).collect()}
    expected = sorted(data, key=lambda t: (t[2] is None, t[2] or 0, t[1]))
    assert got == {t[1]: k + 1 for k, t in enumerate(expected)}


def test_compaction_is_idempotent_and_order_free(spark):
    ends = [R.stream_end(i % 7, None if i % 11 == 0 else f"2025-02-1{i % 9}T10:00:00Z", viewers=i % 5,
                         title=f"t{i % 3}") for i in range(60)]
    raw = spark.createDataFrame(ends, R.STREAM_END_SCHEMA)
    once = curate.curated_streams(raw)
    twice = curate.latest_streams(once.withColumn("file_day", F.lit(None)).withColumn("end_day", F.lit(None)))
    shuffled = curate.curated_streams(spark.createDataFrame(list(reversed(ends)), R.STREAM_END_SCHEMA).repartition(5))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(once).count() == 0


def test_a_hot_order_value_spreads_over_chunks(spark):
    # A third of the rows share one order value; positions stay exact and the
    # value's rows are split across chunks by the tiebreak.
    data = [("g", i, 7 if i % 3 == 0 else i) for i in range(3000)]
    df = spark.createDataFrame(data, "g string, id long, v long")
    out = series.ordered_positions(df, ["g"], F.col("v"), ["id"], chunks=8, chunk_col="chunk").collect()
    expected = sorted(data, key=lambda t: (t[2], t[1]))
    assert {r["id"]: r["position"] for r in out} == {t[1]: k + 1 for k, t in enumerate(expected)}
    hot_chunks = {r["chunk"] for r in out if r["id"] % 3 == 0}
    sizes = {}
    for r in out:
        sizes[r["chunk"]] = sizes.get(r["chunk"], 0) + 1
    assert len(hot_chunks) >= 2 and max(sizes.values()) < 1000
