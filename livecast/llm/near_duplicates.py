"""Find groups of near-copies: documents whose word n-grams overlap almost fully.

Two documents are linked when the Jaccard similarity of their sets of word
n-grams reaches a threshold; groups are what links connect. The join is exact
and rests on one fact about prefixes. Put all n-grams of the corpus in any
one order. If two sets share at least ``t`` members, their first
``size - t + m`` members share at least ``m``. A longer prefix costs more
look-ups but demands more matches, so fewer pairs need verification.

1. With hashes as the order, a set goes on only when enough of its prefix
   occurs in other sets. Most of a corpus ends here.
2. Each remaining set is compared with one central set that shares much of
   its prefix. Families of copies mostly resolve to a star around it, which
   takes one comparison a document and not one a pair.
3. Family members that are too far from the centre are compared with their
   family in blocks, inside tasks.
4. Sets of different families are joined on prefixes ordered from rare to
   common. Each set picks the prefix length that costs least, given how common
   its own n-grams are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from livecast.llm.components import connected_components
from livecast.llm.stored import broadcast_up_to, checkpointed, scratch, stored
from livecast.llm.words import Block, blocks, mix

PERCENT = 85
WORDS = 4
BROADCAST_ROWS = 1_000_000
BLOCK_SETS = 256
LOOKUP_COST, VERIFY_COST = 1.0, 50.0
Keep = Callable[[DataFrame, str], DataFrame]  # stores an intermediate table


def _shared_at_least(n, percent: int):
    """Members that a set of ``n`` shares with any set linked to it, at the least."""
    return (percent * n + 99) // 100


def _first_matches(n):
    """Matches asked of the hash-ordered prefix: a twentieth of the set."""
    return np.maximum(n // 20, 1)


def shingle_sets(block: Block, words: int) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct word n-grams of each text, letters A-Z in lower case.

    A text with fewer words is one n-gram; a text without words has none.
    """
    hashes = block.word_hashes(fold_case=True)
    grams, at = block.windows(hashes, words)
    cuts = np.searchsorted(at, block.word_bounds)
    for row, n in enumerate(block.n_words):
        if n >= words:
            yield np.unique(grams[cuts[row] : cuts[row + 1]])
        elif n:
            short = np.uint64(n)
            for h in hashes[block.word_bounds[row] : block.word_bounds[row + 1]]:
                short = mix(np.array([short]) ^ h)[0]
            yield np.array([short])
        else:
            yield np.zeros(0, np.uint64)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _set_columns(sets: list[np.ndarray]) -> tuple[pa.Array, pa.Array]:
    """Size and id of each set; equal sets have equal ids."""
    sizes = np.array([len(s) for s in sets], np.int64)
    totals = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)
    return pa.array(sizes), pa.array(mix(totals ^ mix(sizes.astype(np.uint64))).view(np.int64))


def _reader(words: int, id_col: str, members: Callable[[np.ndarray], np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                sets = list(shingle_sets(block, words))
                ids = batch.column(0).slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays(
                    [ids, *_set_columns(sets), _lists([members(s) for s in sets])], [id_col, "n", "set_id", "members"]
                )

    return run


def _linked(shared: Column, n: Column, m: Column, percent: int) -> Column:
    return 100 * shared >= percent * (n + m - shared)


def _blocks_of_families(grouped: DataFrame, percent: int) -> DataFrame:
    """Links of family members that are not linked to their centre."""
    sizes = grouped.groupBy("family").agg(
        F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("parts"),
        F.ceil(F.count(F.when(~F.col("linked"), 1)) / BLOCK_SETS).cast("int").alias("far_parts"),
    ).where("far_parts > 0")
    near = grouped.join(broadcast_up_to(checkpointed(sizes), BROADCAST_ROWS), "family")

    def one(count: str) -> Column:
        return F.pmod(F.xxhash64("set_id"), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    # Each member lies in one part of its family and meets every part of the far members, and vice versa.
    kept = ["family", "set_id", "members"]
    all_members = near.select(*kept, one("parts").alias("part"), every("far_parts").alias("far_part"), F.lit(False).alias("far"))
    far_members = near.where("not linked").select(
        *kept, every("parts").alias("part"), one("far_parts").alias("far_part"), F.lit(True).alias("far")
    )
    rows = all_members.union(far_members)

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table["set_id"].to_numpy()
        members = table["members"].combine_chunks()
        starts, values = members.offsets.to_numpy(), members.flatten().to_numpy()
        starts = starts - starts[0]
        sizes, far = np.diff(starts), table["far"].to_numpy()
        others = np.flatnonzero(~far)
        # Index of the block: for each member the sets that hold it.
        owner = np.repeat(np.arange(len(ids)), sizes)
        indexed = ~far[owner]
        order = np.argsort(values[indexed], kind="stable")
        held, holder = values[indexed][order], owner[indexed][order]
        found: list[tuple[int, int]] = []
        for x in np.flatnonzero(far):
            mine = values[starts[x] : starts[x + 1]]
            low, high = np.searchsorted(held, mine), np.searchsorted(held, mine, "right")
            counts = high - low
            at = np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
            shared = np.bincount(holder[at], minlength=len(ids))[others]
            hit = others[100 * shared >= percent * (sizes[x] + sizes[others] - shared)]
            found += [(ids[x], ids[y]) for y in hit if ids[y] != ids[x]]
        return pa.table(_spanning(found), ["a", "b"])

    return rows.groupBy("family", "part", "far_part").applyInArrow(compare, "a long, b long")


def _spanning(links: list[tuple[int, int]]) -> list[pa.Array]:
    """As few links as connect what ``links`` connect."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = []
    for a, b in links:
        if root(a) != root(b):
            parent[root(a)] = root(b)
            kept.append((a, b))
    return [pa.array([link[end] for link in kept], pa.int64()) for end in (0, 1)]


def _prefixes(percent: int):
    """Pick for each set the cheapest prefix of its n-grams, ordered from rare to common.

    ``common`` holds those that occur in other families, with the number of
    sets that have them; all others sort first and match nothing. Every look-up
    finds ``count - 1`` other sets, and a pair needs ``matches`` of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, chosen = [], []
            for row in batch.to_pylist():
                common = sorted((c["count"], c["member"]) for c in row["common"])
                least = _shared_at_least(row["n"], percent)
                if len(common) < least:
                    continue
                # With `matches`, the prefix reaches `len(common) - least + matches` of the common n-grams.
                found = np.cumsum([count - 1 for count, _ in common])[len(common) - least :]
                matches = np.arange(1, least + 1)
                cost = found[: len(matches)] * (LOOKUP_COST + VERIFY_COST / matches)
                best = int(matches[np.argmin(cost)])
                rows.append((row["set_id"], row["family"], row["n"], best))
                chosen.append([member for _, member in common[: len(common) - least + best]])
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns), pa.array(chosen, pa.list_(pa.int64()))],
                ["set_id", "family", "n", "matches", "prefix"],
            )

    return run


def _links_between_families(grouped: DataFrame, sampled: DataFrame, percent: int, kept: Keep) -> DataFrame:
    """Links of sets in different families, by a join on the cheapest prefixes."""
    families = grouped.select("set_id", "family")
    placed = sampled.join(broadcast_up_to(families, BROADCAST_ROWS), "set_id")
    abroad = placed.groupBy("member").agg(F.min("family").alias("x"), F.max("family").alias("y")).where("x <> y")
    able = placed.join(abroad.select("member"), "member").groupBy("set_id", "need").count().where("count >= need")
    sets = grouped.join(broadcast_up_to(checkpointed(able.select("set_id")), BROADCAST_ROWS), "set_id", "left_semi")
    sets = kept(sets.select("set_id", "family", "n", "members"), "sets-between-families")
    held = sets.select("set_id", "family", "n", F.explode("members").alias("member"))
    counts = held.groupBy("member").agg(
        F.count("*").alias("count"), F.min("family").alias("x"), F.max("family").alias("y")
    ).where("x <> y").select("member", "count")
    common = held.join(counts, "member").groupBy("set_id", "family", "n").agg(
        F.collect_list(F.struct("count", "member")).alias("common")
    )
    prefixes = kept(
        common.mapInArrow(_prefixes(percent), "set_id long, family long, n long, matches long, prefix array<long>"),
        "prefixes",
    )
    x = prefixes.select("set_id", "family", "n", "matches", F.explode("prefix").alias("member"))
    y = x.select("member", *(F.col(c).alias(f"{c}_y") for c in ("set_id", "family", "n", "matches")))
    near = (100 * F.col("n") >= percent * F.col("n_y")) & (100 * F.col("n_y") >= percent * F.col("n"))
    pairs = (
        x.join(y, (x["member"] == y["member"]) & (F.col("set_id") < F.col("set_id_y")) & (F.col("family") != F.col("family_y")) & near)
        .groupBy("set_id", "set_id_y", F.least("matches", "matches_y").alias("needed")).count()
        .where("count >= needed").select("set_id", "set_id_y")
    )
    left = sets.select("set_id", "n", "members")
    right = sets.select(*(F.col(c).alias(f"{c}_y") for c in ("set_id", "n", "members")))
    shared = F.size(F.array_intersect("members", "members_y"))
    return (
        pairs.join(left, "set_id").join(right, "set_id_y")
        .where(_linked(shared, F.col("n"), F.col("n_y"), percent))
        .select(F.col("set_id").alias("a"), F.col("set_id_y").alias("b"))
    )


def _links(
    texts: DataFrame, sets: DataFrame, schema: T.StructType, id_col: str, words: int, percent: int, kept: Keep
) -> DataFrame:
    """Links that connect every two sets which are similar enough, directly or through others.

    ``sets`` holds the size and the hash-ordered prefix of every text's set.
    """
    # One row for each distinct set; its prefix must match as that of the smallest set linked to it.
    first = checkpointed(sets.where("n > 0").groupBy("set_id").agg(F.min("row").alias("row")).select("row"))
    smallest = F.floor((percent * F.col("n") + 99) / 100)
    need = F.greatest(F.floor(smallest / 20), F.lit(1)).alias("need")
    distinct = sets.join(broadcast_up_to(first, BROADCAST_ROWS), "row", "left_semi")
    # Row numbers stand for the sets here: this is the largest shuffle, and near numbers compress well.
    prefixes = distinct.select("row", F.explode("members").alias("member"))
    counts = prefixes.groupBy("member").count().where("count > 1")
    found = checkpointed(
        prefixes.join(counts, "member").groupBy("row").agg(F.count("*").alias("found"), F.sum("count").alias("weight"))
    )
    able = checkpointed(
        distinct.select("row", "set_id", F.col(id_col).alias("_id"), need).join(found, "row")
        .where("found >= need").select("set_id", "_id", "weight")
    )

    # Read the remaining texts again for their whole sets.
    again = texts.join(broadcast_up_to(able.select("_id"), BROADCAST_ROWS), F.col(id_col).eqNullSafe(F.col("_id")), "left_semi")
    whole = again.mapInArrow(_reader(words, id_col, lambda members: members), schema).drop(id_col)
    whole = kept(whole.where("n > 0").dropDuplicates(["set_id"]), "shingle-sets")

    # The centre of a set: of those that lead its n-grams by weight, the one that leads most of them.
    sampled = distinct.select("set_id", need, "members").join(
        broadcast_up_to(able.select("set_id", "weight"), BROADCAST_ROWS), "set_id"
    ).withColumn("member", F.explode("members")).drop("members")
    leaders = sampled.groupBy("member").agg(F.max(F.struct("weight", "set_id"))["set_id"].alias("centre"))
    centres = (
        sampled.join(leaders, "member").groupBy("set_id", "centre").count()
        .groupBy("set_id").agg(F.max(F.struct("count", "centre"))["centre"].alias("centre"))
    )
    of_centre = whole.select(F.col("set_id").alias("centre"), F.col("n").alias("m"), F.col("members").alias("others"))
    shared = F.size(F.array_intersect("members", "others"))
    compared = whole.join(centres, "set_id").join(of_centre, "centre").withColumn("shared", shared)
    same_family = 2 * F.col("shared") >= F.col("n") + F.col("m") - F.col("shared")
    grouped = kept(
        compared.select(
            "set_id", "n", "members", "centre",
            F.when(same_family, F.col("centre")).otherwise(F.col("set_id")).alias("family"),
            _linked(F.col("shared"), F.col("n"), F.col("m"), percent).alias("linked"),
        ).withColumn("linked", F.col("linked") | (F.col("family") == F.col("set_id"))),
        "families",
    )
    stars = grouped.where("linked and family = centre").select(F.col("set_id").alias("a"), F.col("centre").alias("b"))
    return stars.union(_blocks_of_families(grouped, percent)).union(_links_between_families(grouped, sampled, percent, kept))


def near_duplicate_groups(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the smallest id of its group.

    ``percent`` is the least similarity of linked documents. Texts without
    words (null, empty or blank) have no n-grams and form groups of their own.
    Repeated rows, and rows without an id, take part like any others; a group
    of which no member has an id has a null ``component_id``.
    """

    def start(members: np.ndarray) -> np.ndarray:
        n = len(members)
        return members[: n - _shared_at_least(n, percent) + int(_first_matches(n))] if n else members

    kind = df.schema[id_col]
    schema = T.StructType([kind, *(T.StructField(c, T.LongType()) for c in ("n", "set_id")), T.StructField("members", T.ArrayType(T.LongType()))])
    texts = df.select(id_col, text_col)
    sets = texts.mapInArrow(_reader(words, id_col, start), schema)
    sets = stored(sets.withColumn("row", F.monotonically_increasing_id()), "shingle-prefixes")

    with scratch(df.sparkSession) as kept:
        roots = connected_components(_links(texts, sets, schema, id_col, words, percent, kept))
    members = sets.select(id_col, F.col("n").alias("n_shingles"), "set_id").join(
        roots, F.col("set_id") == F.col("node"), "left"
    ).withColumn("root", F.coalesce("root", "set_id"))
    # Stored, so that Spark may still split the large groups of `members` in the join.
    smallest_ids = checkpointed(members.where("n_shingles > 0").groupBy("root").agg(F.min(id_col).alias("component_id")))
    return (
        members.join(smallest_ids, "root", "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col(id_col)))
        .select(id_col, "n_shingles", "component_id")
    )
