"""Tokenise documents and pack them into training sequences of a fixed length.

Each task packs its own documents as they come. It keeps a fixed number of
open sequences, puts every piece where it leaves the least room, and closes
the fullest sequence when a piece fits nowhere. The few sequences left open
by all tasks are merged at the end: laid end to end and cut anew.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from livecast.llm.stored import broadcast_up_to, stored

LENGTH = 1024
OPEN_SEQUENCES = 256
BYTES_PER_ID = 4
MERGED_TASKS = 1000  # tasks whose open sequences are merged together

LONG_BLANK = 50_000
_LONG_BLANK = re.compile(rf"(?<!\s)\s{{{LONG_BLANK}}}")

# How byte-level BPE vocabularies of this family split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.cache
def encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary in the rank file at ``path``, loaded once in each Python process.

    The JSON file of the same name beside it lists the added tokens, such as
    the end of a text. Written out in a text, each is encoded as its single id.
    """
    with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as file:
        added = json.load(file)["added_tokens"]
    for token in added:
        if token["single_word"] or token["lstrip"] or token["rstrip"]:
            raise ValueError(f"added token {token['content']!r} depends on the text around it")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={t["content"]: t["id"] for t in added})


@functools.cache
def full_tokenizer(path: str) -> tokenizers.Tokenizer:
    """The same vocabulary from the JSON file beside ``path``; several times slower."""
    return tokenizers.Tokenizer.from_file(os.path.splitext(path)[0] + ".json")


def encode(path: str, text: str) -> bytes:
    """Token ids of ``text`` as little-endian 32-bit integers.

    Splitting a very long run of white space exhausts the stack of the fast
    encoder, so the full tokenizer takes texts that have one.
    """
    if len(text) > LONG_BLANK and _LONG_BLANK.search(text):
        ids = full_tokenizer(path).encode(text, add_special_tokens=False).ids
    else:
        ids = encoding(path).encode(text, allowed_special="all")
    return np.array(ids, "<u4").tobytes()


class OpenSequences:
    """A bounded number of partly filled sequences, found by the room they have left."""

    def __init__(self, length: int, limit: int, first_id: int):
        self.length, self.limit, self.next_id = length, limit, first_id
        self.by_room: dict[int, list[int]] = {}
        self.rooms = 0  # bit n is set when a sequence has room for exactly n ids
        self.count = 0

    def _take(self, room: int) -> int:
        ids = self.by_room[room]
        taken = ids.pop()
        if not ids:
            self.rooms &= ~(1 << room)
        self.count -= 1
        return taken

    def place(self, size: int) -> tuple[int, int]:
        """Sequence and offset for a piece of ``size`` ids."""
        fitting = self.rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            if self.count >= self.limit:
                self._take((self.rooms & -self.rooms).bit_length() - 1)
            sequence, room = self.next_id, self.length
            self.next_id += 1
        if room > size:
            self.by_room.setdefault(room - size, []).append(sequence)
            self.rooms |= 1 << (room - size)
            self.count += 1
        return sequence, self.length - room

    def left(self) -> list[tuple[int, int]]:
        """Open sequences and how many ids each holds."""
        return [(s, self.length - room) for room, ids in sorted(self.by_room.items()) for s in ids]


def _merge_open(pieces: DataFrame, length: int) -> DataFrame:
    """Lay the open sequences of many tasks end to end and cut them into full ones."""
    group = F.floor(F.shiftright("sequence_id", 32) / MERGED_TASKS)
    before = Window.partitionBy("_group").orderBy("_open").rowsBetween(Window.unboundedPreceding, -1)
    opened = (
        pieces.where("open_ids is not null")
        .select(F.col("sequence_id").alias("_open"), "open_ids", group.alias("_group"))
        .withColumn("_shift", F.coalesce(F.sum("open_ids").over(before), F.lit(0)))
        .select("_open", "_group", "_shift")
    )
    placed = pieces.where("open_ids is null").drop("open_ids")
    # One row for each open sequence of a task, whatever the size of the corpus.
    joined = placed.join(broadcast_up_to(opened, 1_000_000), F.col("sequence_id") == F.col("_open"), "left")
    at = F.col("_shift") + F.col("offset")
    parts = F.when(F.col("_open").isNull(), F.array(F.lit(None).cast("long"))).otherwise(
        F.sequence(F.floor(at / length), F.floor((at + F.col("length") - 1) / length))
    )
    cut = joined.withColumn("_at", at).withColumn("_part", F.explode(parts))
    skipped = F.greatest(F.col("_part") * length - F.col("_at"), F.lit(0))
    end = F.least((F.col("_part") + 1) * length - F.col("_at"), F.col("length"))
    moved = F.col("_part").isNotNull()
    new_id = F.lit(1 << 62) + F.shiftleft(F.col("_group").cast("long"), 32) + F.col("_part")
    size = (F.col("_end") - F.col("_skipped")).cast("int")
    return (
        cut.withColumns({"_skipped": F.when(moved, skipped).otherwise(0), "_end": F.when(moved, end).otherwise(F.col("length"))})
        .withColumns({
            "ids": F.when(
                size < F.col("length"),
                F.substring("ids", (BYTES_PER_ID * F.col("_skipped") + 1).cast("int"), BYTES_PER_ID * size),
            ).otherwise(F.col("ids")),
            "start": F.col("start") + F.col("_skipped"),
            "offset": F.when(moved, (F.col("_at") + F.col("_skipped")) % length).otherwise(F.col("offset")),
            "sequence_id": F.when(moved, new_id).otherwise(F.col("sequence_id")),
        })
        .withColumn("length", size.cast("long"))
        .drop("_open", "_group", "_shift", "_at", "_part", "_skipped", "_end")
    )


def pack(
    df: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text",
    length: int = LENGTH, open_sequences: int = OPEN_SEQUENCES, end_id: int = 0,
) -> DataFrame:
    """One row per piece of a document: where it lies, and its ``ids`` as little-endian 32-bit integers.

    ``vocabulary_path`` and its JSON file must exist on every executor. Each document ends with
    ``end_id``; null and empty texts consist of it alone. Documents longer
    than a sequence are cut, and every id lies in exactly one piece. Texts of
    any length are encoded whole, long runs of white space included.
    Repeated rows are packed as often as they occur.
    """
    step = length * BYTES_PER_ID
    end = end_id.to_bytes(BYTES_PER_ID, "little")
    names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "open_ids"]
    schema = T.StructType([
        df.schema[id_col], *(T.StructField(n, T.BinaryType() if n == "ids" else T.LongType()) for n in names[1:])
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        windows = OpenSequences(length, open_sequences, first)
        kind = pa.null()
        for batch in batches:
            kind = batch.column(0).type
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                rows, columns = [], [[] for _ in range(6)]
                for row, text in enumerate(part.column(1).fill_null("").to_pylist()):
                    ids = encode(vocabulary_path, text) + end
                    for at in range(0, len(ids), step):
                        piece = ids[at : at + step]
                        size = len(piece) // BYTES_PER_ID
                        sequence, offset = windows.place(size)
                        rows.append(row)
                        values = (at // BYTES_PER_ID, size, piece, len(ids) // BYTES_PER_ID, sequence, offset)
                        for column, value in zip(columns, values):
                            column.append(value)
                arrays = [pa.array(c, pa.binary() if i == 2 else pa.int64()) for i, c in enumerate(columns)]
                found = [part.column(0).take(pa.array(rows, pa.int64())), *arrays, pa.nulls(len(rows), pa.int64())]
                yield pa.RecordBatch.from_arrays(found, names)
        left = windows.left()
        if left:
            none = [pa.nulls(len(left), t) for t in (kind, pa.int64(), pa.int64(), pa.binary(), pa.int64())]
            sequences, held = (pa.array(c, pa.int64()) for c in zip(*left))
            yield pa.RecordBatch.from_arrays([*none, sequences, pa.nulls(len(left), pa.int64()), held], names)

    pieces = df.select(id_col, text_col).mapInArrow(run, schema)
    return _merge_open(stored(pieces, "packed-pieces"), length)
