"""Find personal data: by fixed forms, and by the contexts that such data appears in.

Email, IP, card and phone numbers have forms of their own. Other identifiers
(account keys, customer numbers) have none, but they are written in the same
places: after the same one, two or three words. The forms and long hexadecimal keys are
the seeds. Every word with digits is linked to the words before it; trust
then flows back and forth over these links, from seeds to the contexts they
occur in and from trusted contexts to all that occurs there. What trusted
contexts introduce is reported as kind ``id``.
"""

from __future__ import annotations

import re
import string
from collections import Counter, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from livecast.llm.stored import broadcast_up_to, checkpointed, stored

KINDS = ("email", "ip", "card", "phone", "id")

ROUNDS = 3
MIN_TRUST = 0.5
MIN_IDENTIFIERS = 3  # different identifiers that a trusted context must introduce
CONTEXT_WORDS = 3
LABEL_CHARS = 100  # a longer word is no label, and contexts don't reach past it
MIN_LENGTH, MIN_DIGITS = 6, 2

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = string.ascii_letters + string.digits + "_-"
_WORD_REST = re.compile(r"[A-Za-z0-9_-]*")
_PART = re.compile(r"\n|\S+")
_SEED = re.compile(r"[0-9A-Fa-f]{32,}")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of addresses, each found from its @ so that long words cost no more than short ones."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
            at = text.find("@", end)
        else:
            at = text.find("@", at + 1)


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def fixed_forms(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (by place in ``KINDS``) and end of all data of a fixed form, in order."""
    found = [(start, 0, end) for start, end in emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) < 4 and int(part[-4:]) <= 255 for part in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text):
            if 10 <= sum(c in string.digits for c in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def contexts_before(text: str, starts: list[int]) -> Iterator[list[str]]:
    """For each place, in ascending order, the last word, two and three words before it on its line, in lower case.

    Words are whole, and marks next to them count as part of them. One pass
    over the text serves all places.
    """
    recent: deque[str] = deque(maxlen=CONTEXT_WORDS)
    parts = _PART.finditer(text)
    part = next(parts, None)
    for start in starts:
        while part and part.end() <= start:
            if part[0] == "\n" or part.end() - part.start() > LABEL_CHARS:
                recent.clear()
            else:
                recent.append(part[0].lower())
            part = next(parts, None)
        words = list(recent)
        if part and part.start() < start:
            words = [*words, text[part.start() : start].lower()] if start - part.start() <= LABEL_CHARS else []
        yield [" ".join(words[-n:]) for n in range(1, min(len(words), CONTEXT_WORDS) + 1)]


def _words_with_digits(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Spans of whole words that hold a digit outside the ``taken`` spans, in order."""
    place, end, digit = 0, 0, _DIGIT.search(text)
    while digit:
        at = digit.start()
        while place < len(taken) and taken[place][1] <= at:
            place += 1
        if place < len(taken) and taken[place][0] <= at:
            end = taken[place][1]
        else:
            floor = max(end, taken[place - 1][1] if place else 0)
            start = floor + len(text[floor:at].rstrip(_WORD))
            end = _WORD_REST.match(text, at).end()
            yield start, end
        digit = _DIGIT.search(text, max(end, at + 1))


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple[str, str, int, int, bool]]:
    """Context, identifier, start, end and whether it is a seed, for known data and other words with digits.

    Each is listed once for every context it has; the trust in them decides which counts.
    """
    found = [(start, end, True) for start, _, end in known]
    for start, end in _words_with_digits(text, sorted((start, end) for start, end, _ in found)):
        word = text[start:end]
        if len(word) >= MIN_LENGTH and sum(map(word.count, string.digits)) >= MIN_DIGITS:
            found.append((start, end, bool(_SEED.fullmatch(word))))
    found.sort()
    before = contexts_before(text, [start for start, *_ in found])
    return [(c, text[start:end], start, end, seed) for (start, end, seed), cs in zip(found, before) for c in cs]


def _plain_uses(text: str, found: list[tuple[str, str, int, int, bool]]) -> list[int]:
    """How often each context stands before ordinary words of the text, given where it first occurs in ``found``."""
    if not found:
        return []
    uses: Counter[str] = Counter()
    for line in text.lower().split("\n"):
        words = line.split()
        for n in range(1, CONTEXT_WORDS + 1):
            uses.update(map(" ".join, zip(*(words[k:] for k in range(n)))))
    uses.subtract(c for c, *_ in found)
    return [max(uses.pop(c, 0), 0) for c, *_ in found]


_SPAN = "struct<start:int,kind:int,end:int>"


def _read(id_field: T.StructField):
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
    seen = pa.struct([
        ("context", pa.string()), ("word", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("seed", pa.bool_()),
        ("plain", pa.int32()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                known = [fixed_forms(text or "") for text in part.column(1).to_pylist()]
                words = []
                for text, k in zip(part.column(1).to_pylist(), known):
                    seen_here = candidates(text or "", k)
                    words.append([(*w, n) for w, n in zip(seen_here, _plain_uses(text or "", seen_here))])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0), part.column(2),
                        pa.array([[dict(zip(("start", "kind", "end"), s)) for s in k] for k in known], pa.list_(span)),
                        pa.array([[dict(zip(("context", "word", "start", "end", "seed", "plain"), w)) for w in ws] for ws in words], pa.list_(seen)),
                    ],
                    [id_field.name, "text_hash", "fixed", "words"],
                )

    schema = T.StructType([
        id_field, T.StructField("text_hash", T.LongType()),
        *T._parse_datatype_string(
            f"fixed array<{_SPAN}>, words array<struct<context:string,word:string,start:int,end:int,seed:boolean,plain:int>>"
        ).fields,
    ])
    return run, schema


def trusted_contexts(words: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Contexts that mostly introduce identifiers, with their trust.

    ``words`` has ``context``, ``word``, ``seed`` and ``plain``, how often the
    context stands before ordinary words. A context is trusted by the mean
    trust of the different words it introduces, ordinary ones included, a word
    by its most trusted context; seeds always count fully. Two unknown words are added to
    every context, so that a few lucky finds don't make one trusted.
    """
    links = checkpointed(words.groupBy("context", F.xxhash64("word").alias("word")).agg(
        F.max("seed").cast("double").alias("seed"), F.sum("plain").alias("plain")
    ))
    trust = F.col("seed")
    scored = links
    for turn in range(rounds):
        contexts = scored.groupBy("context").agg((F.sum(trust) / (F.count("*") + F.sum("plain") + 2)).alias("trust"), F.count("*").alias("n"))
        contexts = checkpointed(contexts)
        if turn < rounds - 1:
            of_word = links.join(contexts, "context").groupBy("word").agg(F.max("trust").alias("word_trust"))
            scored = links.join(of_word, "word")
            trust = F.greatest("seed", "word_trust")
    return contexts.where((F.col("trust") >= MIN_TRUST) & (F.col("n") >= MIN_IDENTIFIERS)).select("context", "trust")


def find_personal_data(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``text_hash``, and the arrays ``fixed`` and ``spans``.

    ``fixed`` holds data of a fixed form, ``spans`` also what trusted contexts
    introduce. Both are ordered and have the start and end in characters and
    the kind as a place in ``KINDS``. A null text counts as empty. Repeated
    rows each keep a row. Texts and the words in them may have any length;
    found words are whole.
    """
    run, schema = _read(df.schema[id_col])
    found = df.select(id_col, text_col, F.xxhash64(text_col).alias("text_hash")).mapInArrow(run, schema)
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "personal-data")
    words = found.select("row", F.explode("words").alias("w")).select("row", "w.*")
    contexts = checkpointed(trusted_contexts(words))
    new = F.struct("start", F.lit(KINDS.index("id")).alias("kind"), "end")
    more = (
        words.join(broadcast_up_to(contexts, 100_000), "context")
        .join(found.select("row", "fixed"), "row")
        .where(~F.exists("fixed", lambda s: (s["start"] < F.col("end")) & (F.col("start") < s["end"])))
        .groupBy("row").agg(F.collect_set(new).alias("more"))
    )
    spans = F.array_sort(F.concat("fixed", F.coalesce("more", F.array().cast(f"array<{_SPAN}>"))))
    return found.join(more, "row", "left").withColumn("spans", spans).select(id_col, "text_hash", "fixed", "spans")


def written(spans: str) -> Column:
    """An array of spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    one = lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def redact(df: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` with every found span replaced by its kind in angle brackets.

    ``found`` is the result of ``find_personal_data`` on the same rows; only
    documents with personal data are looked up in it.
    """
    spans = found.where(F.size("spans") > 0).select(F.col(id_col).alias("_id"), "text_hash", "spans")
    spans = checkpointed(spans.dropDuplicates(["_id", "text_hash"]))
    # Rows travel as structs, so that their columns can't clash with those of the spans.
    rows = df.select(F.struct(*df.columns).alias("_row"), F.col(id_col).alias("_own"), F.col(text_col).alias("_text"))
    same = F.col("_own").eqNullSafe(F.col("_id")) & (F.xxhash64("_text") == F.col("text_hash"))
    kinds = F.array(*(F.lit(f"<{kind}>") for kind in KINDS))

    def step(state: Column, span: Column) -> Column:
        """Copy the text up to a span and add its kind; a span that overlaps the last one only extends it."""
        overlap = F.struct(state["done"].alias("done"), F.greatest(state["end"], span["end"]).alias("end"))
        between = F.substring("_text", state["end"] + 1, span["start"] - state["end"])
        new = F.struct(F.concat(state["done"], between, kinds[span["kind"]]).alias("done"), span["end"].alias("end"))
        return F.when(span["start"] < state["end"], overlap).otherwise(new)

    def finish(state: Column) -> Column:
        return F.concat(state["done"], F.substring("_text", state["end"] + 1, F.length("_text")))

    clean = F.aggregate("spans", F.struct(F.lit("").alias("done"), F.lit(0).alias("end")), step, finish)
    joined = rows.join(broadcast_up_to(spans, 200_000), same, "left")
    text = F.when(F.col("spans").isNull(), F.col("_text")).otherwise(clean)
    return joined.select(*(text.alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in df.columns))
