"""Fixed forms against plain patterns; contexts on text made up for the test."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from livecast.llm.personal_data import KINDS, candidates, contexts_before, find_personal_data, fixed_forms, passes_luhn, redact, written

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]
PARTS = ["a", "b1", "@", "x.y", ".", "-", "1", "23", "255", "256", " ", "+1", "(", ")", "4111111111111111", "10.0.0.1", "é", "\n"]


def plainly(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == 0
                or kind == 1 and all(int(part) <= 255 for part in m[0].split("."))
                or kind == 2 and 14 <= len(digits) <= 19 and passes_luhn(digits)
                or kind == 3 and 10 <= len(digits) <= 15
            ):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=14))
def test_fixed_forms_equal_plain_patterns(parts):
    assert fixed_forms("".join(parts)) == plainly("".join(parts))


def test_check_digits():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_long_runs_take_linear_time():
    for part in ("1", "a", "@", "a@", "1.", "+1 ", "1 "):
        fixed_forms(part * 100_000)


def test_contexts_of_seeds_reveal_other_identifiers(spark):
    # Keys, numbers and the address are made up.
    rows = [(i, f"text {i} before. member key: {i * 7919:032x} and after") for i in range(8)]
    rows += [(20, "This before. Member key: QX-77341-B, then"), (21, "sold 77341555 pieces"), (22, None), (23, "me@mail.example 20")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string")
    found = find_personal_data(df)
    spans = {r.doc_id: r.s for r in found.select("doc_id", written("spans").alias("s")).collect()}
    assert spans[20] == "id:25:35" and spans[21] == spans[22] == "" and spans[23] == "email:0:15"
    clean = redact(df, found)
    assert clean.columns == df.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[20] == "This before. Member key: <id>, then" and texts[21] == rows[9][1] and texts[22] is None
    assert texts[23] == "<email> 20" and "<id> and after" in texts[3]


def test_short_labels_reveal_identifiers_after_any_word(spark):
    # Keys and numbers are made up.
    words = ["red", "old", "new", "big", "low", "hot", "dry", "wet"]
    rows = [(i, f"{word} API key: {i * 7919 + 1:032x} and after") for i, word in enumerate(words)]
    rows += [(20, "thin API key: QX-77341-B, then"), (21, "Line\nAPI key: QX-77342-B"), (22, "API key:\nsold77341555 pieces")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = {r.doc_id: r.s for r in found.select("doc_id", written("spans").alias("s")).collect()}
    assert (spans[20], spans[21], spans[22]) == ("id:14:24", "id:14:24", "")


def test_long_keys_are_found_whole(spark):
    # Keys are made up.
    rows = [(i, f"{'long' * 9} secret key: {i * 7919 + 1:032x} and after") for i in range(8)]
    rows.append((20, "secret key: " + "q7-" * 1667 + " end"))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in redact(df, find_personal_data(df)).collect()}
    assert clean[20] == "secret key: <id> end"


def test_contexts_hold_whole_words():
    text = "One two  three\tfour:five\nsix " + "x" * 200 + " seven 8"
    places = [text.index(w) for w in ("One", "three", "five", "six", "xx", "seven", "8")]
    assert list(contexts_before(text, places)) == [
        [], ["two", "one two"], ["four:", "three four:", "two three four:"], [], ["six"], [], ["seven"],
    ]


def test_candidates_take_linear_time():
    for part in ("a1:", "123456 ", "123456:", "a", " ", "\n", "x1234567 \n"):
        candidates(part * 200_000, [])


def test_repeated_rows_and_no_rows(spark):
    # The address is made up.
    df = spark.createDataFrame([(None, "a@b.example"), (1, "a@b.example"), (1, "a@b.example"), (1, "")], "doc_id long, text string")
    found = find_personal_data(df)
    assert sorted(len(r.fixed) for r in found.collect()) == [0, 1, 1, 1]
    assert sorted(r.text for r in redact(df, found).collect()) == ["", "<email>", "<email>", "<email>"]
    assert find_personal_data(df.limit(0)).count() == 0
    assert len(KINDS) == 5
