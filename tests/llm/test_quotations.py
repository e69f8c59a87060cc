"""Conversations from messages that are made up for the test."""

import random

from livecast.llm.quotations import reply_ordered

SCHEMA = "message_id long, sent_at long, role string, text string, place int"

MAILS = [
    (1, 10, "ann", "Shall we meet?\n\nBring the map.", 0),
    (2, 20, "bob", "On Monday, Ann wrote:\n> Shall we  meet?\n\nYes, at noon.", 0),
    (3, 30, "cid", "> bring the\n> map.\nWhich map?", 0),  # quotes one paragraph, wrapped anew
    (4, 40, "ann", "> On Monday, Ann wrote:\n> > Shall we meet?\n>\n> Yes, at noon.\n\nSee you.", 0),
    (5, 50, "dan", "> Something nobody wrote\nHello?", 0),
    (6, 60, "eve", "Shall we meet?", 0),
    (7, 70, "fay", "> Shall we meet?\nNo.", 0),  # the last who asked, not the first
    (8, 5, "gus", "> See you.\nSent before what it quotes.", 0),
]


def test_links_each_answer_to_the_last_writer_of_its_quotes(spark):
    found = {r.message_id: r for r in reply_ordered(spark.createDataFrame(MAILS, SCHEMA)).collect()}
    assert {i: (r.conversation_id, r.place, r.parent_id) for i, r in found.items()} == {
        1: (1, 0, None), 2: (1, 1, 1), 3: (1, 1, 1), 4: (1, 2, 2), 5: (5, 0, None), 6: (6, 0, None), 7: (6, 1, 6), 8: (8, 0, None),
    }
    assert found[2].text == "Yes, at noon." and found[4].text == "See you." and found[1].text == MAILS[0][3]


def test_long_threads_and_common_passages(spark):
    rows = [(i, i, "a", f"> line {i - 1}\n>\n> Thanks\nline {i}\n\nThanks" if i % 50 else f"line {i}\n\nThanks", 0) for i in range(400)]
    found = reply_ordered(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert all((r.conversation_id, r.place) == (r.message_id - r.message_id % 50, r.message_id % 50) for r in found)


def test_threads_with_common_passages_and_missing_messages(spark):
    """Every answer leads to the nearest message above it that is still there."""
    rng = random.Random(5)
    above, text, thanked, rows = {}, {}, set(), []
    for i in range(600):
        above[i] = rng.choice(list(above)) if i > 30 else None
        own = f"line {i} of a discussion among many\n\nBye"
        if above[i] is not None and above[i] not in thanked and rng.random() < 0.5:
            own = "Thanks!"  # says nothing about whom it answers; once for each message, or nobody could tell them apart
            thanked.add(above[i])
        if above[i] is None:
            text[i] = own
        else:
            quote = "On Monday, someone wrote:\n" + "\n".join(f"> {line}" for line in text[above[i]].split("\n"))
            text[i] = f"{own}\n\n{quote}" if i % 2 else f"{quote}\n\n{own}"
    kept = {i for i in text if rng.random() < 0.8}
    found = reply_ordered(spark.createDataFrame([(i, i, "a", text[i], 0) for i in kept], SCHEMA).repartition(5)).collect()

    def nearest(i):
        i = above[i]
        while i is not None and i not in kept:
            i = above[i]
        return i

    # With all it quotes missing, a message may still be led astray by "Bye".
    expected = {i: nearest(i) for i in kept if above[i] is None or nearest(i) is not None}
    assert len(found) == len(kept) and len(expected) > 450
    assert {r.message_id: r.parent_id for r in found if r.message_id in expected} == expected


def test_long_texts(spark):
    long = "\n\n".join(f"paragraph {i} " + "word " * 20 for i in range(20_000))
    rows = [(1, 1, "a", long, 0), (2, 2, "b", "\n".join(f"> {line}" for line in long.split("\n")) + "\nyes", 0), (3, 3, "c", ">" * 1_000_000, 0)]
    assert {r.message_id: r.parent_id for r in reply_ordered(spark.createDataFrame(rows, SCHEMA)).collect()} == {1: None, 2: 1, 3: None}


def test_odd_rows(spark):
    rows = [(1, 1, None, None, 0), (1, 9, "a", "> b\nc", 0), (2, 2, "a", "b", 0), (None, 3, "a", "> b", 0), (3, None, "a", "> b", 0)]
    found = reply_ordered(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 5 and all(r.parent_id is None for r in found)
    assert reply_ordered(spark.createDataFrame([], SCHEMA)).count() == 0
