"""Notices hidden in ordinary documents, and text that only looks like one."""

from livecast.llm.licences import find_licences
from pyspark.sql import functions as F

HIDDEN = {
    "GPL": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "(Released under the MIT License!)",
    "Apache": "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0",
    "CC BY-NC": "Licensed under CC BY-NC 4.0.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "unknown": "Licensed under the Terms of Our Own Public Licence, version 7.",
}


def test_finds_hidden_notices_only(spark, data_dir):
    clean = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("not text rlike '(?i)licen[sc]e|rights reserved'").where("n_chars > 500")
    rows = clean.select("doc_id", "text").limit(300).collect()
    texts, expected = [], {}
    for i, row in enumerate(rows):
        text = row.text
        if i % 10 == 0:
            family = list(HIDDEN)[i // 10 % len(HIDDEN)]
            middle = text.index(" ", len(text) // 2)
            text = f"{text[:middle]} {HIDDEN[family]}{text[middle:]}" if i % 20 else f"{text}\n{HIDDEN[family]}"
            expected[row.doc_id] = family
        texts.append((row.doc_id, text, "x"))
    df = spark.createDataFrame(texts, "doc_id long, text string, family string")
    found = {r.doc_id: r.family for r in find_licences(df).collect()}
    known = {i for i, family in expected.items() if family != "unknown"}
    assert not found.keys() - expected.keys()
    assert sum(found.get(i) == expected[i] for i in known) >= 0.95 * len(known)
    assert all(found.get(i, "unknown") == "unknown" for i in expected.keys() - known)


def test_every_licence_of_a_dual_notice_is_reported(spark):
    texts = {
        1: "Licensed under the Apache License, Version 2.0. Released under the MIT License.",
        2: "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        3: "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: Apache-2.0",
    }
    found = find_licences(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.family) for r in found) == [(1, "Apache"), (1, "MIT"), (2, "CC BY-SA"), (3, "Apache"), (3, "MIT")]


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (None, HIDDEN["MIT"]), (3, HIDDEN["MIT"]), (3, HIDDEN["MIT"])], "doc_id long, text string")
    assert [r.doc_id for r in find_licences(df).orderBy(F.col("doc_id").asc_nulls_last()).collect()] == [3, 3, None]
    assert find_licences(df.limit(0)).count() == 0
