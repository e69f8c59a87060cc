"""Every stage of the corpus pipeline keeps its promises to the next."""

import corpus_pipeline
from livecast.llm.near_duplicates import near_duplicate_groups
from livecast.llm.personal_data import find_personal_data


def test_stages(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet").cache()
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    stages = dict(corpus_pipeline.STAGES)
    for name, stage in list(stages.items())[:-1]:
        kept = stage(spark, docs, root).cache()
        assert kept.dtypes == docs.dtypes and kept.count() > 0
        if name == "quality classifier":
            assert {labels[r.doc_id] for r in kept.collect() if r.doc_id in labels} == {1}
        if name == "near duplicates":
            assert near_duplicate_groups(kept).where("doc_id <> component_id").count() == 0
        if name == "personal data":
            assert find_personal_data(kept).where("size(fixed) > 0").count() == 0
        docs = kept
    packed = stages["packing"](spark, docs, root)
    assert packed.where("start = 0").count() == docs.count()


def test_a_copy_with_a_fifth_more_text_is_dropped(spark):
    words = [f"word{i}" for i in range(480)]
    rows = [(1, " ".join(words[:400])), (2, " ".join(words)), (3, " ".join(words[300:]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_odd_and_empty_tables(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long, spans string"
    rows = [(i, t, None, s, None, None) for i, t, s in [(1, None, "a"), (2, "", None), (None, "a few words", None), (3, "a few words", "a"), (3, "a few words", "a")]]
    for table in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, table, "").collect()
