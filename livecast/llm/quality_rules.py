"""Filter documents by writing rules that vote, weighed by how reliable they prove.

A filter that drops whatever breaks any one rule loses good text to the
least reliable rule. Here each rule votes or abstains, their accuracies are
estimated from how they agree over the whole corpus, and the probability
that a document is good decides. Two hard limits remain: texts that are too
short, and texts made mostly of repeated passages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livecast.llm.label_model import any_of, fit_labellers, vote
from livecast.llm.stored import stored
from livecast.llm.text_metrics import text_metrics

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def _share(part: str, whole: str, at_least: int = 1) -> Column:
    """``part`` / ``whole``; null, so no vote, when ``whole`` is too small to judge."""
    return F.when(F.col(whole) >= at_least, F.col(part) / F.col(whole))


def writing_rules() -> dict[str, Column]:
    """The rules over the columns of ``text_metrics``."""
    return {
        "symbols": vote(_share("n_symbols", "n_words"), 0.05, 0.3),
        "capitals": vote(_share("n_capitals", "n_letters", 20), 0.2, 0.5),
        "marks": vote(_share("n_marks", "n_words"), 0.1, 0.4),
        "digits": vote(_share("n_digits", "word_chars"), 0.1, 0.4),
        "repetition": any_of(
            vote(_share("n_repeat_words", "n_words", 16), 0.1, 0.3),
            vote(_share("n_dup_lines", "n_lines", 5), 0.1, 0.5),
            vote(_share("n_same_words", "n_words", 10), 0.05, 0.2),
        ),
        "word length": vote(F.abs(_share("word_chars", "n_words") - 5.5), 2.5, 5.0),
    }


def filter_by_rules(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its metrics, ``base_failed``, ``p_good`` and ``kept``.

    ``base_failed`` marks texts with under 20 words or with over 30% of their
    words in repeated eight-word windows; null and empty texts are among them.
    Other documents are kept when the rules find them more likely good than
    bad. Repeated rows each keep a row; columns other than the id and the
    text are left out.
    """
    metrics = stored(text_metrics(df, id_col, text_col), "writing-metrics")
    scored = fit_labellers(metrics, writing_rules()).apply(metrics)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("p_good") >= 0.5))
