"""Combine heuristic labellers that vote or abstain, without any true labels.

Each labeller says good (1), bad (-1) or nothing (0) about a row. Two hidden
classes explain the votes; expectation-maximisation estimates how often each
labeller gives each vote within each class, and with it the probability that
a row is good. Spark counts how often every combination of votes occurs over
all rows, so what reaches the driver has at most ``3 ** labellers`` rows,
whatever the size of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LABELLERS = 10

# Starting belief. Each labeller knows one kind of fault, so most bad rows pass it, but good rows
# hardly ever fail it. It weighs as much as PRIOR_ROWS rows of data.
CAUGHT, FALSE_ALARMS, GOOD_SHARE = 0.2, 0.001, 0.8
PRIOR_ROWS = 20.0
COMPARED_ROWS = 30  # rows that one labeller finds bad, to tell from them how often another misfires


def vote(value: Column, good_up_to: float, bad_from: float) -> Column:
    """Good for small values, bad for large ones, no vote between or for null."""
    return F.when(value <= good_up_to, 1).when(value >= bad_from, -1).otherwise(0)


def any_of(*votes: Column) -> Column:
    """One vote of labellers that see the same fault: bad when any says so, else good when any does."""
    return F.when(F.least(*votes) < 0, -1).otherwise(F.greatest(*votes))


@dataclass
class LabelModel:
    """Share of good rows, and of each labeller's votes that are bad, on bad and on good rows."""

    names: list[str]
    good_share: float
    caught: np.ndarray
    false_alarms: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Share of each labeller's votes that agree with the hidden class."""
        right = (1 - self.good_share) * self.caught + self.good_share * (1 - self.false_alarms)
        return dict(zip(self.names, right.tolist()))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability that rows with these votes are good; silence says nothing."""
        odds = np.where(votes < 0, np.log(self.false_alarms / self.caught), 0.0)
        odds += np.where(votes > 0, np.log((1 - self.false_alarms) / (1 - self.caught)), 0.0)
        total = odds.sum(1) + np.log(self.good_share / (1 - self.good_share))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _most_false_alarms(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each labeller can misfire, judged on rows that others find bad.

    A labeller that misfires does so on rows of every kind. One whose bad votes
    stay away from the rows that some other labeller finds bad doesn't misfire:
    it sees a fault of its own, however seldom others agree. Where there is
    too little to compare, the starting belief holds.
    """
    failed, voted = (votes < 0).astype(float), (votes != 0).astype(float)
    found = (failed * counts[:, None]).T
    compared = found @ voted
    rates = (found @ failed + PRIOR_ROWS * FALSE_ALARMS) / (compared + PRIOR_ROWS)
    usable = (compared >= COMPARED_ROWS) & ~np.eye(votes.shape[1], dtype=bool)
    return np.where(usable.any(0), np.where(usable, rates, 1.0).min(0), FALSE_ALARMS)


def fit(names: list[str], votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> LabelModel:
    """Expectation-maximisation over distinct combinations of votes and their counts."""
    n = len(names)
    model = LabelModel(names, GOOD_SHARE, np.full(n, CAUGHT), np.full(n, FALSE_ALARMS))
    most = _most_false_alarms(votes, counts)
    for _ in range(rounds if len(votes) else 0):
        good = model.posterior(votes) * counts
        bad = counts - good
        failed, voted = (votes < 0).astype(float), (votes != 0).astype(float)
        caught = (bad @ failed + PRIOR_ROWS * CAUGHT) / (bad @ voted + PRIOR_ROWS)
        alarms = (good @ failed + PRIOR_ROWS * FALSE_ALARMS) / (good @ voted + PRIOR_ROWS)
        share = (good.sum() + PRIOR_ROWS * GOOD_SHARE) / (counts.sum() + PRIOR_ROWS)
        moved = np.abs(caught - model.caught).max()
        model = LabelModel(names, float(share), caught, np.minimum(alarms, most))
        if moved < 1e-7:
            break
    return model


@dataclass
class Labelling:
    """Labellers with the model fitted to their votes."""

    labellers: dict[str, Column]
    model: LabelModel
    table: DataFrame  # one row per combination of votes that occurs

    def apply(self, df: DataFrame, output: str = "p_good") -> DataFrame:
        """``df`` with the probability that each row is good."""
        joined = df.withColumn("_code", _code(self.labellers)).join(F.broadcast(self.table), "_code")
        return joined.withColumnRenamed("_good", output).drop("_code")


def _code(labellers: dict[str, Column]) -> Column:
    return reduce(lambda total, c: total * 3 + c + 1, labellers.values(), F.lit(0)).cast("int")


def fit_labellers(df: DataFrame, labellers: dict[str, Column]) -> Labelling:
    """Fit the label model to the votes on every row of ``df``.

    An empty frame gives the starting model.
    """
    names = list(labellers)
    if len(names) > MAX_LABELLERS:
        raise ValueError(f"at most {MAX_LABELLERS} labellers")
    found = df.groupBy(_code(labellers).alias("votes")).count().collect()  # at most 3 ** labellers rows
    codes = np.array([r["votes"] for r in found], np.int64)
    votes = codes[:, None] // 3 ** np.arange(len(names) - 1, -1, -1) % 3 - 1
    model = fit(names, votes, np.array([r["count"] for r in found], float))
    good = model.posterior(votes).tolist() if len(codes) else []
    table = df.sparkSession.createDataFrame(list(zip(codes.tolist(), good)), "_code int, _good double")
    return Labelling(labellers, model, table)
