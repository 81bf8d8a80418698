"""Toxicity classifier learned from confirmed examples and unlabelled text.

Unlabelled text holds toxic documents too, so counting it as clean would teach the wrong
thing.  The non-negative risk estimator corrects for that with the share of toxic documents
(the class prior): it takes the toxic part out of the unlabelled loss and never lets what is
left fall below zero.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 20


def word_buckets(text: str | None) -> list[int]:
    """Hash buckets of a text's different words, in lower case."""
    return [crc32(w.encode("utf-8", "surrogatepass")) % BUCKETS
            for w in set(WORD.findall((text or "").lower()))]


@dataclass
class ToxicityModel:
    """A linear model over the words that a text holds."""

    weights: dict[int, float]
    bias: float

    def score(self, text: Column) -> Column:
        """Probability (0 to 1) that a whole text is toxic; null counts as empty."""
        weights, bias = self.weights, self.bias

        def each(texts: pd.Series) -> pd.Series:
            sums = [sum(weights.get(b, 0.0) for b in word_buckets(t)) for t in texts]
            return pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, float) + bias, -500, 500))))

        return F.pandas_udf(each, "double")(text)


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
        evidence: float = 2.0, steps: int = 200, rate: float = 0.1) -> ToxicityModel:
    """Minimise prior * risk(positive) + max(0, risk(unlabelled as clean) - its toxic part).

    An absolute penalty keeps a word's weight at zero unless it speaks for more than
    ``evidence`` positive examples; the words that pass are then fitted without it.  Without
    positive or unlabelled examples nothing can be learned, and every text scores the prior.
    """
    bias = float(np.log(prior / (1 - prior))) if 0 < prior < 1 else -20.0
    if not positive or not unlabelled:
        return ToxicityModel({}, bias)
    counts = np.array([len(x) for x in positive + unlabelled])
    words, column, often = np.unique(np.concatenate(positive + unlabelled), return_inverse=True,
                                     return_counts=True)
    rows = np.repeat(np.arange(len(counts)), counts)
    keep = often[column] > evidence
    kept, column = np.unique(column[keep], return_inverse=True)
    rows, words = rows[keep], words[kept]
    n = len(positive)
    weights = np.zeros(len(words) + 1)
    weights[-1] = bias
    for penalty in (evidence * prior / n, 0.0):
        weights = _descend(rows, column, counts, n, prior, weights, penalty, steps, rate)
        used = np.flatnonzero(weights[:-1])
        place = np.full(len(words), -1)
        place[used] = np.arange(len(used))
        rows, column = rows[place[column] >= 0], place[column[place[column] >= 0]]
        words, weights = words[used], weights[np.append(used, len(weights) - 1)]
    return ToxicityModel(dict(zip(words.tolist(), weights[:-1].tolist())), float(weights[-1]))


def _descend(rows: np.ndarray, column: np.ndarray, counts: np.ndarray, n: int, prior: float,
             weights: np.ndarray, penalty: float, steps: int, rate: float) -> np.ndarray:
    """Gradient steps of a pace of its own for each weight; the last weight is the bias."""
    moment, square = np.zeros((2, len(weights)))
    for step in range(1, steps + 1):
        scores = np.bincount(rows, weights[column], len(counts)) + weights[-1]
        toxic = 1 / (1 + np.exp(-np.clip(scores, -500, 500)))
        loss_clean = np.logaddexp(0, scores)  # loss of calling an example clean
        clean_risk = loss_clean[n:].mean() - prior * loss_clean[:n].mean()
        slope = np.zeros(len(counts))
        if clean_risk >= 0:
            slope[:n] = prior * (toxic[:n] - 1) / n - prior * toxic[:n] / n
            slope[n:] = toxic[n:] / (len(counts) - n)
        else:  # overfitted: step back from what made the corrected risk negative
            slope[:n] = prior * toxic[:n] / n
            slope[n:] = -toxic[n:] / (len(counts) - n)
        change = np.append(np.bincount(column, slope[rows], len(weights) - 1), slope.sum())
        moment = 0.9 * moment + 0.1 * change
        square = 0.999 * square + 0.001 * change ** 2
        pace = rate / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        weights -= pace * moment / (1 - 0.9 ** step)
        weights[:-1] = np.sign(weights[:-1]) \
            * np.maximum(0, np.abs(weights[:-1]) - pace[:-1] * penalty)
    return weights


def train(documents: DataFrame, labels: DataFrame, may_learn: Column,
          examples: int = 6000) -> ToxicityModel:
    """Train on ``labels`` (doc_id, toxic) whose ``may_learn`` (over doc_id) is true.

    At most ``examples`` confirmed toxic texts and as many unlabelled ones are used, chosen by
    a hash of their ids; only the hashed words of these come to the driver.  The class prior is
    the toxic share of all labels that may be learned.  Null labels are left out.  Different
    texts of one id are examples of their own; exact copies and repeated labels make no more.
    """
    known = labels.where(may_learn & F.col("toxic").isNotNull())
    prior = known.agg(F.avg(F.col("toxic").cast("double")).alias("p")).first()["p"] or 0.0
    texts = documents.where(may_learn).select("doc_id", "text")
    buckets = F.pandas_udf(lambda t: t.map(lambda x: np.array(word_buckets(x), "<i4").tobytes()),
                           "binary")

    def sample(rows: DataFrame) -> list[np.ndarray]:
        # choose by id first: texts are read for the chosen ones only
        chosen = rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
        found = texts.join(F.broadcast(chosen), "doc_id").distinct() \
            .orderBy(F.xxhash64("doc_id", "text"), "doc_id", "text").limit(examples)
        return [np.frombuffer(r[0], "<i4") for r in found.select(buckets("text")).collect()]

    return fit(sample(known.where("toxic = 1")), sample(texts), prior)
