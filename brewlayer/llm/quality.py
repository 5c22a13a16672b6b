"""Text quality by a naive-Bayes-scaled support vector machine over byte n-grams.

A text is the set of its byte n-grams, hashed to a fixed number of features.  Every
feature is scaled by the log ratio of its counts in good and in bad labelled texts,
and a linear hinge-loss model is fitted on top by dual coordinate descent.  A
logistic curve, fitted on texts the model did not see, turns margins into
probabilities.  The fit reads a bounded sample of labelled rows; scoring reads every
whole text.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .memo import free_worker
from .workers import ready_workers

FEATURE_BITS = 18
ORDERS = (1, 2, 3, 4)
REPEAT_STEPS = 10  # 1 in 1, 1 in 2, 1 in 4 and so on
BLOCK = 1 << 20  # bytes of a text that are looked at together


def features(text: str | None, seen: np.ndarray) -> np.ndarray:
    """Sorted ids of the n-grams in a text; ``seen`` is a reusable array of False for all ids."""
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    for start in range(0, len(data), BLOCK):
        block = data[start : start + BLOCK + max(ORDERS) - 1].astype(np.uint32)
        code = np.zeros(len(block), dtype=np.uint32)
        for order in range(1, max(ORDERS) + 1):
            if len(block) < order:
                break
            code = (code[: len(block) - order + 1] * np.uint32(0x01000193)) ^ block[order - 1 :]
            if order in ORDERS:
                seen[(code + np.uint32(order)) * np.uint32(0x9E3779B1) >> np.uint32(32 - FEATURE_BITS)] = True
    # Word pairs of one word count as one n-gram by their share, as they can hold any word.
    words = (text or "").split()
    repeats = sum(map(eq, words, words[1:]))
    if repeats:
        seen[min(int(np.log2(len(words) / repeats)), REPEAT_STEPS - 1)] = True
    found = np.flatnonzero(seen)
    seen[found] = False
    return found


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray  # float32, one per feature
    bias: float
    slope: float
    offset: float

    def margins(self, texts) -> np.ndarray:
        seen = np.zeros(1 << FEATURE_BITS, dtype=bool)
        out = np.empty(len(texts))
        for i, text in enumerate(texts):
            found = features(text, seen)
            out[i] = self.weights[found].sum(dtype=np.float64) / np.sqrt(max(len(found), 1)) + self.bias
        return out

    def scores(self, texts) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.offset, -30, 30)))


def log_count_ratio(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Smoothed log ratio of each feature's share among good and among bad texts."""
    counts = np.ones((2, 1 << FEATURE_BITS))
    for found, label in zip(rows, good):
        counts[int(label), found] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def dual_coordinate_descent(rows: list[np.ndarray], good: np.ndarray, ratio: np.ndarray,
                            cost: float = 1.0, epochs: int = 20) -> tuple[np.ndarray, float]:
    """Weights and bias of a squared-norm hinge-loss model over the scaled indicators.

    Each step solves the dual problem for one text exactly.  Classes weigh the same in
    all, whatever their numbers of texts.
    """
    order = np.random.default_rng(7)
    sign = np.where(good, 1.0, -1.0)
    share = np.array([max(np.mean(~good), 1e-9), max(np.mean(good), 1e-9)])
    upper = cost * 0.5 / share[good.astype(int)]
    values = [ratio[f] / np.sqrt(max(len(f), 1)) for f in rows]
    square = np.array([v @ v + 1.0 for v in values])
    weights, bias, dual = np.zeros(len(ratio)), 0.0, np.zeros(len(rows))
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            slack = sign[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - slack / square[i], 0.0), upper[i])
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[rows[i]] += step * values[i]
                bias += step
                dual[i] = new
    return weights * ratio, bias


def logistic_curve(margins: np.ndarray, good: np.ndarray, weight: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by Newton's method."""
    design = np.stack([margins, np.ones(len(margins))], axis=1)
    # Softened targets keep the curve finite when the margins part the classes.
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    curve = np.array([1.0, 0.0])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
        slope = design.T @ (weight * (chance - target))
        bend = (design * (weight * chance * (1 - chance))[:, None]).T @ design + 1e-6 * np.eye(2)
        curve -= np.linalg.solve(bend, slope)
    return float(curve[0]), float(curve[1])


def fit(texts: list, good: np.ndarray, share_good: float) -> QualityModel:
    """A model from labelled texts; ``share_good`` is the share of good texts in the corpus."""
    seen = np.zeros(1 << FEATURE_BITS, dtype=bool)
    rows = [features(t, seen) for t in texts]
    if good.all() or not good.any():  # one class only: say its share for every text
        level = np.log((share_good + 1e-3) / (1 - share_good + 1e-3))
        return QualityModel(np.zeros(1 << FEATURE_BITS, np.float32), 0.0, 0.0, float(level))

    def trained(keep):
        ratio = log_count_ratio([rows[i] for i in keep], good[keep])
        return dual_coordinate_descent([rows[i] for i in keep], good[keep], ratio)

    fold = np.arange(len(rows)) % 3
    unseen = np.empty(len(rows))
    for k in range(3):
        keep = np.flatnonzero(fold != k)
        weights, bias = trained(keep)
        for i in np.flatnonzero(fold == k):
            unseen[i] = weights[rows[i]].sum() / np.sqrt(max(len(rows[i]), 1)) + bias
    balance = np.where(good, share_good / good.mean(), (1 - share_good) / (~good).mean())
    slope, offset = logistic_curve(unseen, good, balance)
    weights, bias = trained(np.arange(len(rows)))
    return QualityModel(weights.astype(np.float32), float(bias), slope, offset)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: a fixed fifth, by checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def train_quality_model(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> QualityModel:
    """Fit on up to ``per_class`` good and as many bad labelled documents, drawn by hash.

    Documents kept for testing take no part.  Without labels every text scores 0.5.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    counts = {r["quality"]: r["n"] for r in usable.groupBy("quality").agg(F.count(F.lit(1)).alias("n")).collect()}
    drawn = [usable.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for q in (0, 1)]
    # At most two times `per_class` ids, so they fit in every task and their texts on the driver.
    sample = (docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").toPandas())
    if sample.empty:
        return QualityModel(np.zeros(1 << FEATURE_BITS, np.float32), 0.0, 0.0, 0.0)
    return fit(list(sample["text"]), sample["quality"].to_numpy() == 1, counts.get(1, 0) / sum(counts.values()))


def score_quality(docs: DataFrame, model: QualityModel, output: str = "score") -> DataFrame:
    """``docs`` with the probability that each text is good.  A null text scores as an empty one."""
    ready_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        free_worker()
        return pd.Series(shared.value.scores(texts))

    return docs.withColumn(output, scored(F.col("text")))


def judge_quality(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``least`` on) of every document."""
    slim = docs.select("doc_id", "text")
    scored = score_quality(slim, train_quality_model(slim, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))
