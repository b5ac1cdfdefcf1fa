"""Quality classifier: a linear support vector machine over n-grams scaled by naive Bayes ratios.

A text is the set of its byte trigrams and of its runs of repeated words, hashed. Each feature
is scaled by the log of how much more often it occurs in good than in bad texts; a hinge-loss
linear model is then fitted to the scaled features by dual coordinate descent, and its margin is
turned into a probability by a logistic fit on examples it has not seen.

Fitting uses a bounded sample of labelled rows on the driver; scoring maps over all documents
and ships only the weights (half a megabyte), so it shuffles nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurolap.llm.training import bounded_sample, held_out
from neurolap.llm.words import by_size, lay_out, word_hashes
from neurolap.llm.workers import return_memory
from neurolap.sources.tables import read_table

BITS = 16
REPEATS = 64  # the first features: shares of words that repeat one of the three words before them


def feature_sets(texts) -> list[np.ndarray]:
    """Each text's distinct features, ascending."""
    data, ends = lay_out(texts)
    wide = data.astype(np.uint32)
    grams = np.zeros(len(data), np.uint32)
    if len(data) > 2:
        grams[:-2] = ((wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    words, at = word_hashes(texts)
    same = np.zeros(len(words), bool)
    for back in (1, 2, 3):
        same[back:] |= words[back:] == words[:-back]
    repeated = np.r_[0, np.cumsum(same)]
    seen, out = np.zeros(1 << BITS, bool), []
    for a, b, first, last in zip(ends[:-1], ends[1:], at[:-1], at[1:]):
        mine = grams[a : max(b - 2, a)]
        seen[mine] = True
        seen[:REPEATS] = False
        share = (repeated[last] - repeated[first]) / max(last - first, 1)
        seen[: int(np.ceil(share * (REPEATS - 1)))] = True  # one feature for every level reached
        found = np.flatnonzero(seen)
        seen[found] = False
        out.append(found.astype(np.int32))
    return out


@dataclass
class QualityModel:
    """Weights by feature, and the logistic map from margin to probability."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margins(self, sets: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[s].sum() / max(len(s), 1) ** 0.5 for s in sets]) + self.bias

    def scores(self, texts) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(feature_sets(texts)) + self.shift, -30, 30)))


def fit(sets: list[np.ndarray], good: np.ndarray, cost: float = 1.0, passes: int = 12, seed: int = 5) -> QualityModel:
    """Fit on feature sets and labels (1 good, 0 bad). With one class only, its share is the score."""
    good = np.asarray(good, dtype=np.int64)
    if len(np.unique(good)) < 2:
        return QualityModel(np.zeros(1 << BITS), 0.0, 0.0, 3.0 if good.sum() or not len(good) else -3.0)
    order = np.random.default_rng(seed).permutation(len(good))
    test, train = order[: len(order) // 5], order[len(order) // 5 :]
    counts = np.ones((2, 1 << BITS))
    for i in train:
        counts[good[i], sets[i]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weights, bias, rng = np.zeros(1 << BITS), 0.0, np.random.default_rng(seed)

    def values(features: np.ndarray) -> np.ndarray:  # computed at every visit: all of them need twice the memory of the sets
        return ratio[features] / max(len(features), 1) ** 0.5

    norms = [v @ v + 1 for v in map(values, sets)]
    dual = np.zeros(len(good))
    for _ in range(passes):
        for i in rng.permutation(train):
            sign, value = 1 if good[i] else -1, values(sets[i])
            slack = sign * (weights[sets[i]] @ value + bias) - 1
            new = min(max(dual[i] - slack / norms[i], 0), cost)
            if new != dual[i]:
                weights[sets[i]] += (new - dual[i]) * sign * value
                bias += (new - dual[i]) * sign
                dual[i] = new
    model = QualityModel(weights * ratio, bias, 1.0, 0.0)
    if len(np.unique(good[test])) == 2:
        margin, a, b = model.margins([sets[i] for i in test]), 1.0, 0.0
        target = np.where(good[test] == 1, 1 - 1e-3, 1e-3)
        for _ in range(50):  # Newton steps of a two-parameter logistic regression, slightly damped
            p = 1 / (1 + np.exp(-np.clip(a * margin + b, -30, 30)))
            w, g = p * (1 - p), p - target
            h = np.array([[w @ margin**2 + 1e-2, w @ margin], [w @ margin, w.sum() + 1e-2]])
            step = np.linalg.solve(h, np.array([g @ margin + 1e-2 * (a - 1), g.sum()]))
            a, b = a - np.clip(step[0], -1, 1), b - np.clip(step[1], -1, 1)
        model.slope, model.shift = max(a, 1e-3), b
    return model


def train_quality(docs: DataFrame, labels: DataFrame, most: int = 12_000) -> QualityModel:
    """Fit on at most ``most`` labelled documents outside the held-out part (those whose doc_id has
    the smallest hashes). Null labels and null texts are not learned from."""
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out("doc_id", 4, 2)).select("doc_id", "quality")
    sample = F.broadcast(bounded_sample(known.dropna().dropDuplicates(["doc_id"]), "doc_id", most))
    rows = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(sample, "doc_id").select("text", "quality")

    def features(batches):
        for batch in by_size(batches, 0):
            sets = [s.tobytes() for s in feature_sets(batch.column(0).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(sets, pa.binary()), batch.column(1).cast(pa.int32())], names=["features", "quality"])

    found = rows.mapInArrow(features, "features binary, quality int").toArrow()
    model = fit([np.frombuffer(x.as_buffer(), np.int32) for x in found["features"]], found["quality"].to_numpy())
    del found
    return_memory()
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with the column ``quality_score`` (0 to 1, higher is better), replacing one of that
    name. Every text gets a score, also null and empty ones, which count as texts without features."""
    docs = docs.drop("quality_score")
    names = docs.columns

    def run(batches):
        for batch in by_size(batches, names.index("text")):
            scores = model.scores(batch.column(names.index("text")).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*names, "quality_score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}, quality_score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, its class at a threshold of 0.7, and whether it was held out."""
    docs = read_table(spark, folder, "documents")
    model = train_quality(docs, read_table(spark, folder, "labels"))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out("doc_id", 4, 2).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.7).cast("int").alias("predicted"),
    )
