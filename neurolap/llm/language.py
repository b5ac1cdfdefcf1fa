"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its hashed letter n-grams, followed by a linear
softmax; embeddings and output weights are trained together by stochastic gradient descent.
A temperature fitted on unseen texts makes the top probability an honest confidence among the learned
languages. A text in another language can still get a high one, so its fit is judged as well: the share
of its n-grams that are in use in the language found. A text whose confidence or fit is too low can be
rejected as undetermined; the limits come from the unseen texts too.

As the model is linear behind the average, scoring needs one small row of class scores per
n-gram. It maps over all documents and shuffles nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurolap.llm.training import bounded_sample, held_out
from neurolap.llm.words import by_size, lay_out
from neurolap.llm.workers import return_memory
from neurolap.sources.tables import read_table

BITS = 16
UNDETERMINED = "und"
# Letters and all bytes of non-ASCII signs stay; everything else separates words.
_LETTERS = np.where([chr(i).isalpha() or i > 127 for i in range(256)], np.arange(256), 32).astype(np.uint32)


def subwords(texts) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashed n-grams of 2, 3 and 4 bytes that begin in each place of the lower-cased texts, word
    ends included, and where each text starts, with the end. n-grams of blanks are feature 0."""
    data, ends = lay_out([(t or "").lower() + "  \n" for t in texts])
    codes = _LETTERS[data]
    grams, h = [], codes.copy()
    for back in (1, 2, 3):
        h = h[:-1] * np.uint32(257) + codes[back:]
        mixed = (h * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
        mixed[(codes[: len(h)] == 32) & (codes[1 : len(h) + 1] == 32)] = 0
        grams.append(np.r_[mixed, np.zeros(back, np.uint32)])
    return grams, ends


@dataclass
class LanguageModel:
    """Class scores by n-gram, class biases, names of the classes and the inverse temperature; which
    n-grams are in use in each class, and the confidence and fit that texts of the classes have."""

    table: np.ndarray
    bias: np.ndarray
    names: list[str]
    sharpness: float = 1.0
    used: np.ndarray | None = None
    least_score: float = 0.0
    least_fit: float = 0.0

    def fits(self, texts, langs: list[str]) -> np.ndarray:
        """Share of each text's n-grams that are in use in the language given for it."""
        if self.used is None or not len(texts):
            return np.ones(len(texts))
        grams, ends = subwords(texts)
        own = np.repeat([self.names.index(x) if x in self.names else 0 for x in langs], np.diff(ends))
        used, number = np.zeros(len(texts)), np.zeros(len(texts))
        for g in grams:
            number += np.add.reduceat(g > 0, ends[:-1])
            used += np.add.reduceat(self.used[own, g], ends[:-1], dtype=np.int64)
        return used / np.maximum(number, 1)

    def logits(self, texts) -> np.ndarray:
        grams, ends = subwords(texts)
        total = np.zeros((len(texts), len(self.names)))
        number = np.zeros(len(texts))
        for g in grams:
            number += np.add.reduceat(g > 0, ends[:-1])
            for k in range(len(self.names)):
                total[:, k] += np.add.reduceat(self.table[k][g], ends[:-1], dtype=np.float64)
        return total / np.maximum(number, 1)[:, None] + self.bias

    def predict(self, texts) -> tuple[list[str], np.ndarray]:
        """Each text's language and confidence; a text without letters is undetermined, with confidence 0."""
        if not len(texts):
            return [], np.zeros(0)
        z = self.logits(texts) * self.sharpness
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        best = p.argmax(axis=1)
        letters = np.array([any(map(str.isalpha, t or "")) for t in texts])
        return [self.names[b] if ok else UNDETERMINED for b, ok in zip(best, letters)], np.where(letters, p[np.arange(len(p)), best], 0.0)


def fit(texts: list[str], langs: list[str], width: int = 12, passes: int = 6, rate: float = 0.5, seed: int = 3) -> LanguageModel:
    """Train on whole texts; a fifth of them is kept aside for the temperature and the limits."""
    names = sorted(set(langs))
    if len(names) < 2:
        return LanguageModel(np.zeros((max(len(names), 1), 1 << BITS), np.float32), np.zeros(max(len(names), 1)), names or [UNDETERMINED])
    rng = np.random.default_rng(seed)
    inside, outside = rng.normal(0, 0.1, (1 << BITS, width)), rng.normal(0, 0.1, (width, len(names)))
    bias, target = np.zeros(len(names)), np.array([names.index(x) for x in langs])
    rows = []
    for at in range(0, len(texts), 500):
        grams, ends = subwords(texts[at : at + 500])
        found = [np.unique(np.concatenate([g[a:b] for g in grams]), return_counts=True) for a, b in zip(ends[:-1], ends[1:])]
        cuts = np.cumsum([np.count_nonzero(ids) for ids, _ in found])[:-1]
        # One array for many texts, of small numbers: shares are computed at every visit.
        numbers = np.concatenate([n[ids > 0] for ids, n in found]).astype(np.int32)
        rows += zip(np.split(np.concatenate([ids[ids > 0] for ids, _ in found]).astype(np.uint16), cuts), np.split(numbers, cuts))

    def shares(i: int) -> tuple[np.ndarray, np.ndarray]:
        ids, n = rows[i]
        return ids, n / max(n.sum(), 1)

    order = rng.permutation(len(texts))
    test, train = order[: len(order) // 5], order[len(order) // 5 :]
    for epoch in range(passes):
        for i in rng.permutation(train):
            ids, share = shares(i)
            hidden = share @ inside[ids]
            z = hidden @ outside + bias
            wrong = np.exp(z - z.max())
            wrong /= wrong.sum()
            wrong[target[i]] -= 1
            step = rate * (1 - epoch / passes)
            back = outside @ wrong
            outside -= step * np.outer(hidden, wrong)
            bias -= 0.1 * step * wrong
            # All subwords of the text share its gradient; their number keeps the step in scale.
            inside[ids] -= step * np.outer(share * len(ids) ** 0.5, back)
    model = LanguageModel(np.ascontiguousarray((inside @ outside).T, dtype=np.float32), bias, names)
    model.table[:, 0] = 0
    if len(test):
        z = np.array([share @ model.table[:, ids].T for ids, share in map(shares, test)]) + bias
        best = np.inf
        for sharpness in 2.0 ** np.arange(-3, 4, 0.25):
            s = z * sharpness
            loss = np.mean(np.log(np.exp(s - s.max(1, keepdims=True)).sum(1)) + s.max(1) - s[np.arange(len(s)), target[test]])
            if loss < best:
                best, model.sharpness = loss, float(sharpness)
        usual = np.zeros((len(names), 1 << BITS))
        for i in train:
            ids, share = shares(i)
            usual[target[i], ids] += share
        # In use: more than a millionth of a class' n-grams, so that stray foreign words do not count.
        model.used = usual > 1e-6 * np.bincount(target[train], minlength=len(names))[:, None]
        s = np.exp((z - z.max(1, keepdims=True)) * model.sharpness)
        some = [k for k, i in enumerate(test) if len(rows[i][0])]
        if some:
            fits = [share @ model.used[z[k].argmax(), ids] for k in some for ids, share in [shares(test[k])]]
            model.least_score, model.least_fit = min(0.5, _limit(1 / s.sum(1)[some])), _limit(np.array(fits))
    return model


def _limit(shares: np.ndarray) -> float:
    """What is missing to 1 may be twice as much as in all but a thousandth of the given shares."""
    return max(0.0, 1 - 2 * (1 - float(np.quantile(shares, 0.001))))


def train_language(docs: DataFrame, most: int = 4_000) -> LanguageModel:
    """Fit on at most ``most`` documents with a language outside the held-out part (those whose
    doc_id has the smallest hashes)."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out("doc_id", 4, 2))
    sample = bounded_sample(known.select("doc_id").dropna().distinct(), "doc_id", most)
    found = known.select("doc_id", "text", "lang").join(F.broadcast(sample), "doc_id").select("text", "lang").toPandas()
    model = fit(found["text"].tolist(), found["lang"].tolist())
    del found
    return_memory()
    return model


def identify_language(docs: DataFrame, model: LanguageModel, least: float = 0.0, least_fit: float = 0.0) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, replacing columns of those names.

    ``lang_pred`` is ``und`` for a null text, a text without letters (score 0) and any text whose
    confidence is under ``least`` or whose fit is under ``least_fit``.
    """
    docs = docs.drop("lang_pred", "lang_score")
    names = docs.columns

    def run(batches):
        for batch in by_size(batches, names.index("text")):
            texts = batch.column(names.index("text")).to_pylist()
            langs, scores = model.predict(texts)
            good = scores >= least
            if least_fit:
                good &= model.fits(texts, langs) >= least_fit
            langs = [x if ok else UNDETERMINED for x, ok in zip(langs, good)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=[*names, "lang_pred", "lang_score"]
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}, lang_pred string, lang_score double")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language and the model's confidence, and whether it was held out."""
    docs = read_table(spark, folder, "documents")
    found = identify_language(docs.select("doc_id", "text"), train_language(docs))
    return found.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
