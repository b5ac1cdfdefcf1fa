"""Drawing documents so that their n-grams resemble those of a target text.

N-grams of one to three words are hashed into buckets. A bucket's gain is the logarithm of its share
in the target over its share in the corpus, and a document's weight is the sum of its n-grams'
gains: its importance for the target. Adding Gumbel noise to the weights and taking the highest sums
draws without replacement in proportion to the importances.

The corpus is read twice, once to count and once to weigh; both passes only map over the texts. What
the driver holds is one count and one gain per bucket.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from neurolap.llm.grams import grams_of
from neurolap.llm.words import by_size
from neurolap.sources.tables import read_table

BUCKETS = 10_000


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> list[int]:
    """How many n-grams of all the texts fall into each bucket. Null texts have none."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in by_size(batches, 0):
            for grams in grams_of(batch.column(0).to_pylist(), buckets):
                total += np.bincount(grams.bucket, grams.count, buckets).astype(np.int64)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    counted = texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = [0] * buckets
    for row in counted.collect():
        found[row.bucket] = row.n
    return found


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """A thousand times the logarithm of each bucket's share in the target over that in the corpus, rounded down.
    Every bucket counts one n-gram more than it holds, so that all shares are above zero."""
    all_corpus, all_target = sum(corpus) + len(corpus), sum(target) + len(target)
    return [math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus, target)]


def weigh(docs: DataFrame, gains: list[int], text: str = "text", key: str = "doc_id") -> DataFrame:
    """(``key``, n_words, n_features, weight) of every row: its words, its n-grams and the sum of their gains."""

    def add_up(batches):
        value = np.array(gains, np.int64)
        for batch in by_size(batches, 1):
            features, weights = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for grams in grams_of(batch.column(1).to_pylist(), len(gains)):
                features += np.bincount(grams.text, minlength=len(batch))
                # Sums of whole numbers, exact in doubles up to 2^53.
                weights += np.bincount(grams.text, value[grams.bucket][grams.slot], len(batch)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(features), pa.array(weights)], names=["key", "n_features", "weight"]
            )

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = rows.mapInArrow(add_up, f"key {kind}, n_features long, weight long")
    # w words have w + (w - 1) + (w - 2) n-grams, if there are at least two.
    words = F.when(F.col("n_features") > 1, F.expr("n_features div 3 + 1")).otherwise(F.col("n_features"))
    return found.select(F.col("key").alias(key), words.alias("n_words"), "n_features", "weight")


def gumbel_noise(key: F.Column, seed: int) -> F.Column:
    """A thousand times a standard Gumbel value drawn from the hash of the seed and the key, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def in_order(rows: DataFrame, *order: F.Column, rank: str = "rank") -> DataFrame:
    """Number all rows from 1 in a total order, without bringing them into one task.

    Each task sorts one range; a row's rank is its place there plus the sizes of the ranges before.
    The sorted rows are checkpointed, as ranges drawn again could end elsewhere.
    """
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = rows.withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    task = F.shiftright("_at", 33)
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(task.alias("_task")).agg(F.count("*").alias("_n"))  # one row per task
    sizes = sizes.select("_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    number = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1
    return placed.withColumn("_task", task).join(sizes, "_task").withColumn(rank, number).drop("_at", "_task", "_before")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    least_words: int = 20,
    seed: int = 42,
    text: str = "text",
    key: str = "doc_id",
    buckets: int = BUCKETS,
) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``least_words`` words towards the ``target`` texts.

    Returns ``key``, n_features, weight, score and rank for every document: its n-grams, their
    gains' sum, that plus noise, and its place among those drawn (null: not drawn). Equal scores go to
    the smaller key, null keys last. A null or empty text has no n-grams and weighs 0; repeated rows
    are documents of their own; other columns are left out.
    """
    gains = bucket_gains(bucket_counts(docs, text, buckets), bucket_counts(target, text, buckets))
    scored = weigh(docs, gains, text, key).withColumn("score", F.col("weight") + gumbel_noise(F.col(key), seed)).checkpoint()
    enough = F.col("n_words") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    ranked = in_order(scored, F.when(enough, 0).otherwise(1), F.desc("score"), F.asc_nulls_last(key))
    rank = F.when(enough & (F.col("rank") <= drawn), F.col("rank"))
    return ranked.select(key, "n_features", "weight", "score", rank.alias("rank"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A twentieth of the documents, drawn towards the texts of the benchmark."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
