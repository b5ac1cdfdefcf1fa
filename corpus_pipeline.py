"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder), where ``docs`` has the columns of the ``documents`` table and
``folder`` holds that table and ``labels``, and returns the documents it keeps. Its result is written
before the next stage reads it, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurolap.llm.language import UNDETERMINED, identify_language, train_language
from neurolap.llm.ngram_join import near_duplicate_documents
from neurolap.llm.packing import pack_documents
from neurolap.llm.quality import score_quality, train_quality
from neurolap.llm.repeats import remaining_text, remove_repeats
from neurolap.llm.workers import tokenizer_spec
from neurolap.session import run_dir
from neurolap.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely good than bad by the quality classifier."""
    model = train_quality(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, model).where("quality_score >= 0.5").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the corpus' languages; those without letters, and those whose confidence or fit
    is far below that of documents in these languages, go."""
    model = train_language(docs)
    found = identify_language(docs, model, model.least_score, model.least_fit)
    return found.where(F.col("lang_pred") != UNDETERMINED).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates (five-word shingles, Jaccard similarity of 0.8):
    the one with the smallest id. Documents without an id stay."""
    groups = near_duplicate_documents(docs, n=5, percent=80)
    first = groups.where("doc_id = component_id").select("doc_id")
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null")).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages of 100 bytes or more that occur earlier in the corpus."""
    kept = remaining_text(remove_repeats(docs))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents as pieces of sequences of at most 4096 tokens.

    Its workers also run the other stages and keep their cache, which is therefore small. A null or empty
    text is packed as its end token alone.
    """
    return pack_documents(docs, tokenizer_spec("word_bpe_49k.json"), end_id=2, cache_bytes=100 << 20)


STAGES = [
    ("quality_classifier", good_quality),
    ("language_id", known_language),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``; intermediate results go to the shared folder."""
    docs, out = read_table(spark, folder, "documents"), run_dir(spark, "corpus")
    for k, (name, stage) in enumerate(STAGES):
        path = f"{out}/{k}_{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
