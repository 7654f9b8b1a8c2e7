"""From raw documents to token ids for training a language model.

Good texts are kept, one of each group of near copies stays, documents that hold
benchmark items go, personal data is masked, and what is left is encoded. Every stage
is written to the shared folder before the next one reads it, so that a failure costs
one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.decontamination import benchmark_matches
from sparkfolio.llm.lexicon import decoded_text, encoded_text, save_lexicon
from sparkfolio.llm.near_duplicates import near_duplicate_groups
from sparkfolio.llm.personal_data import redacted
from sparkfolio.llm.quality_classifier import quality_score
from sparkfolio.llm.queries import QUALITY_THRESHOLD, fitted_quality
from sparkfolio.llm.storage import stored
from sparkfolio.sources.tables import read_table


#: The column of row numbers, named unlike any column that documents come with.
_ROW = "corpus_pipeline_row"


def _keyed(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` with a unique number in each row, and (doc_id, text) with that number as the id.

    The numbers are stored, so that they stay the same however often the rows are read.
    Decisions on a row then hold for that row alone, even if its id is null or repeated.
    """
    keyed = stored(docs.withColumn(_ROW, F.monotonically_increasing_id()), "numbered-rows")
    return keyed, keyed.select(F.col(_ROW).alias("doc_id"), "text")


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality model, fitted to the labels, accepts."""
    model = fitted_quality(docs, read_table(spark, source_dir, "labels"))
    return docs.where(quality_score(model) >= QUALITY_THRESHOLD)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One row of every group: the one with the smallest id, or any if none has an id."""
    keyed, texts = _keyed(docs)
    members = near_duplicate_groups(texts).select(F.col("doc_id").alias(_ROW), "component_id")
    members = members.join(keyed.select(_ROW, "doc_id"), _ROW)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", _ROW))[_ROW]
    kept = members.groupBy("component_id").agg(first.alias(_ROW))
    return keyed.join(kept, _ROW, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    keyed, texts = _keyed(docs)
    leaks = benchmark_matches(texts, read_table(spark, source_dir, "benchmark"))
    leaks = leaks.select(F.col("doc_id").alias(_ROW)).distinct()
    return keyed.join(leaks, _ROW, "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with identifiers replaced by their kind and n_chars, if there, brought up to date."""
    masked = redacted(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document and the text that they decode to."""
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    ids = docs.select("doc_id", encoded_text(tokenizer, save_lexicon(docs, tokenizer)).alias("ids"))
    # Stored first, so that workers that encode and workers that decode don't need memory at once.
    ids = stored(ids, "token-ids", compression="zstd")
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", decoded_text(tokenizer).alias("decoded"))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
