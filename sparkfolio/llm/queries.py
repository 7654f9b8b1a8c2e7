"""One job per corpus operator: read the source tables, apply the operator, return its results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.decontamination import benchmark_matches
from sparkfolio.llm.host_rules import judge_by_host
from sparkfolio.llm.languages import language, train_languages
from sparkfolio.llm.lexicon import decoded_text, encoded_text, save_lexicon
from sparkfolio.llm.licences import document_licences
from sparkfolio.llm.near_duplicates import near_duplicate_groups
from sparkfolio.llm.personal_data import KINDS, personal_spans
from sparkfolio.llm.quality_classifier import QualityModel, quality_score, train_quality
from sparkfolio.llm.samples import in_held_out_fold
from sparkfolio.llm.storage import stored
from sparkfolio.llm.token_files import read_token_files, write_token_files
from sparkfolio.llm.toxicity import toxicity_score, train_toxicity
from sparkfolio.llm.web_archives import read_archives, write_archives
from sparkfolio.session import fresh_folder
from sparkfolio.sources.tables import read_table

#: Documents that score at least this much are kept as good text.
QUALITY_THRESHOLD = 0.3


def fitted_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A quality model from the labels outside the held-out fold.

    Documents labelled as good are the trusted ones, and those without a label are
    the unlabelled text. The share of good labels estimates the class prior.
    """
    usable = labels.where(~in_held_out_fold() & F.col("quality").isNotNull())
    prior = usable.agg(F.avg("quality")).first()[0]
    ids = docs.select("doc_id").where(~in_held_out_fold())
    return train_quality(
        docs, usable.where("quality = 1"), ids.join(labels, "doc_id", "left_anti"), 0.5 if prior is None else prior
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to keep."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = fitted_quality(docs, read_table(spark, source_dir, "labels"))
    scored = docs.select("doc_id", in_held_out_fold().alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document and whether it counts as toxic."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels")
    model = train_toxicity(docs, labels.where(~in_held_out_fold()))
    scored = docs.select("doc_id", in_held_out_fold().alias("held_out"), toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of near copies of every document, by its 4-word shingles."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents"), words=4, percent=80)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and how far they agree."""
    return benchmark_matches(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identifiers in every document.

    The counts and ``base_sha256`` cover identifiers written plainly; ``spans`` lists
    the disguised ones as well.
    """
    docs = read_table(spark, source_dir, "documents").select("doc_id", personal_spans().alias("found"))
    plain = F.filter("found", lambda s: ~s["disguised"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return docs.select("doc_id", *map(count, KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def token_id_files(spark: SparkSession, source_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write the corpus as token-id files and read back every document's place, length and checksum."""
    folder = fresh_folder(spark, "token-files")
    tokenizer = f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    write_token_files(read_table(spark, source_dir, "documents"), folder, tokenizer, end_id=2)
    return read_token_files(spark, folder)


def word_tokens(spark: SparkSession, source_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document with the word tokenizer, decode it again, and return digests of both."""
    tokenizer = f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    ids = docs.select("doc_id", encoded_text(tokenizer, save_lexicon(docs, tokenizer)).alias("ids"))
    # Stored first, so that workers that encode and workers that decode don't need memory at once.
    ids = stored(ids, "token-ids", compression="zstd")
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decoded_text(tokenizer), 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back, and list every record."""
    paths = write_archives(read_table(spark, source_dir, "pages"), fresh_folder(spark, "archives"))
    return read_archives(spark, paths).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def host_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality rules of every document, with verdicts on documents and their hosts."""
    return judge_by_host(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def licence_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence sentences and licences of every document."""
    return document_licences(read_table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, from its text alone."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    model = train_languages(docs.where(~in_held_out_fold()))
    found = docs.select("doc_id", in_held_out_fold().alias("held_out"), language(model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")
