"""Quality rules for texts, and verdicts on the hosts that the texts come from.

A host with few documents says little by its failure rate alone. Its rate is
therefore drawn towards that of all hosts, by a beta prior whose strength comes from
how much the hosts' rates differ. Everything is built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfolio.llm.storage import stored

WINDOW_WORDS = 5
#: A host is dropped if its adjusted rate of failing documents is higher.
HOST_FAILURE_RATE = 0.5
_WHITE = " \t\n\x0b\x0c\r"


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def rule_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words instead of its text.

    n_repeat_words counts the words that lie in windows of five words found more than
    once in the text. Windows are told apart by 64-bit hashes.
    """
    others = [c for c in docs.columns if c != "text"]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = docs.select(
        *others,
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"),
        _without(text, _WHITE).cast("long").alias("word_chars"),
        (F.length(text) - _without(text, "#*$%&|<>")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    size = F.size("words")
    starts = F.when(size >= WINDOW_WORDS, F.sequence(F.lit(0), size - WINDOW_WORDS)).otherwise(F.array().cast("array<int>"))
    windows = words.select(
        *others,
        size.cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform(starts, lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW_WORDS)])).alias("windows"),
    )
    # Only texts with a repeated window have theirs sorted, to find where the equal ones are.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.transform("windows", lambda hashed, i: F.struct(hashed.alias("hash"), i.alias("at")))
    ordered = windows.withColumn("windows", F.when(repeats, F.sort_array(placed)))

    def same(entry: Column, other: Column) -> Column:
        return F.coalesce(entry["hash"] == F.get("windows", other)["hash"], F.lit(False))

    # The array index -1 has no entry, as has the one after the last.
    again = F.filter("windows", lambda entry, i: same(entry, i - 1) | same(entry, i + 1))
    places = ordered.withColumn("windows", F.sort_array(F.transform(again, lambda entry: entry["at"])))
    width = F.lit(WINDOW_WORDS)
    new_words = F.transform("windows", lambda at, i: F.least(width, F.coalesce(F.get("windows", i + 1) - at, width)))
    covered = F.aggregate(new_words, F.lit(0), lambda total, count: total + count)
    return places.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("windows")


def host_rates(judged: DataFrame) -> DataFrame:
    """(host, documents, failure_rate) with rates drawn towards the common one.

    ``judged`` has host and failed. The prior's strength is the moment estimate of a
    beta-binomial model. With one host, or hosts that differ no more than by chance,
    every host gets the common rate.
    """
    hosts = judged.where("host is not null").groupBy("host").agg(
        F.count("*").alias("documents"), F.sum(F.col("failed").cast("long")).alias("failures")
    )
    n, f = F.col("documents").cast("double"), F.col("failures").cast("double")
    total = hosts.agg(
        F.count("*").alias("hosts"), F.sum(n).alias("n"), F.sum(f).alias("f"),
        F.sum(n * n).alias("squares"), F.sum(f * f / n).alias("spread"),
    ).first()
    rate = total["f"] / total["n"] if total["n"] else 0.0
    chance = rate * (1 - rate)
    between = (total["spread"] or 0.0) - (total["n"] or 0.0) * rate**2 - chance * (total["hosts"] - 1)
    room = chance * (total["n"] - total["squares"] / total["n"] - (total["hosts"] - 1)) if total["n"] else 0.0
    alike = min(max(between / room, 1e-9), 1 - 1e-9) if room > 0 else 1e-9
    strength = 1 / alike - 1
    return hosts.select("host", "documents", ((f + rate * strength) / (n + strength)).alias("failure_rate"))


def judge_by_host(docs: DataFrame, host: str = "source") -> DataFrame:
    """Rule counts of every document, whether it failed by itself, and whether it is kept.

    A document fails with fewer than 10 words, or if more than a fifth of its words
    repeat. One that doesn't fail is kept unless its host's rate of failures is above
    ``HOST_FAILURE_RATE``. A null text has no words. Documents without a host are
    judged by themselves. Rows with the same doc_id are judged each for itself.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counts = rule_counts(docs.select("doc_id", F.col(host).alias("host"), "text")).withColumn("base_failed", failed)
    counts = stored(counts, "rule-counts")
    rates = host_rates(counts.select("host", F.col("base_failed").alias("failed"))).drop("documents")
    judged = counts.join(rates, "host", "left")
    bad_host = F.coalesce(F.col("failure_rate") > HOST_FAILURE_RATE, F.lit(False))
    return judged.withColumn("kept", ~F.col("base_failed") & ~bad_host)
