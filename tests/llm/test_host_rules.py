import random
import re

from sparkfolio.llm.host_rules import judge_by_host, rule_counts
from tests.llm.frames import documents


def counts(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words by plain loops."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_loops(spark, sf):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "a b c d", "a b c d e", "a b c d e a b c d e", "x " * 100_000, "é#\x0b\x85 <b>\n\n<b>\n<b> "]
    texts += ["".join(rng.choices("ab c\n  d\r", k=rng.randint(1, 60))) for _ in range(300)]
    texts += [r["text"] for r in spark.read.parquet(f"{sf}/documents.parquet").select("text").collect()]
    found = rule_counts(documents(spark, list(enumerate(texts))).select("doc_id", "text")).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert len(found) == len(texts)
    for row in found:
        assert tuple(row[n] for n in names) == counts(texts[row["doc_id"]]), row


def test_hosts_with_many_failures_lose_their_good_documents(spark):
    good, bad = " ".join(f"w{i}" for i in range(30)), "too short"
    hosts = {"fine": (190, 10), "awful": (5, 95), "tiny": (0, 1), None: (1, 3), "small": (1, 1)}
    rows = [(h, t) for h, (a, b) in hosts.items() for t in [good] * a + [bad] * b]
    docs = spark.createDataFrame([(i, h, t) for i, (h, t) in enumerate(rows)], "doc_id long, source string, text string")
    found = judge_by_host(docs.selectExpr("*", "1 as host", "2 as failure_rate", "3 as words")).collect()
    kept = {}
    for row in found:
        assert not (row["kept"] and row["base_failed"])
        kept[row["host"]] = kept.get(row["host"], 0) + row["kept"]
    assert kept == {"fine": 190, "awful": 0, "tiny": 0, None: 1, "small": 1} and len(found) == len(rows)
    assert judge_by_host(docs.limit(0)).count() == 0
