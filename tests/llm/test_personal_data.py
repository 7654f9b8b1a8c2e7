"""All addresses and numbers below are made up for the tests."""

import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from sparkfolio.llm.personal_data import _emails, disguised_identifiers, personal_spans, plain_identifiers, redacted
from sparkfolio.llm.queries import personal_data
from tests.llm.frames import documents

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")


@settings(max_examples=2000, deadline=None)
@given(st.text(alphabet="a.@-b_ 1é", max_size=25))
def test_email_search_equals_the_plain_pattern(text):
    assert list(_emails(text)) == [m.span() for m in EMAIL.finditer(text)]


def _by_patterns(text):
    """What the four whole patterns find, checked without any short cut."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    luhn = lambda n: sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(n))) % 10 == 0
    checks = [
        (EMAIL, lambda m: True),
        (re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), lambda m: all(int(part) <= 255 for part in m[0].split("."))),
        (re.compile(r"[0-9]([\x20-]?[0-9])+"), lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(kind, *m.span()) for kind, (pattern, fits) in enumerate(checks) for m in pattern.finditer(text) if fits(m)]


@settings(max_examples=3000, deadline=None)
@given(st.text(alphabet="0123..- +()@a", max_size=40))
def test_plain_identifiers_equal_the_patterns(text):
    assert plain_identifiers(text) == _by_patterns(text)


def test_every_text_of_the_tables_equals_the_patterns(spark, odd):
    for row in spark.read.parquet(f"{odd}/documents.parquet").select("text").collect():
        assert plain_identifiers(row["text"] or "") == _by_patterns(row["text"] or "")


def test_long_runs_take_time_in_proportion():
    start = time.monotonic()
    for text in ("7" * 1_000_000, "1." * 500_000, "one " * 250_000, "+1 (" * 250_000, "a@" * 500_000, "٣" * 300_000):
        disguised_identifiers(text, plain_identifiers(text))
    assert time.monotonic() - start < 60


def test_plain_identifiers_are_checked():
    text = "ip 10.0.0.255 not 10.0.0.256, card 4111 1111-1111 1111 not 4111111111111112, call +1 (555) 010-9999 or +12"
    assert [text[a:b] for _, a, b in plain_identifiers(text)] == [
        "10.0.0.255", "4111 1111-1111 1111", "+1 (555) 010-9999",
    ]


def test_disguises_map_back_to_the_source():
    cases = {
        "é write to jo.doe [at] site [dot] org!": ["jo.doe [at] site [dot] org"],
        "jo at site dot co dot uk": ["jo at site dot co dot uk"],
        "jо@sіte.org": ["jо@sіte.org"],
        "+１ (555) 010-9999": ["+１ (555) 010-9999"],
        "four one one one one one one one one one one one one one one one.": [
            "four one one one one one one one one one one one one one one one"
        ],
        "10[.]0[.]0[.]1": ["10[.]0[.]0[.]1"],
        "john［at］example.com": ["john［at］example.com"],
        "jo аt site dоt org": ["jo аt site dоt org"],  # Cyrillic а and о
        "call +1 five five five 867 5309 now": ["+1 five five five 867 5309"],
        "+1 555 867 530 nine": ["+1 555 867 530 nine"],
        "one nine two dot one six eight dot zero dot one": ["one nine two dot one six eight dot zero dot one"],
        "at 10.0.0.one": ["10.0.0.one"],
        "Ѕam@exаmple.org": ["Ѕam@exаmple.org"],
        "joԁi@ɡit.org": ["joԁi@ɡit.org"],
        "+٤٤ ٢٠ ٧٩٤٦ ٠٩٥٨": ["+٤٤ ٢٠ ٧٩٤٦ ٠٩٥٨"],
        "+44\u00a020\u00a07946\u00a00958 or +44–20–7946–0959": ["+44\u00a020\u00a07946\u00a00958", "+44–20–7946–0959"],
        "+44 two oh double seven 946 0958": ["+44 two oh double seven 946 0958"],
        "jo  [ at ]  site  [dot]  org": ["jo  [ at ]  site  [dot]  org"],
        "pages 10–12, d'été\u00a0; oh one double bed": [],
        "ask a@b.one two or three times, or one two@b.org": [],
        "meet at noon. The dot is at the end of one two three": [],
    }
    for text, expected in cases.items():
        assert [text[a:b] for _, a, b in disguised_identifiers(text, plain_identifiers(text))] == expected


def test_spans_and_redaction_on_odd_rows(spark):
    rows = [(1, "a@b.org +1 555 010 99 99"), (2, None), (3, ""), (None, "x" * 300_000 + " a@b.org"), (1, "a@b.org")]
    docs = documents(spark, rows)
    found = [[tuple(s) for s in r[0]] for r in docs.select(personal_spans()).collect()]
    assert found[0] == [("email", 0, 7, False), ("phone", 8, 24, False)]
    assert found[1:] == [[], [], [("email", 300_001, 300_008, False)], [("email", 0, 7, False)]]
    clean = redacted(docs)
    assert clean.columns == docs.columns
    texts = [r["text"] for r in clean.collect()]
    assert texts == ["<email> <phone>", None, "", "x" * 300_000 + " <email>", "<email>"]
    assert redacted(documents(spark, [])).count() == 0


def test_every_kind_is_counted(spark, sf):
    for row in personal_data(spark, sf).collect():
        listed = [span.split(":")[0] for span in row["spans"].split(",")]
        assert all(row[f"n_{kind}"] <= listed.count(kind) for kind in ("email", "ip", "card", "phone"))
    assert personal_data(spark, sf).where("n_email > 0").count() > 0
