"""Licences of documents, recognised by their sentences.

Known licence sentences have identifiers. A text becomes the sequence of identifiers
of the sentences it holds, and rules say which sequences make up which licence. Rules
are tried in order, and each takes away the sentences that it has explained, so that
a longer licence isn't reported again as the shorter one it contains.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MIT_GRANT = (
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction"
)
_MIT_RIGHTS = (
    "including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies "
    "of the software and to permit persons to whom the software is furnished to do so subject to the following conditions"
)
_COPIES = "shall be included in all copies or substantial portions of the software"
_AS_IS = "the software is provided as is without warranty of any kind"
_WARRANTIES = (
    "express or implied including but not limited to the warranties of merchantability fitness for a particular purpose"
)
_ISC_GRANT = "distribute this software for any purpose with or without fee is hereby granted"
_ISC_NOTICE = "provided that the above copyright notice and this permission notice appear in all copies"
_BSD_LIST = "the above copyright notice this list of conditions and the following disclaimer"
_BSD_PROMOTE = "be used to endorse or promote products derived from this software without specific prior written permission"

#: Licence sentences, in lower case without punctuation, and their identifiers. A star stands for one to twelve words.
SENTENCES = {
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under the apache license version 2 0 the license": "apache-2",
    "released under the apache license version 2 0": "apache-2",
    "apache license version 2 0 january 2004": "apache-2",
    "you may not use this file except in compliance with the license": "apache-comply",
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "this project is licensed under the mit license": "mit",
    _MIT_GRANT: "mit-grant",
    f"{_MIT_GRANT} {_MIT_RIGHTS}": "mit-grant",
    f"the above copyright notice and this permission notice {_COPIES}": "mit-notice",
    f"the above copyright notice and this permission notice including the next paragraph {_COPIES}": "mit-notice",
    _AS_IS: "as-is",
    f"{_AS_IS} {_WARRANTIES} and noninfringement": "as-is",
    f"{_AS_IS} {_WARRANTIES} and non infringement": "as-is",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    f"redistributions of source code must retain {_BSD_LIST}": "bsd-source",
    f"redistributions in binary form must reproduce {_BSD_LIST} in the documentation and or other materials provided with the distribution": "bsd-binary",
    f"neither the name of * nor the names of * may {_BSD_PROMOTE}": "bsd-names",
    f"the name of the author may not {_BSD_PROMOTE}": "bsd-names",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "mozilla public license version 2 0": "mpl-2",
    "all rights reserved": "reserved",
}
for _verbs in ("use copy modify and or", "use copy modify and"):
    SENTENCES[f"permission to {_verbs} {_ISC_GRANT}"] = "0bsd"
    SENTENCES[f"permission to {_verbs} {_ISC_GRANT} {_ISC_NOTICE}"] = "isc"
#: GNU licences: identifier, name, and the dates of their versions.
_GNU = [
    ("gpl", "gnu general public license", {"2": "june 1991", "3": "29 june 2007"}),
    ("lgpl", "gnu lesser general public license", {"2.1": "february 1999", "3": "29 june 2007"}),
    ("agpl", "gnu affero general public license", {"3": "19 november 2007"}),
]
for _kind, _name, _dates in _GNU:
    for _number, _date in _dates.items():
        _version = f"version {_number.replace('.', ' ')}"
        _id = f"{_kind}-{_number}"
        for _start in ("this work is licensed", "this program is licensed", "licensed", "released"):
            SENTENCES[f"{_start} under the {_name} {_version}"] = _id
        SENTENCES[f"{_name} {_version} {_date}"] = _id
        _terms = "you can redistribute it and or modify it under the terms of the"
        _foundation = "as published by the free software foundation"
        for _end in (
            f"{_name} {_foundation} either {_version} of the license or at your option any later version",
            f"{_name} {_foundation} {_version} of the license",
            f"{_name} {_foundation} {_version}",
            f"{_name} {_version} {_foundation}",
            f"{_name} {_version}",
        ):
            SENTENCES[f"{_terms} {_end}"] = _id
for _kind in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"):
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        for _start in ("", "this work is "):
            _words = f"{_start}licensed under cc {_kind} {_version}"
            SENTENCES[re.sub("[-.]", " ", _words)] = f"cc-{_kind}-{_version}"

#: Licences and the sentences that make them up, in order; other known sentences may stand between.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("MIT", ["mit"]),
    ("ISC", ["isc"]),
    ("0BSD", ["0bsd"]),
    ("Apache-2.0", ["apache-2", "apache-comply"]),
    ("Apache-2.0", ["apache-2"]),
    ("GPL-2.0", ["gpl-2"]),
    ("GPL-3.0", ["gpl-3"]),
    ("LGPL-2.1", ["lgpl-2.1"]),
    ("LGPL-3.0", ["lgpl-3"]),
    ("AGPL-3.0", ["agpl-3"]),
    ("MPL-2.0", ["mpl-2"]),
    ("all rights reserved", ["reserved"]),
]
#: Every known sentence has one of these, so other texts are not looked at closely.
_HINT = "(?i)licen[sc]e|copyright|redistribution|permission|warranty|reserved"

#: A line break within a sentence: a long line before it, and a lower-case letter after it.
_WRAP = re.compile(r"(?<=[^\n]{40})\n(?=[^\w\n]*[a-z])(?![^\w\n]*[a-z]{1,3}\)\s)")
#: Other line breaks, with the mark of a list item such as "(a)", and punctuation before white space.
_END = re.compile(r"\n(?:[^\w\n]*\w{1,3}\)\s)?|[.;:!?][\"')\]]*(?=\s)")


def _patterns() -> dict[str, list[tuple[re.Pattern, str]]]:
    """Patterns of all known sentences by first word; sentence ends may stand between their words."""
    found: dict[str, list[tuple[re.Pattern, str]]] = {}
    for sentence, name in SENTENCES.items():
        words = [r"\w+(?:[ \n]+\w+){0,11}?" if w == "*" else w for w in sentence.split()]
        found.setdefault(words[0], []).append((re.compile(r"[ \n]+".join(words) + r"(?= *\n)"), name))
    return found


_PATTERNS = _patterns()
_FIRST_WORD = re.compile(rf"(?<=\n)({'|'.join(_PATTERNS)})\b")


def _known_sentences(text: str) -> list[str]:
    plain = _END.sub("\n", _WRAP.sub(" ", f"\n{text}\n")).lower().replace("licence", "license")
    plain = re.sub(r" *\n[ \n]*", "\n", re.sub(r"[^\w\n]+|_+", " ", plain))
    found, done = [], 0
    for start in _FIRST_WORD.finditer(plain):
        if start.start() >= done:
            matches = [(m.end(), name) for p, name in _PATTERNS[start[1]] if (m := p.match(plain, start.start()))]
            if matches:
                done, name = max(matches)
                found.append(name)
    return found


def _licences(sentences: list[str]) -> list[str]:
    """Distinct licences that the rules make of the sentences, sorted."""
    found = {"CC-" + name[3:].upper() for name in sentences if name.startswith("cc-")}
    left = list(sentences)
    for licence, names in RULES:
        first = 0
        while True:
            places = []
            for name in names:
                place = next((i for i in range(first, len(left)) if left[i] == name), None)
                if place is None:
                    break
                places.append(place)
                first = place + 1
            if len(places) < len(names):
                break
            found.add(licence)
            for place in reversed(places):
                del left[place]
            first -= len(places)
    return sorted(found)


def document_licences(docs: DataFrame) -> DataFrame:
    """doc_id, sentences (identifiers in order) and licences (distinct, sorted) of every row.

    A known sentence begins and ends where a sentence of the text does: at punctuation with
    white space after it, at a blank line or list item, or at a line break that doesn't just
    wrap a long line. Within it, lines may be wrapped anywhere and have comment marks.

    Null, empty and unlicensed texts have two empty arrays. Rows that share a doc_id
    are looked at each for itself.
    """

    @F.arrow_udf("struct<sentences:array<string>,licences:array<string>>")
    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.list_(pa.string())
        for batch in batches:
            sentences = [_known_sentences(t) if t else [] for t in batch.to_pylist()]
            licences = [_licences(s) for s in sentences]
            yield pa.StructArray.from_arrays([pa.array(sentences, names), pa.array(licences, names)], ["sentences", "licences"])

    text = F.col("text").cast("string")
    found = docs.select("doc_id", scanned(F.when(text.rlike(_HINT), text)).alias("found"))
    return found.select("doc_id", "found.sentences", "found.licences")
