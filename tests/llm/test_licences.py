from sparkfolio.llm.licences import document_licences
from tests.llm.frames import documents

MIT = """MIT License

Copyright (c) 2020 Some Name

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY.
"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

(a) Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer.
(b) Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution.
(c) Neither the name of Some Firm Inc. nor the names of its contributors may be
    used to endorse or promote products derived from this software without
    specific prior written permission.
"""
GNU = """/*
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {}General Public License as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version.
 */
"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""
MPL = """# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this
# file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""


def test_wrapped_standard_texts(spark):
    cases = {
        MIT: ["MIT"],
        MIT.replace("\n", "\r\n"): ["MIT"],
        BSD: ["BSD-3-Clause"],
        GNU.format("", "3"): ["GPL-3.0"],
        GNU.format("", "2"): ["GPL-2.0"],
        GNU.format("Lesser ", "2.1"): ["LGPL-2.1"],
        GNU.format("Affero ", "3"): ["AGPL-3.0"],
        ISC: ["ISC"],
        MPL: ["MPL-2.0"],
        "Copyright 2020 Some Name\nAll rights reserved\nlast line": ["all rights reserved"],
        "They said that this part of the program was never\nreleased under the MIT License.": [],
    }
    found = document_licences(documents(spark, [*enumerate(cases)])).collect()
    assert [r["licences"] for r in found] == [*cases.values()]


def test_sentences_and_rules(spark):
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:\n * Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer.\n * Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
        "provided with the distribution.\n"
    )
    names = (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."
    )
    cases = {
        "A text. Released under the MIT License.": ["MIT"],
        "Licensed under the Apache License, Version 2.0.\nMore": ["Apache-2.0"],
        "This work is licensed under the GNU General Public License, version 3. Licensed under CC BY-NC 4.0.": [
            "CC-BY-NC-4.0", "GPL-3.0",
        ],
        bsd: ["BSD-2-Clause"],
        bsd + names: ["BSD-3-Clause"],
        bsd + "Released under the MIT licence. " + names: ["BSD-3-Clause", "MIT"],
        names + " " + bsd: ["BSD-2-Clause"],
        "They talked about the MIT License and copyright.": [],
        "": [],
        "word. " * 100_000 + "All rights reserved": ["all rights reserved"],
    }
    rows = [*enumerate(cases), (90, None), (None, "Released under the MIT License"), (0, "again")]
    found = document_licences(documents(spark, rows)).collect()
    assert [r["licences"] for r in found] == [*cases.values(), [], ["MIT"], []]
    assert document_licences(documents(spark, [])).count() == 0


def test_every_licence_line_of_the_corpus(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    found = document_licences(docs).where("size(licences) > 0").select("doc_id")
    lines = docs.where("text rlike '(?m)^(This work is l|L)icensed under |^Released under the MIT License'").select("doc_id")
    assert lines.count() > 0 and lines.exceptAll(found).count() == 0
