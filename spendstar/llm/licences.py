"""Licence texts and notices in documents, by sentence and rule.

Texts are compared word by word in lower case with punctuation taken as space, so line breaks
and quoting don't matter. Each known licence sentence has a number; a document becomes the
sequence of the known sentences in it, and a licence is found where that sequence runs through
one of its rules in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spendstar.llm.words import combine, hash_words

# Sentences of common licence texts and notices.
SENTENCES = {
    "mit-grant": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions""",
    "mit-notice": """The above copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software""",
    "mit-warranty": """The Software is provided "as is", without warranty of any kind, express or implied, including but not
        limited to the warranties of merchantability, fitness for a particular purpose and noninfringement""",
    "mit-name": "Released under the MIT License",
    "mit-name-2": "Licensed under the MIT License",
    "bsd-grant": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met""",
    "bsd-source": """Redistributions of source code must retain the above copyright notice, this list of conditions and the
        following disclaimer""",
    "bsd-binary": """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
        following disclaimer in the documentation and/or other materials provided with the distribution""",
    "bsd-endorse": """may be used to endorse or promote products derived from this software without specific prior written
        permission""",
    "isc-grant": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies""",
    "apache-name": "Licensed under the Apache License, Version 2.0",
    "apache-comply": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at",
    "gpl3-name": "This work is licensed under the GNU General Public License, version 3",
    "gpl-free": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version""",
    "gpl-hope": """This program is distributed in the hope that it will be useful, but without any warranty; without even the
        implied warranty of merchantability or fitness for a particular purpose""",
    "cc-by-name": "Licensed under CC BY 4.0",
    "cc-by-sa-name": "Licensed under CC BY-SA 4.0",
    "cc-by-nc-name": "Licensed under CC BY-NC 4.0",
    "reserved": "All rights reserved",
    "mit-0-grant": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so. The Software is provided as is""",
    "isc-grant-2": """Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies""",
    "0bsd-grant": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted. The software is provided as is""",
    "hope": """is distributed in the hope that it will be useful, but without any warranty; without even the implied warranty of
        merchantability or fitness for a particular purpose""",
    "apache-text": "Apache License Version 2.0, January 2004",
    "mpl-text": "Mozilla Public License Version 2.0 1. Definitions",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "epl-1-text": "Eclipse Public License - v 1.0 The accompanying program is provided under the terms of this Eclipse Public License",
    "epl-2-text": "Eclipse Public License - v 2.0 The accompanying program is provided under the terms of this Eclipse Public License",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "cc0-text": "CC0 1.0 Universal Creative Commons Corporation is not a law firm",
    "cc0-text-2": "CC0 1.0 Universal Statement of Purpose",
    "cc0-waiver": "has waived all copyright and related or neighboring rights to",
    "bsl-text": "Boost Software License - Version 1.0 - August 17th, 2003",
    "bsl-grant": """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software
        and accompanying documentation covered by this license""",
    "zlib-warranty": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
        held liable for any damages arising from the use of this software""",
    "zlib-grant": """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
        alter it and redistribute it freely""",
    "ofl-text": "SIL Open Font License Version 1.1 - 26 February 2007",
    "wtfpl-text": "Do what the fuck you want to public license Version 2, December 2004",
    "gpl-2-text": "GNU General Public License Version 2, June 1991",
    "gpl-3-text": "GNU General Public License Version 3, 29 June 2007",
    "lgpl-2-text": "GNU Library General Public License Version 2, June 1991",
    "lgpl-2.1-text": "GNU Lesser General Public License Version 2.1, February 1999",
    "lgpl-3-text": "GNU Lesser General Public License Version 3, 29 June 2007",
    "agpl-3-text": "GNU Affero General Public License Version 3, 19 November 2007",
}

# Sentences that make up each licence or notice, in order.
RULES = [
    ("MIT", ("mit-grant", "mit-notice", "mit-warranty")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-name",)),
    ("MIT", ("mit-name-2",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("apache-name", "apache-comply", "apache-copy")),
    ("Apache-2.0", ("apache-name",)),
    ("GPL-3.0-only", ("gpl3-name",)),
    ("GPL-3.0-or-later", ("gpl-free", "gpl-hope")),
    ("GPL-3.0-or-later", ("gpl-free",)),
    ("CC-BY-4.0", ("cc-by-name",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-name",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-name",)),
    ("All-rights-reserved", ("reserved",)),
    ("MIT-0", ("mit-0-grant",)),
    ("ISC", ("isc-grant-2",)),
    ("0BSD", ("0bsd-grant",)),
    ("Apache-2.0", ("apache-text", "apache-name", "apache-comply", "apache-copy")),
    ("Apache-2.0", ("apache-text",)),
    ("MPL-2.0", ("mpl-text", "mpl-notice")),
    ("MPL-2.0", ("mpl-text",)),
    ("MPL-2.0", ("mpl-notice",)),
    ("EPL-1.0", ("epl-1-text",)),
    ("EPL-2.0", ("epl-2-text",)),
    ("Unlicense", ("unlicense",)),
    ("CC0-1.0", ("cc0-text", "cc0-text-2")),
    ("CC0-1.0", ("cc0-text", "available-under-cc0")),
    ("CC0-1.0", ("cc0-text",)),
    ("CC0-1.0", ("cc0-text-2",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("BSL-1.0", ("bsl-text", "bsl-grant")),
    ("BSL-1.0", ("bsl-text",)),
    ("BSL-1.0", ("bsl-grant",)),
    ("Zlib", ("zlib-warranty", "zlib-grant")),
    ("Zlib", ("zlib-grant",)),
    ("OFL-1.1", ("ofl-text",)),
    ("WTFPL", ("wtfpl-text",)),
    ("GPL-2.0-only", ("gpl-2-text",)),
    ("GPL-3.0-only", ("gpl-3-text", "gpl-free", "gpl-hope")),
    ("GPL-3.0-only", ("gpl-3-text",)),
    ("LGPL-2.0-only", ("lgpl-2-text",)),
    ("LGPL-2.1-only", ("lgpl-2.1-text",)),
    ("LGPL-3.0-only", ("lgpl-3-text",)),
    ("AGPL-3.0-only", ("agpl-3-text",)),
]

# What licences are called in notices such as "Licensed under the ...".
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache Software License, Version 2.0"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License v2.0", "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License v. 1.0", "Eclipse Public License, Version 1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License v. 2.0", "Eclipse Public License, Version 2.0", "EPL 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Zlib": ["zlib License", "zlib/libpng License"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "CC0"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1", "SIL Open Font License 1.1"],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic License, Version 2.0"],
    "CDDL-1.0": ["Common Development and Distribution License, Version 1.0", "Common Development and Distribution License 1.0"],
    "WTFPL": ["WTFPL"],
}
_LEADS = [f"{verb}{article}" for verb in ("Licensed under", "Released under", "Distributed under", "Available under", "Under the terms of") for article in ("", " the", " a")]
# Name, short name and version of the GNU licences.
_GNU = [
    ("GNU General Public License", "GPL", "2"), ("GNU General Public License", "GPL", "3"), ("GNU Library General Public License", "LGPL", "2"),
    ("GNU Lesser General Public License", "LGPL", "2.1"), ("GNU Lesser General Public License", "LGPL", "3"), ("GNU Affero General Public License", "AGPL", "3"),
]
_LATER = ("+", " or later", " or newer", " or any later version", " or (at your option) any later version")
_CC_TERMS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}


def _add_notices() -> None:
    """Add the notices that follow from licence names, and SPDX lines, to the sentences and rules."""
    known = {tuple(plain(text.encode()).lower().split()) for text in SENTENCES.values()}

    def add(licence: str, text: str) -> str:
        words = tuple(plain(text.encode()).lower().split())
        name = b"-".join(words).decode()
        if words not in known:
            known.add(words)
            SENTENCES[name] = text
            RULES.append((licence, (name,)))
        return name

    names = {licence: list(wordings) for licence, wordings in NAMES.items()}
    for name, short, version in _GNU:
        full = version if "." in version else f"{version}.0"
        only, later = f"{short}-{full}-only", f"{short}-{full}-or-later"
        wordings = [f"{name}{sign}{v}" for sign in (", version ", " v", " v. ", " ") for v in dict.fromkeys((version, full))]
        wordings += [f"{short}{sign}{v}" for sign in (" version ", " v", "v", " ") for v in dict.fromkeys((version, full))]
        names.setdefault(only, []).extend(wordings)
        names.setdefault(later, []).extend(w + end for w in wordings for end in _LATER)
        start = f"redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation"
        any_later = "or (at your option) any later version"
        own_text = f"{short.lower()}-{version}-text"
        for licence, end in (
            (later, f"either version {version} of the License, {any_later}"), (later, f"either version {version}, {any_later}"),
            (later, f"version {version} of the License, {any_later}"), (only, f"version {version} of the License"), (only, f"version {version}"),
        ):
            notice = add(licence, f"{start}, {end}")
            for hope in ("gpl-hope", "hope"):
                RULES.append((licence, (notice, hope)))
                RULES.append((only, (own_text, notice, hope)))
    for terms, title in _CC_TERMS.items():
        for version, region in _CC_VERSIONS.items():
            licence = f"CC-{terms}-{version}"
            names[licence] = [f"CC {terms} {version}"]
            for wording in (f"Creative Commons {title} {version}", f"Creative Commons {title} {version} {region}"):
                add(licence, wording)
            text = add(licence, f"Creative Commons {title} {version} {region} Public License")
            RULES.append((licence, (text, text)))
    for licence, wordings in names.items():
        for wording in wordings:
            for lead in _LEADS:
                if len(plain(f"{lead} {wording}".encode()).split()) >= _PREFIX:
                    add(licence, f"{lead} {wording}")

    for licence in names:
        add(licence, f"SPDX-License-Identifier: {licence}")
        if licence.endswith("-only"):
            add(licence, f"SPDX-License-Identifier: {licence.removesuffix('-only')}")
            add(licence.replace("-only", "-or-later"), f"SPDX-License-Identifier: {licence.removesuffix('-only')}+")
    for licence in ("0BSD", "MIT-0"):
        add(licence, f"SPDX-License-Identifier: {licence}")
    often_joined = {x: x for x in ("MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later")}
    often_joined |= {"GPL-2.0": "GPL-2.0-only", "GPL-2.0+": "GPL-2.0-or-later"}
    for (x, first), (y, second), sign in product(often_joined.items(), often_joined.items(), ("OR", "AND")):
        if first != second:
            add(f"{first} {sign} {second}", f"SPDX-License-Identifier: {x} {sign} {y}")


_PLAIN = bytes(32 if chr(b) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else b for b in range(256))
_PREFIX = 3


def plain(text: bytes) -> bytes:
    """``text`` with punctuation as space, but for a plus after a digit, which means "or later"."""
    return (re.sub(rb"(?<=[0-9])\+", b"plus ", text) if b"+" in text else text).translate(_PLAIN)


_add_notices()


class SentenceIndex:
    """Known sentences by the hash of their first words."""

    def __init__(self, sentences: dict[str, str]):
        words, _, borders = hash_words([plain(text.encode()) for text in sentences.values()])
        short = [name for name, n in zip(sentences, np.diff(borders).tolist(), strict=True) if n < _PREFIX]
        if short:
            raise ValueError(f"a licence sentence needs {_PREFIX} words or more: {short}")
        prefixes = combine(words, _PREFIX)[borders[:-1]].tolist()
        by_prefix: dict[int, dict[int, dict[bytes, str]]] = {}
        for name, prefix, start, end in zip(sentences, prefixes, borders[:-1].tolist(), borders[1:].tolist(), strict=True):
            by_prefix.setdefault(prefix, {}).setdefault(end - start, {})[words[start:end].tobytes()] = name
        self.by_prefix = {prefix: sorted(by_length.items(), reverse=True) for prefix, by_length in by_prefix.items()}
        self.prefixes = np.array(sorted(self.by_prefix), np.uint64)

    def find(self, words: np.ndarray) -> list[tuple[int, int, str]]:
        """First word, end and name of each known sentence in ``words``, the longest at each place."""
        found = []
        runs = combine(words, _PREFIX)
        nearest = np.minimum(np.searchsorted(self.prefixes, runs), len(self.prefixes) - 1)
        for at in np.flatnonzero(self.prefixes[nearest] == runs).tolist():
            for length, names in self.by_prefix[int(runs[at])]:
                name = names.get(words[at : at + length].tobytes())
                if name is not None:
                    found.append((at, at + length, name))
                    break
        return found


def match_rules(found: list[tuple[int, int, str]], rules: dict[tuple[str, ...], str], longest: int) -> list[tuple[str, int, int, list[str]]]:
    """Licences in a sequence of known sentences, each by its longest rule (of up to ``longest`` sentences), left to right."""
    names, at, out = [f[2] for f in found], 0, []
    while at < len(found):
        for length in range(min(longest, len(found) - at), 0, -1):
            licence = rules.get(tuple(names[at : at + length]))
            if licence is not None:
                out.append((licence, found[at][0], found[at + length - 1][1], names[at : at + length]))
                at += length
                break
        else:
            at += 1
    return out


def find_licences(docs: DataFrame, sentences: dict[str, str] | None = None, rules: list | None = None) -> DataFrame:
    """One row for each licence found in ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``licence`` (an SPDX id or expression, or ``All-rights-reserved``), ``first_word`` and
    ``end_word`` (its place in the text's words) and ``sentences``. Null and empty texts have none.
    """
    known, licences = sentences or SENTENCES, {tuple(rule): licence for licence, rule in rules or RULES}
    longest = max(map(len, licences))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = SentenceIndex(known)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                words, _, borders = hash_words([plain(t or b"") for t in part.column("text").to_pylist()])
                by_row: dict[int, list] = {}
                for first, end, name in index.find(words):
                    row = int(np.searchsorted(borders, first, side="right")) - 1
                    sentences = by_row.setdefault(row, [])
                    # A notice within a longer sentence is part of that.
                    if end <= borders[row + 1] and (not sentences or end - int(borders[row]) > sentences[-1][1]):
                        sentences.append((first - int(borders[row]), end - int(borders[row]), name))
                found = [(row, *licence) for row, sentences in by_row.items() for licence in match_rules(sentences, licences, longest)]
                if found:
                    source, *columns = (list(c) for c in zip(*found, strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(source)), *map(pa.array, columns)], ["doc_id", "licence", "first_word", "end_word", "sentences"]
                    )

    source = docs.select("doc_id", docs["text"].cast("binary").alias("text"))
    return source.mapInArrow(scan, f"doc_id {id_type}, licence string, first_word long, end_word long, sentences array<string>")


def licence_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every licence text or notice in the documents, with its place."""
    return find_licences(spark.read.parquet(f"{source_dir}/documents.parquet"))
