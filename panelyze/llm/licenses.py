"""License notices in documents, found by ordered signature rules.

A rule is a pattern over a text's normalised words (digits, lower-case letters and
everything beyond ASCII), a keyword that the pattern cannot do without, a label and
a priority.  One pass over a text looks for all keywords at once; only rules whose
keyword occurs run their pattern.  Where detections overlap, one that lies within
another of the same or a higher priority is suppressed: "MIT License" says nothing
more within a full MIT permission notice, nor "GPL" within "GPL version 2 or later".

Most rules come from ``LICENSES``: each licence's name is looked for as a tag, in
a notice, and alone.  ``SIGNATURES`` are sentences by which a licence's own text is
known, and ``PHRASES`` are plain names that always count, suppressed or not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that count wherever their words stand one after the other, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label, words that every form of the name holds, and the name as a pattern over normalised words.
_V = "(?:version |v ?)?"
LICENSES = [
    ("0bsd", "0bsd", "0bsd(?: license)?"),
    ("0bsd", "zero clause", "(?:bsd )?zero clause(?: bsd)?(?: license)?"),
    ("afl-3.0", "academic free license", f"academic free license(?: {_V}3 0)?"),
    ("agpl-3.0", "affero", f"(?:gnu )?affero general public license(?: {_V}3(?: 0)?)?(?: only| or later)?"),
    ("agpl-3.0", "agpl", f"(?:gnu )?agpl(?: {_V}3(?: 0)?)?(?: only| or later)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    ("apache-1.1", "apache", f"apache (?:software )?(?:license )?{_V}1 1"),
    ("apache-2.0", "apache", f"apache (?:software )?(?:license )?{_V}2(?: 0)?"),
    ("apsl-2.0", "apple public source", f"apple public source license(?: {_V}2 0)?"),
    ("artistic-2.0", "artistic", f"(?:the )?artistic license(?: {_V}2 0)?"),
    ("blueoak-1.0.0", "blue oak", "blue oak(?: model license)? 1 0 0"),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd)(?: license)?"),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: license)?"),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)(?: license)?"),
    ("bsl-1.0", "boost", f"boost software license(?: {_V}1 0)?"),
    ("busl-1.1", "business source", f"business source license(?: {_V}1 1)?"),
    ("cc-by-1.0", "cc", "cc by 1 0"),
    ("cc-by-2.0", "cc", "cc by 2 0"),
    ("cc-by-2.5", "cc", "cc by 2 5"),
    ("cc-by-3.0", "cc", "cc by 3 0"),
    ("cc-by-4.0", "cc", "cc by 4 0"),
    ("cc-by-nc", "cc", "cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc", "cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc", "cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nd", "cc", "cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "cc", "cc by sa(?: [1-4] [05])?"),
    ("cc-by", "creative", f"creative commons attribution(?: [1-4] [05])?(?: international| unported)?(?: public)?(?: license)?(?: {_V}[1-4] [05])?"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial(?: [1-4] [05])?(?: international| unported)?(?: license)?"),
    ("cc-by-nc-nd", "creative", "creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [1-4] [05])?(?: international| unported)?(?: license)?"),
    ("cc-by-nc-sa", "creative", "creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?(?: international| unported)?(?: license)?"),
    ("cc-by-nd", "creative", "creative commons attribution no ?deriv(?:ative)?s(?: [1-4] [05])?(?: international| unported)?(?: license)?"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike(?: [1-4] [05])?(?: international| unported)?(?: license)?"),
    ("cc0-1.0", "cc0", "(?:creative commons )?cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
    ("cc0-1.0", "creative", "creative commons (?:zero|public domain dedication)"),
    ("cddl-1.0", "common development", "common development and distribution license(?: version)?(?: 1 0)?"),
    ("cecill-2.1", "cecill", f"cecill(?: free software license agreement)?(?: {_V}2 1)?"),
    ("cpl-1.0", "common public", f"common public license(?: {_V}1 0)?"),
    ("ecl-2.0", "educational community", f"educational community license(?: {_V}2 0)?"),
    ("epl-1.0", "eclipse", f"eclipse public license {_V}1 0"),
    ("epl-2.0", "eclipse", f"eclipse public license {_V}2 0"),
    ("epl", "eclipse", "eclipse public license"),
    ("eupl-1.2", "european union", f"european union public licen[cs]e(?: {_V}1 2)?"),
    ("fair", "fair license", "fair license"),
    ("gfdl-1.3", "free documentation", f"gnu free documentation license(?: {_V}1 [123])?(?: or later| or any later version)?"),
    ("gpl-1.0", "gnu general", f"gnu general public license(?: as published by the free software foundation(?: either)?)? {_V}1(?: 0)?"),
    ("gpl-2.0", "gnu general", f"gnu general public license(?: as published by the free software foundation(?: either)?)? {_V}2(?: 0)?(?: only)?"),
    ("gpl-2.0-or-later", "gnu general", f"gnu general public license(?: as published by the free software foundation(?: either)?)? {_V}2(?: 0)?(?: of the license)? or (?:at your option )?(?:any )?later(?: version)?"),
    ("gpl-3.0", "gnu general", f"gnu general public license(?: as published by the free software foundation(?: either)?)? {_V}3(?: 0)?(?: only)?"),
    ("gpl-3.0-or-later", "gnu general", f"gnu general public license(?: as published by the free software foundation(?: either)?)? {_V}3(?: 0)?(?: of the license)? or (?:at your option )?(?:any )?later(?: version)?"),
    ("gpl-2.0", "gpl", f"(?:gnu )?gpl {_V}2(?: 0)?(?: only)?"),
    ("gpl-2.0-or-later", "gpl", f"(?:gnu )?gpl {_V}2(?: 0)? or later"),
    ("gpl-3.0", "gpl", f"(?:gnu )?gpl {_V}3(?: 0)?(?: only)?"),
    ("gpl-2.0", "gplv2", "(?:gnu )?gplv2"),
    ("gpl-3.0", "gplv3", "(?:gnu )?gplv3"),
    ("gpl-3.0-or-later", "gpl", f"(?:gnu )?gpl {_V}3(?: 0)? or later"),
    ("hpnd", "historical permission", "historical permission notice and disclaimer"),
    ("ibm-pibs", "ibm", "ibm powerpc initialization and boot software"),
    ("ijg", "jpeg", "independent jpeg group(?: s)? (?:software|license)"),
    ("ipl-1.0", "ibm", f"ibm public license(?: {_V}1 0)?"),
    ("isc", "isc", "isc license"),
    ("lgpl-2.1", "lesser", f"gnu lesser general public license(?: as published by the free software foundation(?: either)?)? {_V}2 1(?: only| or later)?"),
    ("lgpl-3.0", "lesser", f"gnu lesser general public license(?: as published by the free software foundation(?: either)?)? {_V}3(?: 0)?(?: only| or later)?"),
    ("lgpl", "lesser", "gnu lesser general public license"),
    ("lgpl-2.0", "library general", f"gnu library general public license(?: {_V}2(?: 0)?)?"),
    ("lgpl-2.1", "lgpl", f"(?:gnu )?lgpl {_V}2 1(?: only| or later)?"),
    ("lgpl-3.0", "lgpl", f"(?:gnu )?lgpl {_V}3(?: 0)?(?: only| or later)?"),
    ("libpng", "libpng", "libpng license(?: version 2)?"),
    ("lppl-1.3c", "latex", f"latex project public license(?: {_V}1 3c?)?"),
    ("mit", "mit", "mit license"),
    ("mit", "expat", "expat license"),
    ("mit-0", "mit", "mit (?:0|no attribution)(?: license)?"),
    ("mpl-1.1", "mozilla", f"mozilla public license {_V}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public license {_V}2 0"),
    ("mpl", "mozilla", "mozilla public license"),
    ("ms-pl", "microsoft", "microsoft public license"),
    ("ms-rl", "microsoft", "microsoft reciprocal license"),
    ("mulanpsl-2.0", "mulan", f"mulan (?:permissive software license|psl)(?: {_V}2)?"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa open source license"),
    ("odbl-1.0", "database license", f"open (?:data commons open )?database license(?: {_V}1 0)?"),
    ("odc-by-1.0", "data commons", f"open data commons attribution license(?: {_V}1 0)?"),
    ("ofl-1.1", "open font", f"(?:sil )?open font license(?: {_V}1 1)?"),
    ("openssl", "openssl", "openssl license"),
    ("osl-3.0", "open software", f"open software license(?: {_V}3 0)?"),
    ("pddl-1.0", "domain dedication", "(?:open data commons )?public domain dedication and licen[cs]e"),
    ("php-3.01", "php", f"php license(?: {_V}3 01)?"),
    ("postgresql", "postgresql", "postgresql license"),
    ("psf-2.0", "python", f"python software foundation license(?: {_V}2)?"),
    ("qpl-1.0", "q public", f"q public license(?: {_V}1 0)?"),
    ("ruby", "ruby", "ruby license"),
    ("sspl-1.0", "server side", f"server side public license(?: {_V}1)?"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("upl-1.0", "universal permissive", f"universal permissive license(?: {_V}1 0)?"),
    ("vim", "vim", "vim license"),
    ("w3c", "w3c", "w3c software (?:notice and )?(?:and document )?license"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("x11", "x11", "x11 license"),
    ("zlib", "zlib", "zlib(?: libpng)? license"),
    ("zpl-2.1", "zope", f"zope public license(?: {_V}2 1)?"),
]

# Label, keyword and a sentence from the licence's own text or customary header.
SIGNATURES = [
    ("agpl-3.0", "affero", "gnu affero general public license is a free copyleft license"),
    ("apache-2.0", "compliance", "you may not use this file except in compliance with the license"),
    ("apache-2.0", "perpetual", "grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("artistic-2.0", "package", "this license establishes the terms under which a given free software package may be copied"),
    ("bsd", "redistributions", "redistributions of source code must retain the above copyright notice"),
    ("bsd-3-clause", "endorse", "nor the names of (?:its|their|any) contributors may be used to endorse or promote products"),
    ("bsd-4-clause", "acknowledgement", "must display the following acknowledgement"),
    ("bsl-1.0", "obtaining", "any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("cc0-1.0", "waives", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("gpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl", "merchantability", "without even the implied warranty of merchantability or fitness for a particular purpose"),
    ("isc", "permission", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl-2.0", "mozilla", "this source code form is subject to the terms of the mozilla public license"),
    ("ofl-1.1", "font", "this font software is licensed under the sil open font license"),
    ("proprietary", "reserved", "all rights reserved"),
    ("proprietary", "confidential", "proprietary and confidential"),
    ("public-domain", "domain", "(?:dedicated to|released into|placed in|is in) the public domain"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
]

_NOTICE = (r"(?:(?:is|are) )?(?:dual )?(?:licen[cs]ed|released|distributed|available|published|provided|covered|made available|used)"
           r"(?: to you)? (?:under|by)(?: the)?(?: terms| conditions)?(?: of)?(?: the| an?)? ")


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: re.Pattern[str]
    priority: int
    confidence: float
    base: bool


@lru_cache(maxsize=1)
def rules() -> list[Rule]:
    """All rules, the strongest first.  Patterns begin and end at word boundaries."""

    def rule(label: str, keyword: str, pattern: str, priority: int, confidence: float, base: bool = False) -> Rule:
        return Rule(label, keyword, re.compile(f"(?<= ){pattern}(?= )"), priority, confidence, base)

    return [
        *[rule(label, keyword, text, 3, 0.99) for label, keyword, text in SIGNATURES],
        *[rule(label, "spdx", f"spdx license identifier {name}", 3, 1.0) for label, _, name in LICENSES],
        *[rule(label, keyword, _NOTICE + name, 2, 0.95) for label, keyword, name in LICENSES],
        *[rule(label, keyword, name, 1, 0.7) for label, keyword, name in LICENSES],
        *[rule(label, phrase, phrase, 0, 0.6, True) for phrase, label in PHRASES.items()],
    ]


@lru_cache(maxsize=1)
def _keywords() -> ahocorasick.Automaton:
    """All keywords as whole words, each with the numbers of its rules."""
    by_keyword: dict[str, list[int]] = {}
    for i, rule in enumerate(rules()):
        by_keyword.setdefault(f" {rule.keyword} ", []).append(i)
    automaton = ahocorasick.Automaton()
    for keyword, numbers in by_keyword.items():
        automaton.add_word(keyword, numbers)
    automaton.make_automaton()
    return automaton


# ASCII letters lose their case; other ASCII characters but digits part words.
_WORD_BYTES = bytes(b if b > 0x7F or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 32
                    for b in range(256))


def scan(text: bytes) -> tuple[int, list[tuple[str, int, int, float, bool, bool]]]:
    """The number of words, and (label, first word, last word, confidence, base, kept) of every detection."""
    words = [w for w in text.translate(_WORD_BYTES).split(b" ") if w]
    line = f" {b' '.join(words).decode('latin-1')} "
    numbers = sorted({i for _, found in _keywords().iter(line) for i in found})
    found = [(*m.span(), i) for i in numbers for m in rules()[i].pattern.finditer(line)]
    found.sort(key=lambda f: (f[0], -f[1], f[2]))
    out, at, first = [], 0, -1
    reach = [0] * 4  # the furthest end so far, by priority
    for start, end, i in found:
        rule = rules()[i]
        kept = max(reach[rule.priority:]) < end
        reach[rule.priority] = max(reach[rule.priority], end)
        first, at = first + line.count(" ", at, start), start
        out.append((rule.label, first, first + line.count(" ", start, end), rule.confidence, rule.base, kept))
    return len(words), out


_DETECTIONS = ("array<struct<label: string, first_word: bigint, last_word: bigint, confidence: double, "
               "base: boolean, kept: boolean>>")


def find_licenses(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, detections) for every document.

    Detections are listed by their first word, suppressed ones with ``kept``
    false.  NULL and empty texts have no words; repeated rows are each scanned;
    other columns are not read.
    """
    fields = [pa.field("label", pa.string()), pa.field("first_word", pa.int64()), pa.field("last_word", pa.int64()),
              pa.field("confidence", pa.float64()), pa.field("base", pa.bool_()), pa.field("kept", pa.bool_())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scanned = [scan(text.as_py() or b"") for text in batch.column(1)]
            found = [[dict(zip((f.name for f in fields), d, strict=True)) for d in detections] for _, detections in scanned]
            yield pa.record_batch([batch.column(0), pa.array([n for n, _ in scanned], pa.int64()),
                                   pa.array(found, pa.list_(pa.struct(fields)))], names=["doc_id", "n_words", "detections"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id long, n_words long, detections {_DETECTIONS}")
