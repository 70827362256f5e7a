"""Licence notices in documents: which licences, where, and how much they ask of whoever uses the text.

An Aho-Corasick automaton finds notice phrases and identifier tags among the words of a text. After a tag comes a
licence expression, such as ``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND BSD-3-Clause``. A shunting-yard
parser reads it: of licences joined by OR the mildest counts, of those joined by AND the strictest, and an exception
makes a copyleft licence milder.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How much a licence asks, from 0 (nothing) to 1 (no use without permission).
FREE, CREDIT, SHARE_FILES, LIMITED_USE, SHARE_ALL, RESERVED = 0.0, 0.2, 0.5, 0.7, 0.8, 1.0

#: Words of a notice, its label, and what it asks.
NOTICES = [
    ("all rights reserved", "reserved", RESERVED),
    ("cc by", "cc-by", CREDIT),
    ("creative commons attribution", "cc-by", CREDIT),
    ("cc by sa", "cc-by-sa", SHARE_ALL),
    ("cc by nc", "cc-by-nc", LIMITED_USE),
    ("cc by nd", "cc-by-nd", LIMITED_USE),
    ("cc0", "cc0", FREE),
    ("dedicated to the public domain", "public-domain", FREE),
    ("general public license", "gpl", SHARE_ALL),
    ("affero general public license", "agpl", SHARE_ALL),
    ("lesser general public license", "lgpl", SHARE_FILES),
    ("mozilla public license", "mpl", SHARE_FILES),
    ("eclipse public license", "epl", SHARE_FILES),
    ("mit license", "mit", CREDIT),
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit", CREDIT),
    ("apache license", "apache", CREDIT),
    ("redistribution and use in source and binary forms", "bsd", CREDIT),
    ("bsd license", "bsd", CREDIT),
    ("isc license", "isc", CREDIT),
    ("free and unencumbered software released into the public domain", "unlicense", FREE),
]
#: Notices whose places are counted.
COUNTED = {"cc by", "general public license", "all rights reserved"}
TAG = "spdx license identifier"

#: What a licence identifier begins with, its label, and what it asks; the first that fits counts.
IDENTIFIERS = [
    ("cc-by-sa", "cc-by-sa", SHARE_ALL), ("cc-by-nc", "cc-by-nc", LIMITED_USE), ("cc-by-nd", "cc-by-nd", LIMITED_USE),
    ("cc-by", "cc-by", CREDIT), ("cc0", "cc0", FREE), ("unlicense", "unlicense", FREE), ("0bsd", "bsd", FREE),
    ("agpl", "agpl", SHARE_ALL), ("lgpl", "lgpl", SHARE_FILES), ("gpl", "gpl", SHARE_ALL), ("mpl", "mpl", SHARE_FILES),
    ("epl", "epl", SHARE_FILES), ("apache", "apache", CREDIT), ("bsd", "bsd", CREDIT), ("bsl", "bsl", CREDIT), ("mit", "mit", CREDIT),
    ("isc", "isc", CREDIT), ("ofl", "ofl", SHARE_FILES), ("wtfpl", "wtfpl", FREE), ("zlib", "zlib", CREDIT), ("licenseref-", "other", RESERVED),
]

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD = re.compile(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
#: An expression goes on over brackets, and over names that an operator joins.
SYMBOL = re.compile(r"[ \t]*([()]|[a-z0-9][a-z0-9.+:-]*)")
STRENGTH = {"or": 1, "and": 2, "with": 3}


def license_named(name: str) -> tuple[list[str], float] | None:
    return next((([label], asks) for start, label, asks in IDENTIFIERS if name.startswith(start)), None)


def expression(text: str) -> tuple[list[str], float] | None:
    """Labels of the licence expression that a lower-cased text begins with, and what it asks; None if there is none."""
    values: list[tuple[list[str], float]] = []
    waiting: list[str] = []  # operators and open brackets

    def apply() -> None:
        operator, (right, b), (left, a) = waiting.pop(), values.pop(), values.pop()
        if operator == "with":  # what stands right is an exception, not a licence
            values.append((left, min(a, SHARE_FILES)))
        else:
            values.append((left + right, max(a, b) if operator == "and" else min(a, b)))

    at, name_next = 0, True
    while found := SYMBOL.match(text, at):
        symbol = found[1]
        if name_next and symbol == "(":
            waiting.append(symbol)
        elif name_next and (known := waiting[-1:] == ["with"] and ([], 0.0) or license_named(symbol)):
            values.append(known)
            name_next = False
        elif not name_next and symbol in STRENGTH:
            while waiting and STRENGTH.get(waiting[-1], 0) >= STRENGTH[symbol]:
                apply()
            waiting.append(symbol)
            name_next = True
        elif not name_next and symbol == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
        at = found.end()
    while waiting:  # an expression that breaks off counts as far as it is whole
        if waiting[-1] == "(":
            waiting.pop()
        elif name_next:
            waiting.pop()
            name_next = False
        else:
            apply()
    return values[0] if values else None


class LicenseScanner:
    def __init__(self) -> None:
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for phrase, label, asks in [*NOTICES, (TAG, "", 0.0)]:
            self.automaton.add_word(f" {phrase} ", (phrase, label, asks))
        self.automaton.make_automaton()

    def scan(self, text: str) -> dict:
        text = text.translate(LOWER)
        words = WORD.findall(text)
        joined = f" {' '.join(words)} "
        counted, base, labels, asked = [], set(), set(), 0.0
        for end, (phrase, label, asks) in self.automaton.iter(joined):
            if phrase == TAG:
                after = joined.count(" ", 0, end)  # words up to the end of the tag
                *_, last = (m for _, m in zip(range(after), WORD.finditer(text)))
                if found := expression(text[last.end():].lstrip(": \t")):
                    labels.update(found[0])
                    asked = max(asked, found[1])
                continue
            if phrase in COUNTED:
                counted.append(joined.count(" ", 0, end - len(phrase)) - 1)
                base.add(label)
            labels.add(label)
            asked = max(asked, asks)
        return {"n_words": len(words), "places": counted, "counted_labels": sorted(base), "labels": sorted(labels), "score": asked}


RESULT = pa.struct([("n_words", pa.int64()), ("places", pa.list_(pa.int64())), ("counted_labels", pa.list_(pa.string())),
                    ("labels", pa.list_(pa.string())), ("score", pa.float64())])


def licenses_in(text: Column | str) -> Column:
    """Struct column of the licences in each text; a null text counts as empty.

    ``n_words``; ``places``, the first word (from 0) of each of the commonest notices, with their ``counted_labels``;
    ``labels`` of all notices and tags; and ``score``, what the strictest of them asks, 0 if there is none.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner()
        for texts in batches:
            yield pa.array([scanner.scan(x or "") for x in texts.to_pylist()], RESULT)

    return F.arrow_udf(run, "struct<n_words: bigint, places: array<bigint>, counted_labels: array<string>, labels: array<string>, score: double>")(text)
