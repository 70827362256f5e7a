"""Licence notices and expressions, on texts made up for the tests."""

import re

import pytest

from auditflow.llm import licenses


@pytest.mark.parametrize("text, labels, asks", [
    ("mit", ["mit"], licenses.CREDIT),
    ("gpl-2.0-only or mit", ["gpl", "mit"], licenses.CREDIT),
    ("gpl-2.0-only and mit", ["gpl", "mit"], licenses.SHARE_ALL),
    ("mit or gpl-3.0 and bsd-3-clause", ["mit", "gpl", "bsd"], licenses.CREDIT),
    ("(mit or gpl-3.0) and mpl-2.0", ["mit", "gpl", "mpl"], licenses.SHARE_FILES),
    ("gpl-2.0 with classpath-exception-2.0 and mit */", ["gpl", "mit"], licenses.SHARE_FILES),
    ("((mit", ["mit"], licenses.CREDIT),
    ("gpl-2.0 or mit and (", ["gpl", "mit"], licenses.CREDIT),
    ("mit and more text", ["mit"], licenses.CREDIT),
])
def test_expressions(text, labels, asks):
    assert licenses.expression(text) == (labels, asks)


@pytest.mark.parametrize("text", ["", "(", ")", "or mit", "with", "some words"])
def test_no_expression(text):
    assert licenses.expression(text) is None


def plain_places(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", "".join(x.lower() if x.isascii() else x for x in text))
    return len(words), sorted(i for p in licenses.COUNTED for i in range(len(words)) if words[i:i + len(p.split())] == p.split())


TEXTS = [None, "", " \n", "CC-BY cc by cc BY, by", "xcc by", "Éall rights reserved", "ALL rights\n* reserved. All Rights", "GNU General Public License!",
         "SPDX-License-Identifier: (MIT OR Apache-2.0)\nfoo", "spdx license identifier", "cc " * 20_000 + "by", "a" * 100_000, "general public license " * 3000]


def test_notices_in_texts(spark):
    rows = [(i, x, "y") for i, x in enumerate(TEXTS + TEXTS[3:4])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, places string")
    found = {r.doc_id: r.found for r in docs.select("doc_id", licenses.licenses_in("text").alias("found")).collect()}
    for i, text, _ in rows:
        assert (found[i].n_words, sorted(found[i].places)) == plain_places(text or "")
    assert (found[3].labels, found[3].counted_labels, found[3].score) == (["cc-by"], ["cc-by"], licenses.CREDIT)
    assert (found[8].labels, found[8].counted_labels, found[8].score) == (["apache", "mit"], [], licenses.CREDIT)
    assert found[9].labels == [] and found[0].score == 0
    assert docs.limit(0).select(licenses.licenses_in("text")).count() == 0
