"""License notices in small texts made up for these tests."""

from __future__ import annotations

import re

import pytest

from panelyze.llm import jobs, licenses


def _kept(text: str) -> list[str]:
    return [label for label, *_, kept in licenses.scan(text.encode())[1] if kept]


@pytest.mark.parametrize(("text", "labels"), [
    ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["gpl-3.0"]),
    ("GNU General Public License v2 or (at your option) any later version", ["gpl-2.0-or-later"]),
    ("SPDX-License-Identifier: BSD-3-Clause", ["bsd-3-clause"]),
    ("Released under the MIT License. See also CC BY-NC 4.0", ["mit", "cc-by-nc"]),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ["mit"]),
    ("mit der license, apaches license and a general public", []),
    ("", []),
])
def test_labels(text, labels):
    assert _kept(text) == labels


def test_every_rule_needs_its_keyword():
    """A name's plain reading, with optional parts left in, holds the rule's keyword."""
    for rule in licenses.rules():
        plain = re.sub(r"\(\?<= \)|\(\?= \)", "", rule.pattern.pattern)
        plain = re.sub(r"\(\?:([^()|]*)(?:\|[^()]*)?\)\??", r"\1", plain)
        if rule.keyword != "spdx" and "(" not in plain:
            assert f" {rule.keyword} " in f" {plain} ", (rule.label, plain)
    assert len(licenses.rules()) > 250


def test_stored_tables(spark, scratch_dir):
    texts = ["the MIT\n\tLicense; CC-BY and cc_by 4.0, the mit license", None, "", "ümit license " + "x " * 100_000, "mit\u00a0license"]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "Apache License", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, score int").write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in jobs.license_notices(spark, scratch_dir).collect()}
    assert got == {
        0: (13, 4, 1, 11, "cc-by,mit", "cc-by,cc-by-4.0,mit", 0.7), 1: (0, 0, None, None, "", "", 0.0),
        2: (0, 0, None, None, "", "", 0.0), 3: (100_002, 0, None, None, "", "", 0.0), 4: (1, 0, None, None, "", "", 0.0),
        None: (2, 1, 0, 0, "apache", "apache", 0.6)}


def test_no_documents(spark):
    assert licenses.find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
