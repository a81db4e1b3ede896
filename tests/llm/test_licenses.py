"""Tests for license detection, using synthetic license notices."""

import random

import pytest

from pagetide.llm import plans
from pagetide.llm.license_rules import RULE_TIERS
from pagetide.llm.licenses import (
    LicenseScanner,
    Match,
    parse_rules,
    resolve_overlaps,
    with_licenses,
)
from tests.comparison import assert_rows
from tests.llm import corpus

SCANNER = LicenseScanner()
GNU_NOTICE = (
    "the GNU {} as published by the Free Software Foundation; either version {}"
)
NOTICES = {
    "SPDX-License-Identifier: MIT": ["mit"],
    "SPDX-License-Identifier: GPL-2.0-only OR Apache-2.0": ["gpl-2", "apache-2"],
    "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "Licensed under the Apache License, Version 2.0": ["apache-2"],
    GNU_NOTICE.format("General Public License", "3 of the License"): ["gpl-3"],
    GNU_NOTICE.format("Lesser General Public License", "2.1 of the License"): [
        "lgpl-2.1"
    ],
    GNU_NOTICE.format("Affero General Public License", "3"): ["agpl-3"],
    "Covered by the GNU Lesser General Public Licence.": ["lgpl"],
    "GPLv3, LGPLv2.1 or MPL 2.0": ["gpl-3", "lgpl-2.1", "mpl-2"],
    "Released under the GNU GPL v2": ["gpl-2"],
    "Photo: CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "Shared under a CC BY-SA license": ["cc-by-sa"],
    "Shared under CC BY.": ["cc-by"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "Licencia Atribución-CompartirIgual. Tous droits réservés.": [
        "cc-by-sa",
        "proprietary",
    ],
    "Redistribution and use in source and binary\nforms, with or without modification": [
        "bsd"
    ],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "This is not licensed under the GPL v3 and not in the public domain.": [],
    "Sie kam mit License-Fragen zur Apache-Konferenz, cc by mail.": ["mit"],
    "Submit licenses to the permit office. The apache helicopter has 2 engines.": [],
}


@pytest.mark.parametrize(("notice", "labels"), NOTICES.items())
def test_detects_licenses_in_notices(notice, labels):
    assert [label for label, *_ in SCANNER.scan(notice.encode())[2]] == labels


def test_keyword_prefilter_does_not_drop_matches():
    rules = parse_rules(RULE_TIERS)
    rng = random.Random(0)
    unfiltered_scanner = LicenseScanner([rule._replace(keyword="") for rule in rules])
    fragments = [rule.keyword for rule in rules] + list(NOTICES)
    match_count = 0
    for _ in range(400):
        suffixes = rng.choices(["se ", " license ", " v2.0 ", " 3 ", " "], k=8)
        text = "".join(rng.choice(fragments) + suffix for suffix in suffixes).encode()
        assert SCANNER.scan(text) == unfiltered_scanner.scan(text)
        match_count += len(SCANNER.scan(text)[2])
    assert len(rules) > 250 and match_count > 400


def test_resolves_overlaps_by_containment_then_priority_then_position():
    inner = Match(2, 4, 0)
    outer = Match(0, 6, 5)
    overlapping = Match(5, 9, 3)
    disjoint = Match(9, 12, 9)
    assert resolve_overlaps([inner, outer]) == [outer]
    assert resolve_overlaps([outer, overlapping, disjoint]) == [overlapping, disjoint]
    assert resolve_overlaps([outer, outer._replace(rule=1)]) == [outer._replace(rule=1)]


def test_handles_edge_case_rows_long_texts_and_nested_phrases(spark):
    rows = [(1, None), (None, "?"), (2, "é " * 900_000 + "CC-BY-NC-SA")] + [
        (3, "cc by ncx")
    ] * 2
    result_df = with_licenses(
        corpus.with_clashing_columns(corpus.documents(spark, rows))
    )
    corpus.assert_clashing_columns_survive(result_df.drop("text"))
    expected_scan = (
        900_004,
        [("cc-by-nc", 900_000, 900_003, 1.0)],
        [("cc-by-nc-sa", 900_000, 900_004, 0.9)],
    )
    assert_rows(
        result_df.select("doc_id", "n_words", "phrases", "licenses"),
        [
            (1, 0, [], []),
            (None, 0, [], []),
            (2, *expected_scan),
            (3, 3, [], []),
            (3, 3, [], []),
        ],
    )
    assert with_licenses(result_df.limit(0)).collect() == []


def test_phrases_in_standard_documents_match_sql(spark, data_dir):
    expected = corpus.query_corpus(plans.LICENSE_PHRASES_SQL, data_dir, "documents")
    result_df = plans.document_licenses(spark, data_dir)
    assert_rows(result_df.select(*expected.columns), expected.fetchall())
    for row in result_df.filter("labels != ''").collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 < row.score <= 1
    assert not result_df.filter("labels != base_labels").isEmpty()
