"""Tests for the license scan against brute-force containment scores for every template and text pair."""

import re
from pathlib import Path

import pytest

from riskloom.execution import create_literal_df
from riskloom.llm.license_notices import NOTICES
from riskloom.llm.license_scan import (
    retrieve_templates,
    scan_licenses,
    get_default_templates,
)
from tests.llm.brute_force import find_license_matches
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    documents,
    physical_plan,
    word_ngrams,
    with_conflicting_columns,
)

TEMPLATE_SCHEMA = "license string, category string, text string"

GNU_HEADER = """Copyright (C) 2020 A. Author. All rights reserved.
This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} Public License as
published by the Free Software Foundation, either version {2} of the License, or (at your option) any later version.

This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} Public License for more details."""
GNU_HEADERS = {
    "GPL-2.0": GNU_HEADER.format("program", "General", 2),
    "GPL-3.0": GNU_HEADER.format("library", "General", 3),
    "LGPL-2.0": GNU_HEADER.format("library", "Library General", 2),
    "LGPL-2.1": GNU_HEADER.format("library", "Lesser General", 2.1),
    "LGPL-3.0": GNU_HEADER.format("program", "Lesser General", 3),
    "AGPL-3.0": GNU_HEADER.format("program", "Affero General", 3),
}
# Full license texts shipped with Debian, and the expected license for each file.
COMMON_LICENSES = Path("/usr/share/common-licenses")
LICENSE_FILES = {
    "Apache-2.0": "Apache-2.0",
    "BSD": "BSD",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.3": "GFDL",
    "GPL-2": "GPL-2.0",
    "GPL-3": "GPL-3.0",
    "LGPL-2": "LGPL-2.0",
    "LGPL-2.1": "LGPL-2.1",
    "LGPL-3": "LGPL-3.0",
    "MPL-2.0": "MPL-2.0",
}


def detect_licenses(spark, texts) -> list[list[str]]:
    result_df = scan_licenses(documents(spark, enumerate(texts)))
    return [
        [match.license for match in row.matches] for row in sorted(result_df.collect())
    ]


@pytest.mark.skipif(
    not COMMON_LICENSES.is_dir(), reason="the system has no license texts"
)
def test_identifies_full_license_texts(spark):
    detected = detect_licenses(
        spark, [(COMMON_LICENSES / name).read_text() for name in LICENSE_FILES]
    )
    assert [names[0] for names in detected] == list(LICENSE_FILES.values())


def test_distinguishes_related_licenses_and_ranks_them_above_all_rights_reserved(spark):
    reserved = "All-rights-reserved"
    expected = {
        **{header: [name, reserved] for name, header in GNU_HEADERS.items()},
        **{
            header.partition("\n\n")[0]: [name, reserved]
            for name, header in GNU_HEADERS.items()
        },
        "All rights reserved. Released under the MIT License.": ["MIT", reserved],
        "This work is licensed under the GNU General Public License, version 3.": [
            "GPL-3.0"
        ],
        "Licensed under the Apache License, Version 2.0, or under the MIT license.": [
            "Apache-2.0",
            "MIT",
        ],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC"],
        "// SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1"],
        "We dislike the GNU Affero General Public License.": [],
    }
    assert dict(zip(expected, detect_licenses(spark, expected))) == expected


def test_notices_are_found_at_every_offset(spark):
    generator = TextGenerator(9)
    notices = [text for _, _, texts in NOTICES for text in texts]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generator.text(offset)} {notice}. {generator.text(offset % 3)}"
            for notice in notices
            for offset in range(7)
        ),
        *(
            generator.edited(notice, edits)
            for notice in notices
            if len(notice) > 100
            for edits in (1, 1, 2, 9)
        ),
        generator.text(30_000) + " ALL RIGHTS\nRESERVED",
        "Under the MIT license, or CC BY-NC 4.0.",
        "All rights are reserved by the general public.",
    ]
    result_df = scan_licenses(
        with_conflicting_columns(
            documents(spark, enumerate(texts)), "words license template matches"
        )
    )
    rows_by_id = collect_by_id(result_df)

    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))
    assert len(rows_by_id) == len(texts)
    for doc_id, row in rows_by_id.items():
        expected = find_license_matches(texts[doc_id])
        assert list(map(tuple, row.matches)) == expected
        assert (row.license, row.category, row.containment) == (
            expected[0] if expected else (None,) * 3
        )


def test_borderline_notices_meet_recall_guarantee(spark, as_if_large):
    generator = TextGenerator(10)
    notice_generator = TextGenerator(11)
    notices = [
        notice_generator.text(num_words).split()
        for num_words in range(3, 43)
        for _ in range(5)
    ]
    templates = create_literal_df(
        spark,
        [(str(words), "test", " ".join(words)) for words in notices],
        TEMPLATE_SCHEMA,
    )

    def corrupt_notice(words: list[str]) -> str:
        """Replace random words while at least 80% of the notice's shingles stay intact, then pad with filler text."""
        corrupted, lost_shingles = list(words), set()
        for pos in generator.draw.sample(range(len(words)), len(words)):
            lost_if_replaced = lost_shingles | set(
                range(max(pos - 2, 0), min(pos + 1, len(words) - 2))
            )
            if 5 * len(lost_if_replaced) <= len(words) - 2:
                corrupted[pos], lost_shingles = "x", lost_if_replaced
        return f"{generator.text(generator.draw.randrange(8))} {' '.join(corrupted)} {generator.text(9)}"

    docs = documents(spark, enumerate(map(corrupt_notice, notices * 5)))
    assert scan_licenses(docs, templates).where("license IS NOT NULL").count() == 1_000
    assert retrieve_templates(docs, templates, miss_probability=0.3).count() >= 700


def test_common_phrases_retrieve_few_candidates(spark):
    generator = TextGenerator(12)
    tokenized_notices = (
        re.findall(r"\w+", text)
        for _, _, texts in NOTICES
        for text in texts
        if len(text) > 150
    )
    phrases = [
        " ".join(ngram)
        for words in tokenized_notices
        for ngram in word_ngrams(words, 3)
        if "".join(ngram).islower()
    ]
    texts = (
        f"{generator.text(20 + i % 4)} {generator.draw.choice(phrases)} {generator.text(20)}"
        for i in range(1_000)
    )
    assert (
        retrieve_templates(
            documents(spark, enumerate(texts)), get_default_templates(spark)
        ).count()
        < 50
    )


def test_handles_empty_tables_short_templates_and_duplicate_rows(spark):
    docs = documents(
        spark,
        [
            (1, "all rights reserved"),
            (1, "all rights reserved"),
            (None, "all rights reserved"),
        ],
    )
    assert [(row.doc_id, row.license) for row in scan_licenses(docs).collect()] == [
        (1, "All-rights-reserved")
    ]
    short_templates = create_literal_df(
        spark, [("a", "b", "all rights"), ("a", "b", None)], TEMPLATE_SCHEMA
    )
    assert [row.matches for row in scan_licenses(docs, short_templates).collect()] == [
        []
    ]
    assert scan_licenses(docs.limit(0)).collect() == []
