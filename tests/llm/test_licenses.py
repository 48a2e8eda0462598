"""Tests for license detection. The copyright holders and modified licenses are fictional."""

import textwrap
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallycast.llm import jobs, licenses
from tallycast.llm.license_texts import FULL_TEXT_DIGESTS, LICENSE_TEXTS
from tests.helpers import to_tuples
from tests.llm.corpora import to_multiset, make_documents_df

SYSTEM_LICENSES = Path("/usr/share/common-licenses")
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-all-rights-reserved",
    "Released under the MIT License.": "MIT",
}


def scan_licenses(spark, texts, catalog=None) -> list[tuple]:
    result_df = licenses.scan_licenses(make_documents_df(spark, texts), catalog)
    return to_tuples(result_df.orderBy("doc_id").drop("doc_id"))


def test_detects_notices_on_standalone_lines(spark, corpus):
    def get_expected_license(text: str) -> str | None:
        lines = {
            "".join(filter(str.isalnum, line.lower())) for line in text.split("\n")
        }
        matches = [
            v
            for k, v in NOTICES.items()
            if "".join(filter(str.isalnum, k.lower())) in lines
        ]
        return " AND ".join(matches) or None

    actual = jobs.license_scan(spark, corpus.folder).select("doc_id", "license")
    assert to_multiset(actual) == Counter(
        (doc_id, get_expected_license(text)) for doc_id, text in corpus.texts()
    )


def test_matching_ignores_formatting_but_not_wording(spark):
    (mit,), (bsd,) = LICENSE_TEXTS["MIT"], LICENSE_TEXTS["BSD-3-Clause"]
    commented_mit = textwrap.indent(textwrap.fill(mit, 31), " * ")
    bsd_variant = (
        bsd.replace("HOLDER", "OWNER").replace("1. ", "(a) ").replace(" and ", " & ")
    )
    no_match = ([], "unknown", False)
    cases = {
        f"MIT Licence\r\n\r\nCopyright (c) 2031 Nobody Ltd\r\n{mit}": (
            ["MIT"],
            "permissive",
            True,
        ),
        f"/* © Nobody\n{commented_mit.upper()}\n */": (["MIT"], "permissive", True),
        f"{commented_mit}\n\nint main() {{}}": (["MIT"], "permissive", False),
        f"Copyright 2031 Nobody\nAll rights reserved.\n{bsd_variant}": (
            ["BSD-3-Clause"],
            "permissive",
            True,
        ),
        "// SPDX-License-Identifier: GPL-2.0\nx\nReleased under the MIT licence": (
            ["GPL-2.0", "MIT"],
            "copyleft",
            False,
        ),
        "pad\n" * 50_000
        + "licensed under cc-by-nc 4.0": (["CC-BY-NC-4.0"], "restricted", False),
        mit.replace("and/or sell", "but not sell"): no_match,
        "Not released under the MIT License.": no_match,
        "Copyright 2031 Nobody": no_match,
        None: no_match,
    }
    assert scan_licenses(spark, cases) == list(cases.values())


def test_each_digest_maps_to_one_license(spark):
    license_counts = (
        licenses.default_catalog(spark)
        .groupBy("digest")
        .agg(F.count_distinct("license"))
    )
    assert {count for _, count in to_tuples(license_counts)} == {1}


def test_custom_catalog_replaces_default(spark):
    digest = licenses.canonical_digest(F.lit("For our own use only."))
    catalog = spark.range(1).select(F.lit("Own"), F.lit("restricted"), digest)
    texts = ["FOR OUR OWN\nUSE ONLY", "License: MIT"]
    actual = scan_licenses(spark, texts, catalog.toDF("license", "category", "digest"))
    assert actual == [(["Own"], "restricted", True), ([], "unknown", False)]


@pytest.mark.skipif(
    not SYSTEM_LICENSES.exists(), reason="this system keeps no licence texts"
)
def test_full_text_digests_match_published_licenses(spark):
    paths = [SYSTEM_LICENSES / name for name in FULL_TEXT_DIGESTS]
    texts = [
        (path if path.exists() else path.with_suffix("")).read_text() for path in paths
    ]
    actual = [
        (names, is_full_match)
        for names, _, is_full_match in scan_licenses(spark, texts)
    ]
    assert actual == [([name], True) for name in FULL_TEXT_DIGESTS]
