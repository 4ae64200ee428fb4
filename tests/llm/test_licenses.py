"""Tests for digest-based licence detection on synthetic files."""

import re
import textwrap
from pathlib import Path

import pytest

from doorgrid.llm import jobs
from doorgrid.llm.license_texts import KNOWN_DIGESTS, KNOWN_TEXTS
from doorgrid.llm.licenses import (
    build_catalog,
    build_default_catalog,
    find_license_matches,
    read_catalog,
    scan_licenses,
)
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_DOCUMENTS, documents
from tests.support import assert_same_rows, executed_plan, make_df, collect_sorted_rows

MIT, BSD = (
    next(text for key, text in KNOWN_TEXTS if key == k) for k in ("MIT", "BSD-3-Clause")
)
SYSTEM_LICENSES = Path("/usr/share/common-licenses")
SAMPLE_NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License.": "MIT",
}


@pytest.fixture(scope="module")
def scan(spark):
    def get_primary_matches(texts):
        result_df = scan_licenses(
            documents(spark, enumerate(texts)), build_default_catalog(spark)
        )
        return [(row.license, row.scope) for row in sorted(result_df.collect())]

    return get_primary_matches


def test_detects_known_licenses_at_any_wrap_width(scan):
    def wrap_lines(text, width):
        return "\n".join(textwrap.fill(line, width) for line in text.splitlines())

    cases = [
        (key, wrap_lines(text, width))
        for key, text in KNOWN_TEXTS
        for width in range(20, 90)
    ]
    assert scan([text for _, text in cases]) == [(key, "document") for key, _ in cases]


def test_matching_ignores_case_punctuation_copyright_and_spelling_variants(scan):
    variants = [
        MIT.upper().replace("\n", "\r\n"),
        MIT.replace('"', "”").replace(",", " ;"),
        f"The MIT Licence\n\nCopyright (c) 2019-2021 Some One\n© Another\n\n{MIT}\n",
        textwrap.indent(
            f"Copyright 2020 Some One.\nAll rights reserved.\n{MIT}", " * "
        ),
        MIT.replace("sublicense", "sub-licence").replace("holders", "owners"),
        MIT.replace(" and ", " & "),
    ]
    assert scan(variants) == [("MIT", "document")] * len(variants)
    bulleted_text = BSD.replace("1.", " *").replace("2.", "(b)").replace("3.", "  -")
    assert scan([bulleted_text]) == [("BSD-3-Clause", "document")]


def test_altered_wording_does_not_match(scan):
    altered = [
        MIT.replace("free of charge", "for a fee"),
        MIT[:-20],
        f"{MIT} Not for commercial use.",
        "This is not released under the MIT License.",
        "Licensed under CC BY-NC 3.0.",
        "Copyright 2020 Some One",
    ]
    assert scan(altered) == [(None, None)] * len(altered)


def test_copyright_holder_matches_any_name_but_not_extra_clauses(scan):
    def replace_holder(name):
        text = " ".join(
            BSD.replace("\n1.", "").replace("\n2.", "").replace("\n3.", "").split()
        )
        for role in ("holders and contributors", "holder or contributors", "holder"):
            text = text.replace(f"the copyright {role}", name)
        return text

    names = [
        "Example Oasis, Inc.",
        "the authors",
        "nobody, and all use must be paid for " * 6,
    ]
    assert scan(map(replace_holder, names)) == [("BSD-3-Clause", "document")] * 2 + [
        (None, None)
    ]


def test_detects_multi_paragraph_license_embedded_in_other_text(spark, scan):
    def make_source_file(text, width):
        paragraphs = (
            textwrap.fill(paragraph, width) for paragraph in re.split("[.:]\n", text)
        )
        header = textwrap.indent("\n\n".join(paragraphs), "# ", lambda line: True)
        return f"# A module.\n# Copyright 2020 Some One\n{header}\nimport this\n\nprint(1)\n"

    cases = [
        (*pair, n)
        for pair in (("MIT", MIT), ("BSD-3-Clause", BSD))
        for n in range(20, 90)
    ]
    matches = scan([make_source_file(text, width) for _, text, width in cases])
    assert matches == [(key, "passage") for key, _, _ in cases]
    assert scan([make_source_file(MIT.replace("sell", "lend"), 80)]) == [(None, None)]
    dual_license_df = documents(
        spark,
        [(1, make_source_file(MIT, 80) + "\n" * 200_000 + make_source_file(BSD, 80))],
    )
    assert scan_licenses(
        dual_license_df, build_default_catalog(spark)
    ).first().licenses == ["BSD-3-Clause", "MIT"]


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="this system ships no licence texts"
)
def test_detects_long_licenses_by_digest(scan):
    texts = {
        path.name: path.read_text(encoding="utf-8")
        for path in SYSTEM_LICENSES.iterdir()
    }
    assert set(scan(texts.values())) >= {(key, "document") for key, _ in KNOWN_DIGESTS}
    with_owner = texts["Apache-2.0"].replace(
        "[yyyy] [name of copyright owner]", "2020 Some One"
    )
    bundled = f"This program bundles another.\n\n{texts['GPL-3']}\nSee its manual."
    assert scan([with_owner, bundled]) == [
        ("Apache-2.0", "document"),
        ("GPL-3.0-only", "passage"),
    ]


def test_reads_catalog_from_directory(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text("Use it at home.\n\nNowhere else.")
    (tmp_path / "Garden-2.0").write_text("Use it outside.")
    docs = documents(
        spark, enumerate(["USE IT AT HOME; nowhere else!", "use it outside", "use"])
    )
    result_df = scan_licenses(docs, read_catalog(spark, str(tmp_path))).select(
        "doc_id", "license"
    )
    assert collect_sorted_rows(result_df) == [
        (0, "House-1.0"),
        (1, "Garden-2.0"),
        (2, None),
    ]


def test_matches_paragraphs_and_lines_at_any_position_without_duplicates(spark):
    text = (
        f"{LONG_TEXT}\nLicensed under CC BY 4.0\nmore\n\n{MIT}\n\nAll rights reserved."
    )
    docs = documents(spark, [(1, text)])
    catalog = build_default_catalog(spark)
    assert collect_sorted_rows(
        find_license_matches(docs, catalog).select("license", "scope")
    ) == [
        ("CC-BY-4.0", "line"),
        ("LicenseRef-All-Rights-Reserved", "paragraph"),
        ("MIT", "paragraph"),
    ]


def test_job_detects_sample_notices_without_python_udfs(spark, sample_dir, sample):
    result_df = jobs.document_licenses(spark, sample_dir)
    assert not any(
        word in executed_plan(result_df) for word in ("Python", "Arrow", "Pandas")
    )
    detected = {row.doc_id: set(row.licenses) for row in result_df.collect()}
    for doc_id, doc in sample.items():
        expected = {SAMPLE_NOTICES.get(line) for line in doc["text"].splitlines()} - {
            None
        }
        assert expected <= detected[doc_id]
        assert not detected[doc_id] or any(
            w in doc["text"].lower() for w in ("licen", "reserved")
        )
    assert set().union(*detected.values()) == set(SAMPLE_NOTICES.values())


def test_handles_edge_case_documents_and_catalog_entries_and_empty_input(
    spark, odd_docs, no_docs
):
    line = "one plain line of text twice"
    entries = [
        ("B", line),
        ("A", line),
        ("A", line),
        ("empty", "..."),
        ("null", None),
        (None, "x"),
    ]
    catalog = build_catalog(make_df(spark, "license string, text string", entries))
    expected = [
        (n, "A", ["A", "B"]) if n in (4, 5) else (n, None, [])
        for n, _ in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(scan_licenses(odd_docs, catalog).drop("scope", "digest"), expected)
    assert scan_licenses(no_docs, catalog).collect() == []
