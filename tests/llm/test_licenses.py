"""Test license scanning. The copyright holders are fictional."""

import textwrap
from hashlib import sha256
from pathlib import Path

import pytest

from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose, stored
from tests.support import values
from tillhouse.llm import license_texts as known
from tillhouse.llm.licenses import read_catalog, scan_licenses
from tillhouse.llm.queries import document_licenses

SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def test_matching_ignores_layout_copyright_and_spelling_but_not_wording(spark):
    bsd = known.LICENSE_TEXTS["BSD-3-Clause"]
    rewrapped = "\r\n".join(
        f" * {line}" for line in textwrap.wrap(known.MIT.upper(), 37)
    )
    cases = [
        *((text, name) for name, text in known.LICENSE_TEXTS.items()),
        (
            f"/*\n * The MIT Licence (MIT)\n * Copyright (c) 2031 A. Nobody\n{rewrapped}\n */",
            "MIT",
        ),
        (known.MIT.replace("sublicense", "sub-licence").replace('"', "“"), "MIT"),
        (f"© Example Ltd.\nAll rights reserved.\n{bsd}", "BSD-3-Clause"),
        (bsd.replace("1. ", "* ").replace("2.", "(b)"), "BSD-3-Clause"),
        (bsd.replace("COPYRIGHT HOLDER OR", "COPYRIGHT\nOWNER OR"), "BSD-3-Clause"),
        (known.MIT.replace("free of charge", "for a fee"), None),
        (known.MIT + "But not on Sundays.", None),
    ]
    result_df = scan_licenses(
        make_documents_df(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    assert values(result_df, "doc_id", "license") == [
        (n, name) for n, (_, name) in enumerate(cases)
    ]


def test_wrapped_section_numbers_are_not_treated_as_list_markers(spark, tmp_path):
    terms = "1. You may, under section 7. Or else: a) ask; (b) wait. 2. See clause (b) above."
    (tmp_path / "Own-1.0.txt").write_text(terms)
    texts = [textwrap.fill(terms, width) for width in range(8, 80)]
    texts += [text.replace("7.", "8.") for text in texts]
    documents_df = make_documents_df(spark, [*enumerate(texts), (999, ".\n" * 100_000)])
    result_df = scan_licenses(documents_df, read_catalog(spark, str(tmp_path)))
    assert values(result_df.filter("license = 'Own-1.0'"), "doc_id") == list(
        range(len(texts) // 2)
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="needs Debian's copies of the licences"
)
def test_long_licenses_match_by_full_text_digest(spark):
    texts = [path.read_text().upper() for path in SYSTEM_LICENSES.iterdir()]
    rows = [(n, textwrap.indent(text, "// ")) for n, text in enumerate(texts)]
    matched_df = scan_licenses(make_documents_df(spark, rows)).dropna(subset="license")
    assert set(values(matched_df, "license")) == set(known.LICENSE_DIGESTS)


def test_notices_match_whole_lines_anywhere_in_text(spark):
    texts = [
        f"{prose(1, 20_000)}\n# SPDX-License-Identifier: MPL-2.0\nreleased under the MIT licence!",
        "This is not released under the MIT License.",
        "ALL RIGHTS RESERVED",
    ]
    result_df = scan_licenses(make_documents_df(spark, list(enumerate(texts))))
    expected = [
        (0, None, ["MIT", "MPL-2.0"]),
        (1, None, []),
        (2, known.ALL_RIGHTS_RESERVED_ID, [known.ALL_RIGHTS_RESERVED_ID]),
    ]
    assert values(result_df, "doc_id", "license", "notices") == expected


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []])
def test_scans_edge_cases_with_duplicate_and_blank_catalog_entries(spark, rows):
    entries = [("B", "ONE."), ("A", "(one)"), ("Blank", " - "), ("Null", None)]
    catalog_df = spark.createDataFrame(entries, "license string, text string")
    result_df = scan_licenses(make_documents_df(spark, rows), catalog_df)
    actual = values(result_df, "doc_id", "license", "digest")
    assert len(actual) == len(set(rows))
    assert all(name == ("A" if doc_id == 4 else None) for doc_id, name, _ in actual)
    assert all(
        digest == sha256().hexdigest()
        for doc_id, _, digest in actual
        if doc_id in (1, 2, 3)
    )


def test_scans_sample_documents_without_python_udfs(spark, sample_dir, capsys):
    result_df = document_licenses(spark, sample_dir)
    notice = "Licensed under the Apache License, Version 2.0."
    expected = [
        row["doc_id"] for row in stored(sample_dir) if notice in row["text"].split("\n")
    ]
    assert expected
    apache_df = result_df.filter("array_contains(notices, 'Apache-2.0')")
    assert values(apache_df, "doc_id") == sorted(expected)
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "ExistingRDD", "SortMergeJoin")
    )
