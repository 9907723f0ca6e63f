"""Test license detection on reformatted, modified and embedded license texts. The copyright holders are fictional."""

from __future__ import annotations

import hashlib
import textwrap
from importlib.resources import files
from pathlib import Path

import pytest

from tallyhouse.llm.corpus import read_table, create_lookup_table
from tallyhouse.llm.known_licenses import (
    RIGHTS_RESERVED,
    read_license_folder,
    load_standard_licenses,
)
from tallyhouse.llm.license_scan import document_licenses, scan_licenses
from tests.llm.support import documents, generate_text
from tests.support import collect_sorted_rows, get_sample_folder

# The directory of common license texts on Debian-based systems, and some of the files in it.
SYSTEM_LICENSES = Path("/usr/share/common-licenses")
LONG_LICENSE_FILES = {
    "Apache-2.0": "Apache-2.0",
    "GPL-3.0": "GPL-3",
    "LGPL-3.0": "LGPL-3",
    "MPL-2.0": "MPL-2.0",
}


def get_license_body(name: str) -> str:
    text = files("tallyhouse.llm").joinpath("licenses", f"{name}.txt").read_text()
    return text.removeprefix("Copyright (c) <year> <copyright holders>")


def test_matching_ignores_formatting_but_not_wording(spark):
    mit = get_license_body("MIT")
    bsd = get_license_body("BSD-3-Clause")
    header = get_license_body("GPL-3.0-or-later.header")
    bsd_variant = (
        bsd.replace("HOLDER OR", "OWNER OR").replace("1. ", "* ").replace("2. ", "(b) ")
    )
    cases = [
        (
            f"The MIT Licence (MIT)\r\n\r\nCopyright © 2019-2021 A. Person\r\n{mit}",
            True,
            "MIT",
        ),
        (
            textwrap.indent(
                textwrap.fill(mit.upper().replace("SUBLICENSE", "SUB-LICENCE"), 27),
                " * ",
            ),
            True,
            "MIT",
        ),
        (
            f"(c) 1999 Some Firm. All Rights Reserved.\n{bsd_variant}",
            True,
            "BSD-3-Clause",
        ),
        (get_license_body("BSD-2-Clause"), True, "BSD-2-Clause"),
        (mit.replace("free of charge", "for a fee"), False, None),
        (f"{mit} Use it for good, not evil.", False, None),
        (
            f"# tool.py\n#\n{textwrap.indent(header, '# ')}#\nprint(1)",
            False,
            "GPL-3.0-or-later",
        ),
        (
            f"{generate_text(0, 60_000)}\n// SPDX-License-Identifier: Apache-2.0",
            False,
            "Apache-2.0",
        ),
        ("It is not true that this is released under the MIT License.", False, None),
        (
            f"{generate_text(1)}\nCopyright 2020 Some Firm. All rights reserved.",
            False,
            RIGHTS_RESERVED,
        ),
        ("Licensed under the GPLv2!", True, "GPL-2.0"),
    ]
    result_df = scan_licenses(
        documents(spark, enumerate(case[0] for case in cases)),
        load_standard_licenses(spark),
    )
    assert collect_sorted_rows(result_df, "doc_id", "whole_text", "license") == [
        (doc_id, *case[1:]) for doc_id, case in enumerate(cases)
    ]


def test_handles_multiple_notices_edge_cases_and_empty_tables(spark):
    multi_license_text = (
        "Released under the MIT License.\nLicensed under CC BY-NC 4.0.\n" * 500
    )
    docs_df = documents(
        spark,
        [
            (None, None),
            (1, ""),
            (2, "?!"),
            (3, multi_license_text),
            (3, multi_license_text),
            (3, "other"),
        ],
    )
    licenses_df = load_standard_licenses(spark).union(
        create_lookup_table(
            spark, [("Blank", "..."), (None, "other")], "a string, b string"
        )
    )
    result_df = scan_licenses(docs_df, licenses_df)
    assert collect_sorted_rows(
        result_df, "doc_id", "license", "category", "licenses"
    ) == [
        *((doc_id, None, None, []) for doc_id in (None, 1, 2, 3)),
        *[(3, "CC-BY-NC-4.0", "noncommercial", ["CC-BY-NC-4.0", "MIT"])] * 2,
    ]
    assert (
        collect_sorted_rows(result_df.filter("doc_id < 3"), "digest")
        == [(hashlib.sha256().hexdigest(),)] * 2
    )
    assert scan_licenses(documents(spark, []), licenses_df.limit(1)).collect() == []
    assert (
        collect_sorted_rows(scan_licenses(docs_df, licenses_df.limit(0)), "license")
        == [(None,)] * 6
    )


def test_rows_with_same_id_and_normalized_text_are_scanned_independently(
    spark, as_if_large
):
    texts = [
        "It was never\nReleased under the MIT License.",
        "It was never released under the MIT License.",
    ]
    result_df = scan_licenses(
        documents(spark, [(None, text) for text in texts * 300]),
        load_standard_licenses(spark),
    )
    assert (
        collect_sorted_rows(result_df, "license") == [(None,)] * 300 + [("MIT",)] * 300
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="the system keeps no licence texts"
)
def test_long_licenses_match_in_full_with_or_without_appendix(spark):
    cases = []
    for license_id, filename in LONG_LICENSE_FILES.items():
        text = (SYSTEM_LICENSES / filename).read_text()
        filled_template = text.replace(
            "[yyyy] [name of copyright owner]", "2020 Some Firm"
        ).replace("\n", "\r\n")
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        cases += [
            (variant, license_id)
            for variant in (text, filled_template, textwrap.indent(terms.upper(), "# "))
        ]
        cases.append((text.replace(" not ", " ", 1), None))
    result_df = scan_licenses(
        documents(spark, enumerate(text for text, _ in cases)),
        load_standard_licenses(spark).limit(0),
    )
    assert collect_sorted_rows(result_df, "doc_id", "whole_text", "license") == [
        (doc_id, license_id is not None, license_id)
        for doc_id, (_, license_id) in enumerate(cases)
    ]


def test_matches_reviewed_license_by_digest(spark):
    reviewed_digests = [("House-2.0", hashlib.sha256(b"askusfirst").hexdigest())]
    result_df = scan_licenses(
        documents(spark, [(1, "Ask us first!")]),
        load_standard_licenses(spark).limit(0),
        reviewed_digests,
    )
    assert collect_sorted_rows(result_df, "whole_text", "license") == [
        (True, "House-2.0")
    ]


def test_matches_custom_licenses(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text(
        "You may analyse this work\nwhilst you are authorised."
    )
    docs_df = documents(
        spark, [(1, "You may analyze this work while you are authorized")]
    )
    result_df = scan_licenses(docs_df, read_license_folder(spark, str(tmp_path)))
    assert collect_sorted_rows(result_df, "license", "category") == [
        ("House-1.0", "other")
    ]


def test_sample_licenses_match_exact_notice_lookup(spark):
    notices = {
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": RIGHTS_RESERVED,
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    }
    texts = collect_sorted_rows(
        read_table(spark, get_sample_folder("sf0.01"), "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            sorted({notices[line] for line in text.split("\n") if line in notices}),
        )
        for doc_id, text in texts
    ]
    assert any(licenses for _, licenses in expected)
    assert (
        collect_sorted_rows(
            document_licenses(spark, get_sample_folder("sf0.01")), "doc_id", "licenses"
        )
        == expected
    )
