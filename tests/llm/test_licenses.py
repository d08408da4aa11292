"""Tests for license scanning. The copyright holders and modified licenses are fictitious."""

import hashlib
import re
import textwrap
from itertools import product
from pathlib import Path

import pytest

from barloom.llm import queries
from barloom.llm.license_texts import FULL_TEXTS, HEADERS, ALL_RIGHTS_RESERVED
from barloom.llm.licenses import (
    EQUIVALENT_SPELLINGS,
    load_license_catalogue,
    read_license_folder,
    scan_licenses,
)
from barloom.session import BROADCAST_ROWS, GROUP_ROWS
from tests.helpers import collect_as_dict, records
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    assert_runs_no_python,
    documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)


def scan(spark, texts):
    docs_df = with_conflicting_columns(
        documents(spark, texts), "digest", "license", "version"
    )
    return records(scan_licenses(docs_df, load_license_catalogue(spark)), "doc_id")


def test_full_text_match_ignores_formatting_but_rejects_modified_terms(spark):
    mit = FULL_TEXTS["MIT"]
    bsd = FULL_TEXTS["BSD-3-Clause"]
    bulleted_bsd = (
        bsd.replace("1. ", "* ")
        .replace("2. ", "* ")
        .replace("3. ", "* ")
        .replace("HOLDER", "OWNER")
    )
    expected = {text: name for name, text in FULL_TEXTS.items()} | {
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2031 Nobody Ltd\r\n© Someone Else\r\n\r\n{mit.upper()}": "MIT",
        textwrap.indent(
            textwrap.fill(
                mit.replace("sublicense", "sub-licence").replace('"', "“"), 30
            ),
            " * ",
        ): "MIT",
        f"# Copyright 2031 Nobody. All rights reserved.\n{bulleted_bsd}": "BSD-3-Clause",
        mit.replace("free of charge", "for a fee"): None,
        f"{mit}\nThe Software shall not be sold.": None,
    }
    assert [row["whole_text_license"] for row in scan(spark, list(expected))] == list(
        expected.values()
    )


@pytest.mark.parametrize("broadcast_rows", [100_000, 0])
def test_notices_match_whole_lines_and_paragraphs_at_any_position(
    spark, tune, broadcast_rows
):
    tune(BROADCAST_ROWS, broadcast_rows)
    tune(GROUP_ROWS, 100)
    expected = {
        f"{random_text(200_000, 0)}\nRELEASED under the MIT licence!": (
            "MIT",
            "permissive",
        ),
        f"code\n#\n{textwrap.indent(HEADERS['GPL-3.0'], '# ')}\n#\ncode": (
            "GPL-3.0",
            "copyleft",
        ),
        "Licensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0.\n"
        * 500: ("CC-BY-4.0,CC-BY-NC-4.0", "non-commercial"),
        "text\nCopyright 2031 Nobody. All rights reserved.": (
            ALL_RIGHTS_RESERVED,
            "reserved",
        ),
        "This was never released under the MIT License.": ("", None),
    }
    assert [
        (row["licenses"], row["terms"]) for row in scan(spark, list(expected))
    ] == list(expected.values())


def test_recognises_undated_copyright_lines_file_headers_and_spdx_tags(spark):
    mit = FULL_TEXTS["MIT"]
    bsd = FULL_TEXTS["BSD-3-Clause"]
    bsd_with_copyright = f"Copyright Nobody\nAll rights reserved.\n\n{bsd}"
    expected = {
        f"Copyright Jane Doe\n\n{mit}": ("MIT", "permissive"),
        f"MIT License\n\nCopyright The Foo Authors\nCopyright: others\n{mit}": (
            "MIT",
            "permissive",
        ),
        f"#!/bin/sh\n{textwrap.indent(f'Copyright Jane Doe\n\n{mit}', '# ', bool)}\n\necho hi": (
            None,
            "permissive",
        ),
        f"/*\n{textwrap.indent(bsd_with_copyright, ' * ')}\n */\nint x;": (
            None,
            "permissive",
        ),
        "// SPDX-License-Identifier: MIT\nint x;": (None, "permissive"),
        "x = 1\n# SPDX-License-Identifier: GPL-2.0-or-later": (None, "copyleft"),
        f"/* {mit}\nThe Software shall not be sold. */\nint x;": (None, None),
        f"Copyright Jane Doe\n\n{mit.replace('free of charge', 'for a fee')}": (
            None,
            None,
        ),
    }
    assert [
        (row["whole_text_license"], row["terms"]) for row in scan(spark, list(expected))
    ] == list(expected.values())


def test_digest_matches_normalised_text_at_any_wrap_width(spark):
    texts, expected = [], []
    for text, width in product(FULL_TEXTS.values(), range(24, 100, 3)):
        normalised = " " + " ".join(re.findall("[a-z]+", text.lower()))
        for spelling, canonical in EQUIVALENT_SPELLINGS.items():
            normalised = normalised.replace(f" {spelling}", f" {canonical}")
        paragraphs = ["Copyright Nobody", *text.split("\n\n")]
        texts.append(
            "\n\n".join(
                textwrap.fill(re.sub(r"\d\. ", "", paragraph), width)
                for paragraph in paragraphs
            )
        )
        expected.append(hashlib.sha256(normalised.strip().encode()).hexdigest())
    assert [row["digest"] for row in scan(spark, texts)] == expected


def test_handles_edge_case_and_duplicate_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "Our  LICENCE &\nmore."),
        (20, "Our  LICENCE &\nmore."),
        (None, "\n" * 100_000),
    ]
    results_by_id = {row["doc_id"]: row for row in scan(spark, rows)}
    assert len(results_by_id) == len(rows) - 1 and not any(
        row["licenses"] for row in results_by_id.values()
    )
    assert [results_by_id[doc_id]["digest"] for doc_id in (0, 1, 2, None)] == [None] * 4
    assert (
        results_by_id[20]["digest"]
        == hashlib.sha256(b"our license and more").hexdigest()
    )
    assert scan(spark, []) == []


def test_license_folder_extends_catalogue(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text("Do as\nyou please.")
    (tmp_path / "GPL-3.0.txt").write_text("A stand-in for the long text.")
    docs_df = documents(spark, ["DO AS YOU PLEASE", "a stand in for the long text"])
    result_df = scan_licenses(docs_df, read_license_folder(spark, str(tmp_path)))
    assert collect_as_dict(result_df, "whole_text_license", "terms") == {
        "Own-1.0": "unreviewed",
        "GPL-3.0": "copyleft",
    }


def test_job_detects_licenses_from_bundled_files_and_configured_folder(
    spark, tmp_path, monkeypatch
):
    bundled_dir = Path(queries.__file__).with_name("license_files")
    names = "Apache-2.0 CC-BY-SA-4.0 CC0-1.0 GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 MPL-2.0 Unlicense".split()
    texts = {name: (bundled_dir / f"{name}.txt").read_text("utf-8") for name in names}
    expected = {text: name for name, text in texts.items()} | {
        texts["Apache-2.0"].split("APPENDIX")[0].upper(): "Apache-2.0",
        texts["Apache-2.0"].replace(
            "[yyyy] [name of copyright owner]", "2031 Nobody"
        ): "Apache-2.0",
        texts["Apache-2.0"].replace("royalty-free", "paid"): None,
        "a stand in for the long text": "AGPL-3.0",
    }
    (tmp_path / "more").mkdir()
    (tmp_path / "more" / "AGPL-3.0.txt").write_text("A stand-in for the long text.")
    monkeypatch.setenv("LICENSE_DIR", str(tmp_path / "more"))
    documents(spark, list(expected)).write.parquet(str(tmp_path / "documents.parquet"))
    actual = records(queries.license_scan(spark, str(tmp_path)), "doc_id")
    assert [row["whole_text_license"] for row in actual] == list(expected.values())


def test_job_finds_all_notices_without_false_positives_or_python_udfs(spark, data_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }
    expected = {
        row["doc_id"]: ",".join(
            name for line, name in notices.items() if line in row["text"].split("\n")
        )
        for row in read_sample_rows(data_dir, "documents")
    }
    result_df = queries.license_scan(spark, data_dir)
    assert_runs_no_python(result_df)
    assert collect_as_dict(result_df, "doc_id", "licenses") == expected and any(
        expected.values()
    )
