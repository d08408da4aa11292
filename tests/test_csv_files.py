"""Tests for reading CSV files across input splits, using Python's csv module as the reference."""

import csv
from pathlib import Path

import numpy as np
import pytest

from barloom.schemas import PRICE_FILES
from barloom.session import BROADCAST_ROWS, GROUP_ROWS, get_shared_folder
from barloom.sources.csv_files import PriceFiles
from barloom.sources.csv_records import split_fields, unquote
from tests.helpers import column, make_df, collect_as_dict, records


@pytest.fixture
def splitting(spark):
    """Return a session that uses 4 KB input splits, segments long files and disables broadcast hints."""
    session = spark.newSession()
    settings = {
        "spark.sql.files.maxPartitionBytes": 4096,
        GROUP_ROWS.name: 300,
        BROADCAST_ROWS.name: 0,
    }
    for name, value in settings.items():
        session.conf.set(name, str(value))
    return session


def test_large_file_is_split_across_tasks_and_uses_its_own_header(splitting, tmp_path):
    (tmp_path / "big.csv").write_text(
        "t,Volume,Close\r\n" + "".join(f"2025-03-07,1,{n}\r\n" for n in range(2, 1500))
    )
    (tmp_path / "small.csv").write_text("t,close,volume\n2025-03-07,2,1")

    files = PriceFiles.in_folder(splitting, str(tmp_path))

    lines = records(files.lines())
    assert len(lines) == 1499 and all(
        (row["close"], row["volume"]) == (row["line_number"], 1) for row in lines
    )
    read_task_ids = {
        Path(name).name.split("-")[1] for name in files.records.inputFiles()
    }
    assert len(read_task_ids) >= 6


def test_parses_quoted_newlines_across_splits(splitting, tmp_path):
    field_values = [
        "a",
        "",
        'stray"quote',
        '"x,y"',
        '"two\nlines"',
        '"\n\n,""\n"""',
        '"""\n"',
        '"' + "long\n" * 30 + '"',
    ]
    rows = np.random.default_rng(0).choice(field_values, (200, 3))
    (tmp_path / "a.csv").write_text(
        "h1,h2,h3\n" + "".join(",".join(row) + "\n" for row in rows)
    )
    (tmp_path / "unclosed.csv").write_text(
        't,"the ""last""\nprice",close\n2025-03-06,"oops,1\n2025-03-07,,2\n'
    )

    files = PriceFiles.in_folder(splitting, str(tmp_path))

    fields_expr = (
        f"transform({split_fields('line')}, field -> {unquote('field')}) AS fields"
    )
    parsed_df = files.records.join(
        files.headers.filter("ticker = 'A'"), "file_id"
    ).selectExpr("line_number", fields_expr)
    with open(tmp_path / "a.csv", newline="") as csv_file:
        assert (
            column(parsed_df, "fields", "line_number") == list(csv.reader(csv_file))[1:]
        )
    assert collect_as_dict(files.headers, "ticker", "header")["UNCLOSED"] == [
        "t",
        'the "last"\nprice',
        "close",
    ]
    assert collect_as_dict(
        files.lines().filter("ticker = 'UNCLOSED'"), "line_number", "close"
    ) == {3: 1, 4: 2}


def test_unpack_limits_directory_count_and_preserves_file_ids(spark):
    archive = [(n - 50, f"t{n}", f"t,close\n2025-03-07,{n}") for n in range(100)] + [
        (99, "empty", "")
    ]
    existing_dirs = set(Path(get_shared_folder(spark)).glob("price-files-*"))

    files = PriceFiles.unpack(make_df(spark, PRICE_FILES, archive).repartition(3))

    assert collect_as_dict(files.lines(), "file_id", "close") == {
        n - 50: n for n in range(100)
    }
    assert collect_as_dict(files.headers, "file_id", "ticker") == {
        file_id: ticker.upper() for file_id, ticker, _ in archive
    }
    (output_dir,) = (
        set(Path(get_shared_folder(spark)).glob("price-files-*")) - existing_dirs
    )
    output_files = list(output_dir.rglob("*.txt"))
    assert len(output_files) == 101 and len({file.parent for file in output_files}) <= 8
