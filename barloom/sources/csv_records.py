"""Distributed reading of CSV records from files of any size, with per-file line numbers.

Files are read as text lines so that Spark can split large ones across tasks. ``_metadata`` identifies each line's
split, and line numbers are derived from the per-split line counts. Whether a line ends inside a quoted field depends
on all preceding lines, but only through a running parity, so the few files with multiline fields can also be read in
parallel.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.columns import add_columns, aggregate
from barloom.operators.series import SeriesFrame
from barloom.operators.skew import broadcast_if_small
from barloom.session import materialize, materialize_with_metrics

# A field may start with a quoted section, in which commas, newlines and doubled quotes are literal text.
_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_QUOTE}")?[^,\n]*+'
_ENDS_IN_QUOTES = rf'^(?:(?:{_OPEN_QUOTE}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE}\z'


def split_fields(record: str) -> str:
    """Build SQL that splits a record into an array of still-quoted fields. Only records with quotes need the regex."""
    trimmed = rf"rtrim('\r', {record})"
    regex_fields = f"regexp_extract_all(concat({trimmed}, ','), r'({_FIELD}),')"
    return f"""IF(contains({record}, '"'), {regex_fields}, split({trimmed}, ','))"""


def unquote(field: str) -> str:
    inner = f"""regexp_replace({field}, r'(?s)^"(.*)"', '$1')"""
    return f"""IF(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def _ends_in_quotes(line: str) -> str:
    return f"""(contains({line}, '"') AND {line} RLIKE r'{_ENDS_IN_QUOTES}')"""


def read_records(
    spark: SparkSession,
    folder: str,
    pattern: str,
    add_file_ids: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Recursively read the non-empty files under ``folder`` that match ``pattern``, and return ``(files, records)``.

    ``add_file_ids`` takes rows with a file's ``path`` and ``n_bytes`` and adds ``file_id`` and any other file metadata;
    the returned files include those columns. Each record has ``file_id``, its text as ``line``, and the 1-based
    ``line_number`` on which it starts. An unclosed quote is treated as literal text.
    """
    reader = spark.read.schema("value string").options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    # Materialize so that line positions stay stable even if a retried task would split the files differently.
    lines = materialize(
        reader.text(folder, lineSep="\n").selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_size AS n_bytes",
            "_metadata.file_block_start AS _start",
            "monotonically_increasing_id() AS _place",
            "value AS line",
        )
    )
    split_aggs = {
        "_count": "count(*)",
        "_first": "min(_place)",
        "_is_broken": f"bool_or({_ends_in_quotes('line')})",
    }
    splits = add_columns(
        aggregate(lines, ["path", "n_bytes", "_start"], **split_aggs),
        _shift="sum(_count) OVER (PARTITION BY path ORDER BY _start) - _count - _first + 1",
        _is_broken="bool_or(_is_broken) OVER (PARTITION BY path)",
    )
    splits, n_splits, has_multiline = materialize_with_metrics(
        add_file_ids(splits), "count(*)", "bool_or(_is_broken)"
    )
    offsets = broadcast_if_small(
        splits.select("path", "_start", "file_id", "_shift", "_is_broken"), n_splits
    )
    numbered = add_columns(
        lines.join(offsets, ["path", "_start"]), line_number="_place + _shift"
    )
    records = numbered.filter("NOT _is_broken").select("file_id", "line_number", "line")
    if has_multiline:
        records = records.unionByName(
            materialize(
                _merge_multiline_records(
                    numbered.filter("_is_broken").select(*records.columns)
                )
            )
        )
    return splits.filter("_start = 0").drop("_start", "_shift", *split_aggs), records


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each line that ends inside a quoted field with its continuation lines.

    A line either preserves the in-quotes state, toggles it, or sets it unconditionally. The state after a line is
    therefore the last value that was set, inverted once for each toggling line since then.
    """
    opens_quote = _ends_in_quotes("line")
    stays_in_quote = _ends_in_quotes("""concat('"', line)""")
    transitions = add_columns(
        lines,
        date_time="timestamp_seconds(line_number)",
        opens=opens_quote,
        stays_open=stays_in_quote,
    )
    series = SeriesFrame(transitions, ("file_id",), is_costly=True).running_sum(
        flips="int(opens AND NOT stays_open)"
    )
    series = series.fill_forward(
        offset="IF(opens = stays_open, int(opens) + flips, NULL)"
    )
    series = series.fill_backward(
        last_line="IF((coalesce(`offset`, 0) + flips) % 2 = 0, line_number, NULL)"
    )
    return aggregate(
        add_columns(series.result(), last_line="coalesce(last_line, line_number)"),
        ["file_id", "last_line"],
        line_number="min(line_number)",
        line=r"array_join(sort_array(collect_list(struct(line_number, line))).line, '\n')",
    ).drop("last_line")
