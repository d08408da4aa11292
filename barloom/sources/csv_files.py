"""Ingestion of CSV bar exports, where each file holds one ticker and has its own header.

Spark's CSV reader applies one schema to all files by position, so it cannot handle headers that differ. The files are
instead read as raw records, and each record is joined to the column positions from its own file's header.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.columns import add_columns
from barloom.functions.numbers import parse_number
from barloom.functions.times import parse_timestamp
from barloom.operators.skew import broadcast_or_salted_join, get_shuffle_partitions
from barloom.schemas import BAR_VALUES, FILE_BARS, REJECTED_LINES
from barloom.session import (
    materialize,
    materialize_with_metrics,
    new_work_folder,
    run_concurrently,
)
from barloom.sources.csv_records import split_fields, read_records, unquote
from barloom.sources.warehouse import Warehouse

# Approximate maximum number of files per folder in an unpacked archive.
FILES_PER_FOLDER = 10_000


def header_index_sql(name: str) -> str:
    """Build SQL for the first zero-based index of ``name`` in the lower-cased ``header``, or null if absent.

    The timestamp column at index 0 is never matched.
    """
    return f"int(nullif(array_position(transform(slice(header, 2, size(header)), name -> lower(name)), '{name}'), 0))"


@dataclass(frozen=True)
class PriceFiles:
    """A set of CSV price files.

    ``headers`` holds each file's ``file_id``, upper-cased ``ticker`` and ``header`` (the unquoted column names).
    ``records`` holds the non-blank data records as ``file_id``, ``line_number`` and ``line``.
    """

    headers: DataFrame
    n_files: int
    records: DataFrame

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> PriceFiles:
        """Open all ``<TICKER>.csv`` files under ``folder`` recursively. Each ``file_id`` is a hash of the file path."""
        file_name = "url_decode(replace(substring_index(path, '/', -1), '+', '%2B'))"
        id_columns = {
            "file_id": "xxhash64(path)",
            "ticker": f"left({file_name}, length({file_name}) - length('.csv'))",
        }
        return cls._open(
            spark, folder, "*.csv", lambda files: add_columns(files, **id_columns)
        )

    @classmethod
    def unpack(cls, archive: DataFrame) -> PriceFiles:
        """Write each ``csv_text`` in ``archive`` to its own file in the shared folder, and open those files."""
        spark = archive.sparkSession
        n_partitions = get_shuffle_partitions(archive)
        folder = new_work_folder(spark, "price-files")
        bucketed = add_columns(
            archive,
            lot=f"pmod(xxhash64(file_id), {max(n_partitions, archive.count() // FILES_PER_FOLDER)})",
        )
        ordered = (
            bucketed.repartition(n_partitions, "lot")
            .sortWithinPartitions("lot", "file_id")
            .select("lot", "csv_text")
        )
        ordered.write.option("maxRecordsPerFile", 1).partitionBy("lot").text(folder)

        # Spark adds a counter to each file name that follows the row order within the partition folder.
        counter = "row_number() OVER (PARTITION BY lot ORDER BY file_id) - 1 AS counter"
        manifest = bucketed.selectExpr(
            "lot", "file_id", "ticker", "octet_length(csv_text) + 1 AS n_written"
        )
        path_regex = r"r'lot=(\d+)/[^/]*\.c(\d+)\.txt$'"

        def add_file_ids(files: DataFrame) -> DataFrame:
            join_keys = {
                key: f"bigint(regexp_extract(path, {path_regex}, {n}))"
                for n, key in enumerate(["lot", "counter"], 1)
            }
            joined = add_columns(files, **join_keys).join(
                manifest.selectExpr("*", counter), list(join_keys), "left"
            )
            return add_columns(
                joined,
                file_id="IF(n_bytes = n_written, file_id, raise_error('Unexpected ' || path))",
            )

        return cls._open(spark, folder, "*.txt", add_file_ids)

    @classmethod
    def _open(
        cls,
        spark: SparkSession,
        folder: str,
        pattern: str,
        add_file_ids: Callable[[DataFrame], DataFrame],
    ) -> PriceFiles:
        files, records = read_records(spark, folder, pattern, add_file_ids)
        header = (
            f"transform({split_fields('line')}, name -> {unquote('name')}) AS header"
        )
        headers = files.join(records.filter("line_number = 1"), "file_id")
        headers = materialize_with_metrics(
            headers.selectExpr("file_id", "upper(ticker) AS ticker", header), "count(*)"
        )
        return cls(*headers, records.filter(r"line_number > 1 AND line RLIKE r'\S'"))

    def lines(self) -> DataFrame:
        """Return the records with their ``ticker``, parsed ``date_time`` and OHLCV values.

        The timestamp is the first field, and is null if it cannot be parsed. Values are looked up by header name,
        ignoring case; missing fields and anything other than finite numbers become null.
        """
        column_indexes = self.headers.selectExpr(
            "file_id",
            "ticker",
            *(f"{header_index_sql(name)} AS {name}" for name in BAR_VALUES),
        )
        joined = broadcast_or_salted_join(
            self.records, column_indexes, self.n_files, ["file_id"], ["line_number"]
        )
        raw_values = add_columns(
            _parse_records(joined),
            **{name: unquote(f"get(fields, {name})") for name in BAR_VALUES},
        )
        value_exprs = (f"{parse_number(name)} AS {name}" for name in BAR_VALUES)
        return raw_values.selectExpr(
            "file_id", "ticker", "line_number", "line", "date_time", *value_exprs
        )

    def numbers(self) -> DataFrame:
        """Return the records with their ``date_time`` and a ``numbers`` array of all parsed fields in column order."""
        unquoted = f"transform(fields, field -> {unquote('field')})"
        numbers = f"transform({unquoted}, text -> {parse_number('text')}) AS numbers"
        return _parse_records(self.records).selectExpr(
            "file_id", "line_number", "date_time", numbers
        )


def _parse_records(records: DataFrame) -> DataFrame:
    tokenized = add_columns(
        add_columns(records, fields=split_fields("line")), time=unquote("fields[0]")
    )
    return add_columns(tokenized, date_time=parse_timestamp("time"))


def load_price_files(warehouse: Warehouse, files: PriceFiles) -> DataFrame:
    """Write the files' bars, oldest first within each file, and quarantine lines with an unparseable timestamp."""
    lines = materialize(
        add_columns(files.lines(), line="IF(date_time IS NULL, line, NULL)")
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(REJECTED_LINES).replace(
            lines.filter("date_time IS NULL")
        ),
        lambda: warehouse.table(FILE_BARS).replace(
            lines.filter("date_time IS NOT NULL")
        ),
    )
    return warehouse.read(FILE_BARS)
