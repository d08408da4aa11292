"""Readers that load input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barloom.functions.columns import comma_join
from barloom.schemas import BAR_VALUES, FEED_BARS, TableSpec
from barloom.session import apply_runtime_defaults

# With an explicit schema, a column missing from a file is read as null, so an upsert would erase stored values. Feeds
# use this sentinel as the column default to detect that case. It is far outside the range of any valid price or volume.
_MISSING_SENTINEL = "-1.234567E300D"
HAS_MISSING_COLUMN = " OR ".join(f"{name} = {_MISSING_SENTINEL}" for name in BAR_VALUES)
_MISSING_COLUMN_NAMES = comma_join(
    f"IF({name} = {_MISSING_SENTINEL}, '{name}', NULL)" for name in BAR_VALUES
)
MISSING_COLUMNS_MESSAGE = f"concat('The feed file ', _metadata.file_path, ' lacks the columns ', concat_ws(', ', {_MISSING_COLUMN_NAMES}))"


def table_path(folder: str, spec: TableSpec) -> str:
    """Return the path of a table's Parquet file or folder within an input folder."""
    return f"{folder.rstrip('/')}/{spec.name}.parquet"


def read_parquet(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read Parquet files with the declared schema; missing columns are null.

    Also applies the session's runtime defaults, since every job starts here.
    """
    apply_runtime_defaults(spark)
    return spark.read.schema(spec.ddl).parquet(path)


def read_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read one table from a folder of input tables."""
    return read_parquet(spark, table_path(folder, spec), spec)


def require_columns(
    columns: Iterable[str], required: Iterable[str], input_name: str
) -> None:
    """Raise ``ValueError`` if a required column is missing. The check is case-insensitive."""
    available = {name.lower() for name in columns}
    if missing := [name for name in required if name.lower() not in available]:
        raise ValueError(f"{input_name} lacks the columns {missing}")


def feed_schema() -> StructType:
    """Return the feed schema with sentinel defaults for the price and volume columns.

    Rows from a file that is missing one of these columns match :data:`HAS_MISSING_COLUMN`.
    """
    schema = StructType.fromDDL(FEED_BARS.ddl)
    for name in BAR_VALUES:
        schema[name].metadata = {"EXISTS_DEFAULT": _MISSING_SENTINEL}
    return schema


def read_feed(spark: SparkSession, *paths: str) -> DataFrame:
    """Read landed vendor bars, raising ``ValueError`` if any file is missing a price or volume column.

    Files are validated in parallel on the executors, and Parquet statistics let the scan skip most valid ones.
    """
    apply_runtime_defaults(spark)
    invalid_df = (
        spark.read.schema(feed_schema()).parquet(*paths).filter(HAS_MISSING_COLUMN)
    )
    if error_message := invalid_df.selectExpr(
        f"min({MISSING_COLUMNS_MESSAGE})"
    ).first()[0]:
        raise ValueError(error_message)
    require_columns(
        spark.read.parquet(*paths).columns, BAR_VALUES, f"The feed at {paths[0]}"
    )
    return spark.read.schema(FEED_BARS.ddl).parquet(*paths)


def read_landed_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feed from a folder of input tables with :func:`read_feed`."""
    return read_feed(spark, table_path(folder, FEED_BARS))
