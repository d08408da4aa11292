"""Incrementally ingest the vendor feed into a typed table with the store's layout, so reads can skip unneeded rows.

Vendor files have string timestamps and mixed-case tickers, which prevents data skipping. Each file is therefore
ingested once: its rows are parsed into ``landed_bars``, and the file is recorded in the ``landed_files`` ingestion log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.market.feed import filter_keyed_rows
from barloom.schemas import LANDED_BARS, LANDED_FILES
from barloom.session import materialize
from barloom.sources.tables import read_feed
from barloom.sources.warehouse import Table, Warehouse

# The batch size bounds both the number of paths collected to the driver and the work lost on failure.
FILES_PER_BATCH = 20_000


def land_feed(warehouse: Warehouse, feed_path: str) -> DataFrame:
    """Run :func:`ingest_feed_files` on ``feed_path`` and return all rows ingested so far, as a feed."""
    return ingest_feed_files(warehouse, feed_path).read()


def ingest_feed_files(warehouse: Warehouse, feed_path: str) -> Table:
    """Ingest the new or modified files at ``feed_path``. Returns the landed bars table without reading it.

    Rows without a ticker, an interval or a parseable timestamp belong to no series and are dropped; all others are
    kept, valid or not. Ingestion is at-least-once: rows are written before the ingestion log, so a failure in between
    ingests them twice, which downstream jobs tolerate. A batch is rejected if any file lacks a price or volume column.
    """
    spark = warehouse.spark
    bars_table = warehouse.table(LANDED_BARS)
    ingestion_log = warehouse.table(LANDED_FILES)
    listing = spark.read.format("binaryFile").load(feed_path, recursiveFileLookup=True)
    files = listing.selectExpr(
        "path", "length AS n_bytes", "modificationTime AS modified_at"
    )
    while True:
        batch = materialize(
            files.join(ingestion_log.read(), list(LANDED_FILES.key), "left_anti").limit(
                FILES_PER_BATCH
            )
        )
        if paths := [row.path for row in batch.select("path").collect()]:
            bars_table.append(filter_keyed_rows(read_feed(spark, *paths)))
            ingestion_log.append(batch)
        if len(paths) < FILES_PER_BATCH:
            return bars_table
