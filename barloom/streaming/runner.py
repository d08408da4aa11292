"""File stream sources and a runner that writes them to warehouse tables.

Spark's checkpoint records the files in each micro-batch, so a restart reprocesses at most the unfinished batch.
Every batch handler merges by key and is therefore idempotent. Together, these give exactly-once semantics.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barloom.session import new_work_folder
from barloom.sources.tables import (
    MISSING_COLUMNS_MESSAGE,
    HAS_MISSING_COLUMN,
    feed_schema,
)
from barloom.sources.warehouse import Warehouse

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class Landing:
    """A landing folder for incoming Parquet files.

    ``every`` is the trigger interval, such as ``"1 minute"``. If it is unset, the job processes the available
    files and stops, and the next run resumes from the checkpoint.
    """

    folder: str
    files_per_batch: int = 1000
    every: str | None = None

    @classmethod
    def replaying(cls, df: DataFrame, n_batches: int = REPLAY_BATCHES) -> Landing:
        """Write ``df`` unchanged to a new landing folder so that it replays in several micro-batches."""
        spark = df.sparkSession
        folder = new_work_folder(spark, "landing")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
            folder
        )
        n_files = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
        return cls(folder, max(math.ceil(n_files / n_batches), 1))

    def stream(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(self.folder)
        )

    def feed(self, spark: SparkSession) -> DataFrame:
        """Stream vendor bars. A file missing a price or volume column fails its batch until the file is fixed."""
        return self.stream(spark, feed_schema()).filter(
            f"IF({HAS_MISSING_COLUMN}, raise_error({MISSING_COLUMNS_MESSAGE}), true)"
        )


def start(
    warehouse: Warehouse,
    name: str,
    landing: Landing,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
) -> StreamingQuery:
    """Start or resume the job ``name``, passing each micro-batch of new or updated rows to ``process_batch``."""
    trigger = (
        {"processingTime": landing.every} if landing.every else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .trigger(**trigger)
        .start()
    )
