"""Keyed, partitioned Parquet tables with atomic, copy-on-write updates.

Parquet has no ``MERGE``, so a merge is an anti-join and a union over the affected partitions. These are written
to a new table version, along with a manifest of the live partition folders. The live folders are plain Parquet
and contain exactly the table's rows. Readers get snapshot isolation and merges are idempotent, which makes every
job safe to rerun. This module never removes old versions.

Bar tables are partitioned by period and by a hash bucket of the instrument, so the cost of a merge scales with the
instruments and time range it affects. The bucket count is stored with the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from barloom.functions.columns import (
    add_columns,
    aggregate,
    comma_join,
    literal,
    string_literals,
)
from barloom.functions.intervals import STEP_SECONDS, partition_prefix
from barloom.functions.times import utc_midnight, utc_date
from barloom.operators.pruning import prune_partition_folders
from barloom.operators.ranking import add_global_row_number
from barloom.operators.skew import (
    MAX_TASK_ROWS,
    broadcast_if_small,
    get_shuffle_partitions,
)
from barloom.schemas import BUCKET, MAX_BUCKETS, PARTITION, TableSpec
from barloom.session import (
    BROADCAST_ROWS,
    BUCKETS,
    apply_runtime_defaults,
    materialize_with_metrics,
    new_work_folder,
)
from barloom.sources.files import (
    VersionedFolder,
    exists,
    glob_relative_paths,
    read_lines,
    version_number,
    write_lines,
)
from barloom.sources.tables import read_parquet, table_path

# Each bucket is written by one task per time slice of this many bars, so a long series is spread over many files.
SLICE_BARS = 4096
# To avoid small files, skip time slicing for periods that hold less than this fraction of a task's rows.
_SPARSE_FRACTION = 0.25

_MANIFEST_FILE = "_LIVE"
_BUCKET_COUNT_FILE = "_BUCKETS"
_PARTITION_COLUMN_TYPES = {PARTITION: "string", BUCKET: "int"}
_LOCKS: dict[str, RLock] = {}


@dataclass(frozen=True)
class _Layout:
    """A table's live partition ``folders`` (``None`` if it was never written) and its bucket count."""

    folders: Sequence[str] | None
    n_buckets: int

    def __post_init__(self) -> None:
        if self.n_buckets < 1 or MAX_BUCKETS % self.n_buckets:
            raise ValueError(
                f"The number of buckets must be a power of two up to {MAX_BUCKETS}, not {self.n_buckets}"
            )

    def only(self, folders: Sequence[str] | None) -> _Layout:
        return _Layout(folders, self.n_buckets)

    def named(self, partition_paths: str) -> _Layout:
        """Select the folders, from any version, that match the space-separated ``partition_paths``."""
        selected = set(partition_paths.split(" "))
        return self.only(
            self.folders
            and [
                folder
                for folder in self.folders
                if folder.partition("/")[2] in selected
            ]
        )

    def of_interval(self, interval: str, latest_only: bool) -> _Layout:
        """Select the folders for a bar interval, optionally only those of its latest period."""
        periods = {folder.split("/")[1] for folder in self.folders or []}
        matching = sorted(
            period
            for period in periods
            if period.startswith(f"{PARTITION}={partition_prefix(interval)}")
        )
        selected = set(matching[-1:] if latest_only else matching)
        return self.only(
            self.folders
            and [folder for folder in self.folders if folder.split("/")[1] in selected]
        )

    def without(self, other: _Layout) -> _Layout:
        return self.only(
            self.folders and sorted(set(self.folders) - set(other.folders or []))
        )


@dataclass(frozen=True)
class Table:
    """A versioned table that reads from its latest version, or from the ``seed`` files until it is first written."""

    spark: SparkSession
    spec: TableSpec
    path: str
    seed: str | None = None

    @property
    def lock(self) -> RLock:
        """The lock that serializes writes to this table across the threads of one job."""
        return _LOCKS.setdefault(self.path, RLock())

    def is_written(self) -> bool:
        return self._versions.latest() is not None

    def version(self) -> int:
        """Return the latest version number, which increases with every commit, or 0 if the table was never written."""
        return version_number(latest) if (latest := self._versions.latest()) else 0

    def live_folders(self) -> Sequence[str] | None:
        """Return the live partition folders, relative to ``path``, or ``None`` if the table was never written."""
        return self._layout().folders

    def read(self) -> DataFrame:
        """Read the current snapshot, including its partition columns. Later writes do not affect the result."""
        return self._read(self._layout())

    def read_for(self, ranges_df: DataFrame) -> DataFrame:
        """Like :meth:`read`, but prune a bar table to the partitions that overlap ``ranges_df``.

        A filter on the full table would skip the same files, but only after Spark has listed all of them. Other bars
        in those partitions are not filtered out. See :func:`prune_partition_folders` for the columns of ``ranges_df``.
        """
        if (layout := self._layout()).folders:
            layout = layout.only(
                prune_partition_folders(
                    ranges_df, layout.folders, self.spec, layout.n_buckets
                )
            )
        return self._read(layout)

    def read_interval(self, interval: str, latest_only: bool = False) -> DataFrame:
        """Read the bars of one interval from its partitions. With ``latest_only``, read only its latest period."""
        bars_df = self._read(self._layout().of_interval(interval, latest_only))
        return bars_df.filter(f"bar_interval = {literal(interval)}")

    def read_rewritten(self, since: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows at version ``since`` and at the latest version, excluding the folders common to both."""
        if not 0 <= since <= (latest_version := self.version()):
            raise ValueError(
                f"The table {self.spec.name} has the versions 0 to {latest_version}, not {since}"
            )
        old_layout = self._layout(since)
        new_layout = self._layout(latest_version)
        if since and old_layout.folders is None:
            raise ValueError(
                f"Version {since} of the table {self.spec.name} has been expired, or was never completed"
            )
        return self._read(old_layout.without(new_layout)), self._read(
            new_layout.without(old_layout)
        )

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table.

        The key must be a single numeric column. Files outside the key range of ``rows`` are skipped.
        """
        if not self.is_written() and not self._has_seed():
            return rows
        (key,) = self.spec.key
        min_key, max_key = rows.selectExpr(
            f"coalesce(min({key}), 0)", f"coalesce(max({key}), 0)"
        ).first()
        return rows.join(
            self.read().filter(f"{key} BETWEEN {min_key} AND {max_key}"),
            key,
            "left_anti",
        )

    def replace(
        self, rows: DataFrame, n_buckets: int | None = None, n_rows: int = 0
    ) -> None:
        """Overwrite the table with ``rows``, optionally changing the bucket count.

        Pass an estimated ``n_rows`` to increase write parallelism for a large table.
        """
        with self.lock:
            self._write(
                rows, _Layout([], n_buckets or self._layout().n_buckets), n_rows
            )

    def rewrite(
        self, keys_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions that ``keys_df`` maps to with the result of applying ``transform`` to their rows.

        Unlike :meth:`merge`, this computes the new rows once and writes them directly to the table.
        """
        with self.lock:
            layout = self._layout()
            ((n_keys, partition_paths),) = keys_df.selectExpr(
                *self._footprint(layout)
            ).collect()
            if n_keys:
                existing_df = self.conform(
                    self._read(affected := layout.named(partition_paths))
                )
                self._write(
                    transform(existing_df),
                    layout.without(affected),
                    max(existing_df.count(), n_keys),
                )

    def merge(
        self,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
        is_cheap: bool = False,
    ) -> int:
        """Delete the keys in ``deletes``, then apply ``upserts``, in a single commit. Upsert keys must be unique.

        Only partitions with a changed key are rewritten, except that the first merge also partitions the seed data.
        The changes are materialized first unless ``is_cheap`` marks them as cheap to recompute. Returns the number
        of input rows.
        """
        inputs = [
            (upserts, "false"),
            (deletes.select(*self.spec.key) if deletes is not None else None, "true"),
        ]
        flagged_dfs = [
            add_columns(self.conform(df), _deleted=flag)
            for df, flag in inputs
            if df is not None
        ]
        changes_df = reduce(DataFrame.unionByName, flagged_dfs)
        with self.lock:
            layout = self._layout()
            if is_cheap:
                ((n_changes, partition_paths),) = changes_df.selectExpr(
                    *self._footprint(layout)
                ).collect()
            else:
                changes_df, n_changes, partition_paths = materialize_with_metrics(
                    changes_df, *self._footprint(layout)
                )
            if layout.folders is not None and not n_changes:
                return 0
            affected = layout.named(partition_paths)
            existing_df = self._read(affected)
            retained = layout.without(affected)
            n_rows, large_periods = (
                self._crowded_periods(existing_df, changes_df)
                if self.spec.bucket_by
                else (0, None)
            )
            if self.spec.bucket_by and n_changes > BROADCAST_ROWS.of(self.spark):
                self._write(existing_df, retained, n_rows, changes_df, large_periods)
            else:
                keys_df = broadcast_if_small(
                    changes_df.select(*self.spec.key), n_changes
                )
                unchanged_df = self.conform(
                    existing_df.join(keys_df, list(self.spec.key), "left_anti")
                )
                self._write(
                    unchanged_df.union(self.conform(changes_df.filter("NOT _deleted"))),
                    retained,
                    n_rows,
                    None,
                    large_periods,
                )
        return n_changes

    def upsert(self, rows: DataFrame) -> int:
        """Like :meth:`merge`, but skip rows that are already stored unchanged. ``rows`` should be cheap to recompute.

        Only partitions with a changed value are rewritten. If nothing changes, no new version is committed.
        """
        key = list(self.spec.key)
        rows = self.conform(rows)
        with self.lock:
            if not (layout := self._layout()).folders:
                return self.merge(rows, is_cheap=True)
            ((n_rows, partition_paths),) = rows.selectExpr(
                *self._footprint(layout)
            ).collect()
            if n_rows:
                existing_df = self._read(layout.named(partition_paths))
                matched_df = existing_df.join(
                    broadcast_if_small(rows.select(*key), n_rows), key, "left_semi"
                )
                self.merge(rows.subtract(self.conform(matched_df)))
        return n_rows

    def append(self, rows: DataFrame) -> None:
        """Append rows without rewriting existing partitions. Their keys must be new."""
        with self.lock:
            if (layout := self._layout()).folders is None and self._has_seed():
                rows = self.conform(rows).union(self.read())
            self._write(rows, layout)

    def append_with_ids(self, rows: DataFrame, order_by: list[str]) -> Column:
        """Append rows with sequential ``id`` values above the current maximum. Return a predicate that selects them."""
        with self.lock:
            max_id = self.read().selectExpr("greatest(max(id), 0)").scalar()
            rows, n_rows = materialize_with_metrics(rows, "count(*)")
            if n_rows or not self.is_written():
                self.append(
                    add_global_row_number(rows, order_by, "id", n_rows).withColumn(
                        "id", col("id") + max_id
                    )
                )
        return col("id") > max_id

    def compact(self, n_buckets: int | None = None) -> None:
        """Rewrite all rows into a single version, after which every older version can be expired."""
        with self.lock:
            self.replace(self.read(), n_buckets)

    def buckets_for(self, rows_per_bucket: int) -> int:
        """Return the smallest bucket count at which the largest period averages at most ``rows_per_bucket``.

        Updating a single bar then rewrites about that many rows. Only the key columns are read.
        """
        if rows_per_bucket < 1 or not self.spec.bucket_by:
            raise ValueError(
                "Only a table of bars has buckets, and a folder must hold at least one row"
            )
        counts_df = aggregate(
            add_columns(self.read(), _period=self.spec.partition),
            ["_period"],
            n_rows="count(*)",
        )
        ((min_buckets,),) = counts_df.selectExpr(
            f"coalesce(ceil(max(n_rows) / {rows_per_bucket}), 1)"
        ).collect()
        return min(1 << (min_buckets - 1).bit_length(), MAX_BUCKETS)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Project and cast ``rows`` to the table schema, filling missing columns with nulls."""
        input_cols = set(rows.columns)
        return rows.selectExpr(
            *(
                f"CAST({field.name if field.name in input_cols else 'NULL'} AS {field.dataType.simpleString()}) "
                f"AS {field.name}"
                for field in StructType.fromDDL(self.spec.ddl)
            )
        )

    @property
    def _versions(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path)

    def _has_seed(self) -> bool:
        return self.seed is not None and exists(self.spark, self.seed)

    def _footprint(self, layout: _Layout) -> tuple[str, str]:
        """Return SQL aggregates for the row count and, if the table has live folders, the affected partition paths."""
        segments = (
            f"concat('{name}=', {expr})"
            for name, expr in self.spec.folders(layout.n_buckets).items()
        )
        paths_expr = f"array_join(collect_set(concat_ws({comma_join([repr('/'), *segments])})), ' ')"
        return "count(*)", paths_expr if layout.folders else "''"

    def _crowded_periods(self, *dfs: DataFrame) -> tuple[int, list[str]]:
        """Return the total bar count and the periods too large to write with one task per bucket.

        Bars are pre-aggregated by day, which is much cheaper than computing the period of every bar.
        """
        day_dfs = (
            df.selectExpr("bar_interval", f"{utc_date('date_time')} AS day")
            for df in dfs
        )
        daily_counts_df = aggregate(
            reduce(DataFrame.union, day_dfs), ["bar_interval", "day"], n="count(*)"
        )
        periods_df = add_columns(
            add_columns(daily_counts_df, date_time=utc_midnight("day")),
            period=self.spec.partition,
        )
        counts = dict(aggregate(periods_df, ["period"], n="sum(n)").collect())
        rows_per_task = min(
            sum(counts.values()) / get_shuffle_partitions(periods_df), MAX_TASK_ROWS
        )
        return sum(counts.values()), sorted(
            period
            for period, n in counts.items()
            if period and n > _SPARSE_FRACTION * rows_per_task
        )

    def _layout(self, version: int | None = None) -> _Layout:
        if not (latest := self._versions.latest(version)):
            return _Layout(None, BUCKETS.of(self.spark))
        (n_buckets,) = (
            read_lines(self.spark, f"{latest}/{_BUCKET_COUNT_FILE}")
            if self.spec.bucket_by
            else [1]
        )
        return _Layout(
            read_lines(self.spark, f"{latest}/{_MANIFEST_FILE}"), int(n_buckets)
        )

    def _read(self, layout: _Layout) -> DataFrame:
        if layout.folders is None and self._has_seed():
            return read_parquet(self.spark, self.seed, self.spec)
        if not layout.folders:
            return self.conform(self.spark.range(0).select())
        apply_runtime_defaults(self.spark)
        partition_fields = (
            f"{name} {_PARTITION_COLUMN_TYPES[name]}"
            for name in self.spec.folders(layout.n_buckets)
        )
        schema = comma_join([self.spec.ddl, "version string", *partition_fields])
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(
            *(f"{self.path}/{folder}" for folder in layout.folders)
        ).drop("version")
        if self.spec.bucket_by:
            # Attach the bucketing spec so downstream code can compute the bucket of a key.
            return df.withMetadata(
                BUCKET, {"by": self.spec.bucket_by, "count": layout.n_buckets}
            )
        return df

    def _write(
        self,
        rows: DataFrame,
        retained: _Layout,
        n_rows: int = 0,
        changes_df: DataFrame | None = None,
        large_periods: Sequence[str] | None = None,
    ) -> None:
        """Commit a version made up of ``rows`` (about ``n_rows``) and the ``retained`` folders of earlier versions.

        For bar tables, ``changes_df`` is applied within the repartitioning shuffle, which avoids a join.
        If ``large_periods`` is given, all other periods are written with one file per bucket.
        """
        apply_runtime_defaults(self.spark)
        partition_cols = self.spec.folders(retained.n_buckets)
        n_tasks = max(get_shuffle_partitions(rows), n_rows // MAX_TASK_ROWS)
        rows = self.conform(rows)
        rows = add_columns(
            (
                rows
                if changes_df is None
                else rows.unionByName(changes_df, allowMissingColumns=True)
            ),
            **partition_cols,
        )
        if self.spec.bucket_by:
            time_slice = (
                f"floor(unix_seconds(date_time) / ({STEP_SECONDS} * {SLICE_BARS}))"
            )
            if large_periods is not None:
                time_slice = f"IF({PARTITION} IN ({string_literals(large_periods) or 'NULL'}), {time_slice}, 0)"
            # Assign a period's buckets to consecutive tasks so that the largest period does not cause task skew.
            task_id = (
                f"int(pmod({time_slice} + hash({PARTITION}) + {BUCKET}, {n_tasks}))"
            )
            rows = add_columns(rows, _task=task_id).repartitionById(n_tasks, "_task")
            rows = (
                rows
                if changes_df is None
                else _apply_changes(rows, [*partition_cols, *self.spec.key, "_task"])
            ).drop("_task")
        elif partition_cols:
            rows = rows.repartitionByRange(n_tasks, *partition_cols, *self.spec.key)

        def write_version(path: str) -> None:
            rows.sortWithinPartitions(*partition_cols, *self.spec.key).write.parquet(
                path, partitionBy=list(partition_cols)
            )
            pattern = "/".join(
                [path.split("/")[-1], *(f"{name}=*" for name in partition_cols)]
            )
            new_folders = glob_relative_paths(self.spark, self.path, pattern)
            write_lines(
                self.spark,
                f"{path}/{_MANIFEST_FILE}",
                [*(retained.folders or []), *new_folders],
            )
            if self.spec.bucket_by:
                write_lines(
                    self.spark,
                    f"{path}/{_BUCKET_COUNT_FILE}",
                    [str(retained.n_buckets)],
                )

        self._versions.add(write_version)


def _apply_changes(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Resolve a union of changes and existing rows, keeping the upserts and the rows with no change for their key.

    Existing rows are identified by a null ``_deleted``.
    """
    has_change = f"count(_deleted) OVER (PARTITION BY {comma_join(key_cols)}) > 0"
    flagged_df = add_columns(
        rows,
        _is_named=" AND ".join(
            [has_change, *(f"{name} IS NOT NULL" for name in key_cols)]
        ),
    )
    return flagged_df.filter("NOT coalesce(_deleted, _is_named)").drop(
        "_deleted", "_is_named"
    )


@dataclass(frozen=True)
class Warehouse:
    """The tables and exports under one root path. A table that was never written reads from the ``seed`` folder."""

    spark: SparkSession
    root: str
    seed: str | None = None

    @classmethod
    def empty(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared folder."""
        return cls(spark, new_work_folder(spark, "warehouse"))

    @classmethod
    def working_copy(cls, spark: SparkSession, seed: str) -> Warehouse:
        """Create a warehouse in the shared folder, seeded from input tables that it never modifies."""
        if not exists(spark, seed):
            raise FileNotFoundError(f"No input tables at {seed}")
        return cls(spark, new_work_folder(spark, "warehouse"), seed)

    def table(self, spec: TableSpec) -> Table:
        return Table(
            self.spark,
            spec,
            f"{self.root}/{spec.name}",
            table_path(self.seed, spec) if self.seed else None,
        )

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def new_model_folder(self) -> str:
        """Return a unique path for an MLlib model's files, which must be retained as long as its version exists."""
        return f"{self.root}/pipelines/{uuid.uuid4().hex}"

    def export(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/exports/{name}")

    def export_csv(self, name: str, rows: DataFrame) -> str:
        """Write ``rows`` as CSV files with a header to a new export version and return its path."""
        return self.export(name).add(
            rows.write.options(header=True, timeZone="UTC").csv
        )
