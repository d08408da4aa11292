"""Skew detection and salting for keys that are too large for one task.

Group sizes come from a pre-aggregated count over the key columns. When no key is skewed, the plan
stays a plain join or aggregation; otherwise only the skewed keys incur the salting overhead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from barloom.functions.columns import add_columns, aggregate, comma_join
from barloom.session import BROADCAST_ROWS, GROUP_ROWS, materialize_with_metrics

# A group is skewed when it exceeds an eighth of a shuffle partition, with the threshold clamped to these bounds.
MIN_GROUP_ROWS = 32_768
MAX_GROUP_ROWS = 1_048_576
MIN_TASK_ROWS = 2_048
# Maximum number of feature rows that one task can sort or collect in memory.
MAX_TASK_ROWS = 524_288


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a narrow table if ``max_rows``, an upper bound on its row count, is within the broadcast threshold."""
    return broadcast(df) if max_rows <= BROADCAST_ROWS.of(df.sparkSession) else df


@dataclass(frozen=True)
class GroupSizes:
    """The distribution of a table's rows across its keys."""

    keys: tuple[str, ...]
    sizes: DataFrame
    total: int
    largest: int
    limit: int

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], limit: int | None = None
    ) -> GroupSizes:
        """Count the rows per key. Groups with more than ``limit`` rows are considered skewed."""
        return cls.of(aggregate(df, keys, _size="count(*)"), keys, "_size", limit)

    @classmethod
    def of(
        cls,
        counts_df: DataFrame,
        keys: Sequence[str],
        size_col: str,
        limit: int | None = None,
    ) -> GroupSizes:
        """Like :meth:`measure`, from a table that already has each key's row count in ``size_col``."""
        sizes_df = counts_df.selectExpr(*keys, f"{size_col} AS _size")
        ((total, largest),) = sizes_df.selectExpr(
            "coalesce(sum(_size), 0)", "coalesce(max(_size), 0)"
        ).collect()
        target_size = total // (8 * get_shuffle_partitions(sizes_df))
        default_limit = GROUP_ROWS.of(sizes_df.sparkSession) or min(
            max(target_size, MIN_GROUP_ROWS), MAX_GROUP_ROWS
        )
        return cls(
            tuple(keys),
            sizes_df,
            total,
            largest,
            min(limit or default_limit, default_limit),
        )

    @property
    def is_skewed(self) -> bool:
        return self.largest > self.limit

    def repartition(self, df: DataFrame, *keys: str, cost: int = 1) -> DataFrame:
        """Repartition by ``keys``, choosing the partition count from the row count and the relative ``cost`` per row.

        By default Spark coalesces partitions by byte size, which leaves compute-heavy stages with too few tasks.
        """
        # A skewed group splits into a few large chunks, so extra partitions make hash collisions between them rarer.
        target_partitions = get_shuffle_partitions(df) * (4 if self.is_skewed else 1)
        n_partitions = min(target_partitions, self.total * cost // MIN_TASK_ROWS + 1)
        return df.repartition(max(n_partitions, self.total // MAX_TASK_ROWS), *keys)

    @cached_property
    def large(self) -> DataFrame:
        """The keys and ``_size`` of the skewed groups, computed once. There are at most ``total / limit`` of them."""
        return broadcast_if_small(
            *materialize_with_metrics(
                self.sizes.filter(f"_size > {self.limit}"), "count(*)"
            )
        )

    def _with_salt_count(self, df: DataFrame, max_salts: int | None) -> DataFrame:
        if not self.is_skewed:
            return add_columns(df, _salts="1")
        n_salts = f"int(coalesce(ceil(_size / {self.limit}), 1))"
        # Use null-safe equality: an outer join keeps rows with null keys, and those can be skewed too.
        aliases = [f"_large_{key}" for key in self.keys]
        join_condition = " AND ".join(
            f"{key} <=> {alias}" for key, alias in zip(self.keys, aliases)
        )
        joined_df = df.join(
            self.large.toDF(*aliases, "_size"), expr(join_condition), "left"
        )
        return add_columns(
            joined_df, _salts=f"least({n_salts}, {max_salts})" if max_salts else n_salts
        ).drop("_size", *aliases)

    def salt(self, df: DataFrame, salt_by: Sequence[str]) -> DataFrame:
        """Add a ``_salt`` column that spreads each skewed group over ``_salts`` values.

        The salt is a hash of the ``salt_by`` columns, so it is deterministic across task retries.
        """
        return add_columns(
            self._with_salt_count(df, None),
            _salt=f"int(pmod(xxhash64({comma_join(salt_by)}), _salts))",
        )

    def replicate(
        self, lookup_df: DataFrame, max_salts: int | None = None
    ) -> DataFrame:
        """Replicate the rows that match a skewed group once per salt value, up to ``max_salts`` copies."""
        return add_columns(
            self._with_salt_count(lookup_df, max_salts),
            _salt="explode(sequence(0, _salts - 1))",
        )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        salt_by: Sequence[str],
        how: str = "inner",
        strategy: str = "",
    ) -> DataFrame:
        """Join the measured DataFrame to a table with few rows per key, salting skewed groups across tasks."""
        join_keys = list(self.keys)
        if self.is_skewed:
            df = self.salt(df, salt_by)
            lookup_df = self.replicate(lookup_df)
            join_keys = [*join_keys, "_salt"]
        joined_df = df.join(
            lookup_df.hint(strategy) if strategy else lookup_df, join_keys, how
        )
        return joined_df.drop("_salt", "_salts") if self.is_skewed else joined_df


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a table with few rows per key, salting the keys that are skewed in ``df``, which is read twice.

    Spark's built-in skew handling uses compressed byte sizes, so it can miss a long series of very similar rows.
    """
    return GroupSizes.measure(df, on).join(df, lookup_df, salt_by, how)


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    n_keys: int,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a narrow table of at most ``n_keys`` rows, using a broadcast if small and :func:`salted_join` if not."""
    if n_keys <= BROADCAST_ROWS.of(df.sparkSession):
        return df.join(broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, salt_by, how)
