"""Running totals within arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.functions.columns import add_columns, aggregate, comma_join
from barloom.operators.skew import MAX_GROUP_ROWS
from barloom.session import materialize

MIN_BUCKET_BITS = 8


def compute_running_totals(
    df: DataFrame, group_col: str, key_cols: Sequence[str], amount_expr: str
) -> tuple[DataFrame, DataFrame]:
    """Compute the running total of ``amount_expr`` within each group, in a deterministic pseudorandom order.

    Returns the rows with ``_before``, the sum over the preceding rows in their group, and each group's ``_total``.
    Rows are ordered by a hash of ``key_cols``. The leading bits of the hash split each group into buckets, so one
    window runs over a bucket's rows and another over a group's bucket sums, but none over all the rows of a group.
    ``group_col`` must not contain nulls.
    """
    bucket_bits = max(MIN_BUCKET_BITS, (df.count() // MAX_GROUP_ROWS).bit_length())
    hashed = add_columns(df, _hash=f"xxhash64({comma_join(key_cols)})")
    bucketed = add_columns(hashed, _bucket=f"shiftright(_hash, {64 - bucket_bits})")
    bucket_sums = materialize(
        aggregate(bucketed, [group_col, "_bucket"], _sum=f"sum({amount_expr})")
    )

    def exclusive_sum_sql(value: str, partition_by: str, order_by: str) -> str:
        return f"sum({value}) OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING) - {value}"

    bucket_offsets = add_columns(
        bucket_sums, _base=exclusive_sum_sql("_sum", group_col, "_bucket")
    ).drop("_sum")
    offset_in_bucket = exclusive_sum_sql(
        amount_expr, f"{group_col}, _bucket", comma_join(["_hash", *key_cols])
    )
    running_totals = add_columns(
        bucketed.join(bucket_offsets, [group_col, "_bucket"]),
        _before=f"_base + {offset_in_bucket}",
    )
    return running_totals.drop("_hash", "_bucket", "_base"), aggregate(
        bucket_sums, [group_col], _total="sum(_sum)"
    )
