"""Collapse exact duplicates so that near-duplicate detection processes each distinct item only once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from barloom.functions.columns import add_columns, aggregate
from barloom.operators.skew import salted_join
from barloom.session import materialize


@dataclass(frozen=True)
class ExactDuplicates:
    """All sketched ``items``, and their ``originals``: the lowest-id item per fingerprint, with its ``n_copies``."""

    items: DataFrame
    originals: DataFrame

    @classmethod
    def find(cls, sketches_df: DataFrame) -> ExactDuplicates:
        """Group rows by ``fingerprint``, which must determine every column but ``id``. Null fingerprints never match."""
        items_df = materialize(sketches_df)
        dependent_aggs = {
            name: f"any_value({name})"
            for name in items_df.drop("id", "fingerprint").columns
        }
        valid_df = items_df.filter("fingerprint IS NOT NULL")
        return cls(
            items_df,
            materialize(
                aggregate(
                    valid_df,
                    ["fingerprint"],
                    id="min(id)",
                    n_copies="count(*)",
                    **dependent_aggs,
                )
            ),
        )

    def inherit(self, results_df: DataFrame) -> DataFrame:
        """Propagate each original's ``n_copies`` and result columns, which must include ``component``, to all items.

        An original missing from ``results_df`` forms a component with only its exact duplicates.
        """
        originals_df = self.originals.select("id", "fingerprint", "n_copies").join(
            results_df, "id", "left"
        )
        clustered_df = originals_df.filter("component IS NOT NULL OR n_copies > 1")
        components_df = add_columns(
            clustered_df, component="coalesce(component, id)"
        ).drop("id")
        joined_df = salted_join(
            self.items, components_df, ["fingerprint"], ["id"], "left"
        )
        return add_columns(
            joined_df,
            component="coalesce(component, id)",
            n_copies="coalesce(n_copies, 1)",
        )
