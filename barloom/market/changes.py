"""Diff the stored bars against an earlier version of the store.

Vendors correct old bars and purges delete them, so a model or report built last week may depend on prices that no
longer exist. Directories that no job has rewritten are identical in both versions and are skipped, so the cost of the
diff scales with the amount of rewritten data, not the size of the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.functions.columns import comma_join
from barloom.market.instruments import with_ticker
from barloom.schemas import BAR_KEY, BAR_VALUES, INSTRUMENTS, PRICE_DATA
from barloom.sources.warehouse import Warehouse


def compare_bars(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the changed bars with their ``old_`` and ``new_`` values.

    ``change`` is ``inserted``, ``revised`` or ``deleted``. A bar redelivered with the same prices and volume is
    unchanged, but one whose volume became null is revised. Joining on the full bar key spreads a long series across
    all tasks, which avoids skew.
    """
    old_bars, new_bars = (
        bars.selectExpr(*BAR_KEY, f"struct({comma_join(BAR_VALUES)}) AS {side}")
        for bars, side in ((before, "old"), (after, "new"))
    )
    changed_bars = old_bars.join(new_bars, list(BAR_KEY), "full").filter(
        "old IS DISTINCT FROM new"
    )
    return changed_bars.selectExpr(
        *BAR_KEY,
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'revised' END AS change",
        *(
            f"{side}.{column} AS {side}_{column}"
            for column in BAR_VALUES
            for side in ("old", "new")
        ),
    )


def get_changes_since(warehouse: Warehouse, version: int) -> DataFrame:
    """Return the net changes since ``version`` in the format of :func:`compare_bars`, with tickers added.

    Version 0 is the empty store before its first write. Bars of a deleted instrument have a null ticker. The version's
    data directories must not have been expired.
    """
    changed_bars = compare_bars(*warehouse.table(PRICE_DATA).read_rewritten(version))
    return with_ticker(changed_bars, warehouse.read(INSTRUMENTS), "left").select(
        "ticker", *changed_bars.columns
    )
