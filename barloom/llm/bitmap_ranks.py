"""Rank each group's ids in ascending order without sorting them, using rank queries on compressed bitmaps.

As in Roaring bitmaps (Chambi et al., 2016), ids are bucketed into containers by their high bits, and only non-empty
containers are stored. A container covers 64 words of 64 bits and stores only the non-zero words; its summary bitmap
marks which are present. Popcount directories (Jacobson, 1989) record how many ids precede each container and each of
its words, so a rank query takes two lookups and two popcounts. Large groups are split across many containers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from barloom.functions.columns import add_columns, aggregate
from barloom.operators.skew import salted_join
from barloom.session import materialize_with_metrics

# Each directory page aggregates at most 2**PAGE_BITS entries. Wider id ranges require more levels of pages.
PAGE_BITS = 16

_WORD = "shiftright(_id, 6)"
_CONTAINER = "shiftright(_id, 12)"
_CONTAINER_KEY = ["_group", "_container"]


def _bit_mask(number: str) -> str:
    return f"shiftleft(1L, int({number} & 63))"


def _count_bits_below(word: str, number: str) -> str:
    return f"bit_count({word} & ~shiftleft(-1L, int({number} & 63)))"


def _set_bit_positions(word: str) -> str:
    return f"filter(sequence(0, 63), place -> bit_get({word}, place) = 1)"


@dataclass(frozen=True)
class RankIndex:
    """Per-group bitmap index. Each container also stores ``_base`` (preceding id count) and ``_total`` (group size)."""

    containers: DataFrame

    @classmethod
    def build(cls, members: DataFrame) -> tuple[RankIndex, int]:
        """Index non-null ``_group`` and 64-bit ``_id`` pairs. Return the index and the size of the largest group.

        Each task sets the bits for its own rows, and the partial words are merged after the shuffle. Duplicate ids
        are counted once.
        """
        bucketed_df = add_columns(members, _container=_CONTAINER, _word=_WORD)
        words_df = aggregate(
            bucketed_df, [*_CONTAINER_KEY, "_word"], _bits=f"bit_or({_bit_mask('_id')})"
        )
        bitmaps_df = aggregate(
            words_df,
            _CONTAINER_KEY,
            _summary=f"bit_or({_bit_mask('_word')})",
            _words="sort_array(collect_list(struct(_word, _bits)))._bits",
            _count="sum(bit_count(_bits))",
        )
        prefix_sum_step = "(counts, word) -> concat(counts, array(element_at(counts, -1) + bit_count(word)))"
        directory_df, span = materialize_with_metrics(
            add_columns(
                bitmaps_df, _directory=f"aggregate(_words, array(0), {prefix_sum_step})"
            ),
            "coalesce(max(_container) - min(_container), 0)",
        )
        containers, max_group_size = materialize_with_metrics(
            _with_base_ranks(directory_df, span).drop("_count"), "max(_total)"
        )
        return cls(containers), max_group_size or 0

    def rank(self, rows: DataFrame) -> DataFrame:
        """Add ``_rank`` (the number of smaller ids in the row's group) and ``_total``. Unindexed ids get a null rank."""
        bucketed_df = add_columns(rows, _container=_CONTAINER)
        joined_df = salted_join(
            bucketed_df, self.containers, _CONTAINER_KEY, rows.columns, "left"
        )
        word_index = _count_bits_below("_summary", _WORD)
        word = f"IF((_summary & {_bit_mask(_WORD)}) = 0, 0L, get(_words, {word_index}))"
        rank = (
            f"_base + get(_directory, {word_index}) + {_count_bits_below(word, '_id')}"
        )
        return joined_df.selectExpr(
            *rows.columns,
            f"IF(({word} & {_bit_mask('_id')}) != 0, {rank}, NULL) AS _rank",
            "_total",
        )

    def members(self) -> DataFrame:
        """Return every ``_group`` and ``_id`` with its ``_rank``, decoded from the bitmaps without a shuffle."""
        words_df = self.containers.selectExpr(
            "*", f"posexplode({_set_bit_positions('_summary')}) AS (_place, _word)"
        ).selectExpr(
            "_group",
            "shiftleft(_container, 12) + _word * 64 AS _id",
            "_base + _directory[_place] AS _rank",
            "_words[_place] AS _bits",
        )
        ids_df = words_df.selectExpr(
            "_group",
            "_id",
            "_rank",
            f"posexplode({_set_bit_positions('_bits')}) AS (_place, _bit)",
        )
        return ids_df.selectExpr(
            "_group", "_id + _bit AS _id", "_rank + _place AS _rank"
        )


def _with_base_ranks(entries_df: DataFrame, span: int) -> DataFrame:
    """Add ``_base`` and ``_total`` to directory entries whose ``_container`` numbers differ by at most ``span``."""

    def exclusive_prefix_sum(partition_by: str) -> str:
        return f"sum(_count) OVER (PARTITION BY {partition_by} ORDER BY _container ROWS UNBOUNDED PRECEDING) - _count"

    if span <= 1 << PAGE_BITS:
        return add_columns(
            entries_df,
            _base=exclusive_prefix_sum("_group"),
            _total="sum(_count) OVER (PARTITION BY _group)",
        )
    paged_df = add_columns(entries_df, _page=f"shiftright(_container, {PAGE_BITS})")
    page_counts_df = aggregate(
        add_columns(paged_df, _container="_page"), _CONTAINER_KEY, _count="sum(_count)"
    )
    page_offsets_df = _with_base_ranks(
        page_counts_df, (span >> PAGE_BITS) + 1
    ).selectExpr("_group", "_container AS _page", "_base", "_total")
    ranked_df = add_columns(
        paged_df.join(page_offsets_df, ["_group", "_page"]),
        _base=f"_base + {exclusive_prefix_sum('_group, _page')}",
    )
    return ranked_df.drop("_page")
