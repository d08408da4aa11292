"""Near-duplicate detection with b-bit MinHash (Li and König, 2010).

1. A single pass computes each text's LSH band keys and a signature that packs the two low bits of each of 256 MinHash
   values. Documents with identical shingle sets are handled separately as exact duplicates.
2. Documents that share a band key are candidate pairs. Their similarity is estimated from the number of differing
   signature values, corrected for chance collisions in the low bits, which filters out most candidates.
3. The remaining pairs are verified on their full shingle sets, so there are no false positives.

Cost is linear in the size of a duplicate cluster: each document is first compared only with the most similar of its
buckets' pivots (smallest IDs), which is enough to connect a cluster of close duplicates. Only buckets that still span
several connected components are then searched exhaustively, in bounded tiles and only across components. That search
prunes documents and pairs with too many unique shingles to reach the threshold, which eliminates buckets whose
documents only share a passage.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col

from barloom.functions.columns import add_columns, aggregate
from barloom.llm import tiles
from barloom.llm.arrays import (
    TextSegments,
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    splitmix64,
    span_indices,
    make_text_udf,
)
from barloom.llm.copies import ExactDuplicates
from barloom.llm.graph import connected_components
from barloom.llm.tables import deduplicate_by_id
from barloom.operators.skew import GroupSizes, broadcast_if_small
from barloom.session import Setting, materialize, materialize_with_metrics

NUM_HASHES = 256
LOW_BITS = 2
RANDOM_MATCH_PROBABILITY = 2.0**-LOW_BITS
# Selects the lowest bit of each MinHash value packed into a 64-bit signature word.
_FIELD_LOW_BIT_MASK = 0x5555555555555555
_HASHES_PER_WORD = 64 // LOW_BITS

# Maximum probability that a pair exactly at the threshold shares no band. It is far lower for more similar pairs.
MISS_PROBABILITY = 1e-5
# A pair goes on to exact verification unless its estimate is this many standard deviations below the threshold.
MARGIN_NUM_STD = 5

# Target number of documents per block of a bucket. Blocks hold fewer if documents exceed ``_TYPICAL_SHINGLE_COUNT``.
DOCUMENTS_PER_BLOCK = Setting("spark.barloom.llm.blockDocuments", 512)
_TYPICAL_SHINGLE_COUNT = 2048

_SKETCH_SCHEMA = "n_shingles bigint, fingerprint binary, bands array<bigint>, signature array<bigint>"

ArrayOrColumn = np.ndarray | Column


@dataclass(frozen=True)
class MinHash:
    """MinHash settings. Texts are near duplicates if their word shingle sets have Jaccard similarity >= ``threshold``.

    Words are compared after ASCII lowercasing. A text shorter than ``shingle_words`` is treated as a single shingle.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0.05 <= self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie between 0.05 and 1"
            )

    @property
    def band_rows(self) -> int:
        """The largest number of rows per LSH band that keeps the false negative rate below :data:`MISS_PROBABILITY`."""
        return max(
            rows
            for rows in range(1, 33)
            if (1 - self.threshold**rows) ** (NUM_HASHES // rows) < MISS_PROBABILITY
        )

    def is_plausible(self, n_differing: ArrayOrColumn) -> ArrayOrColumn:
        """Return whether two signatures that differ in ``n_differing`` values could belong to near duplicates."""
        estimate = (1 - n_differing / NUM_HASHES - RANDOM_MATCH_PROBABILITY) / (
            1 - RANDOM_MATCH_PROBABILITY
        )
        match_probability = (
            RANDOM_MATCH_PROBABILITY + (1 - RANDOM_MATCH_PROBABILITY) * self.threshold
        )
        std_dev = sqrt(match_probability * (1 - match_probability) / NUM_HASHES) / (
            1 - RANDOM_MATCH_PROBABILITY
        )
        return estimate >= self.threshold - MARGIN_NUM_STD * std_dev

    def is_similar(
        self, n_shared: ArrayOrColumn, size: ArrayOrColumn, other_size: ArrayOrColumn
    ) -> ArrayOrColumn:
        """Return whether the exact Jaccard similarity meets the threshold, using integer arithmetic."""
        min_similarity = Fraction(self.threshold).limit_denominator(1_000_000)
        return (
            n_shared * min_similarity.denominator
            >= (size + other_size - n_shared) * min_similarity.numerator
        )

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = TextSegments.words(pc.ascii_lower(texts))
        vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[words.codes]
        offsets = sizes_to_offsets(words.per_text())
        positions = np.arange(len(hashes))
        words_remaining = offsets[words.owners + 1] - positions
        shingles = np.zeros_like(hashes)
        for shift, multiplier in enumerate(
            splitmix64(np.arange(self.shingle_words) + 1) | 1
        ):
            shingles += np.roll(hashes, -shift) * (shift < words_remaining) * multiplier
        is_shingle = (words_remaining >= self.shingle_words) | (
            positions == offsets[words.owners]
        )
        shingles = splitmix64(shingles[is_shingle]).view(np.int64)
        text_indices = words.owners[is_shingle]

        for start, end in pairwise(
            sizes_to_offsets(np.bincount(text_indices)).tolist()
        ):
            shingles[start:end].sort()
        is_distinct = (np.diff(shingles, prepend=0) != 0) | (
            np.diff(text_indices, prepend=-1) != 0
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(
                np.bincount(text_indices[is_distinct], minlength=len(texts))
            ),
            shingles[is_distinct],
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, 128-bit set fingerprint (null if empty), band keys and packed signature."""
        shingle_sets = self.shingle_sets(texts)
        shingles = shingle_sets.values.to_numpy()
        offsets = shingle_sets.offsets.to_numpy()
        min_hashes = splitmix64(
            self._minima(shingles, offsets)
            + (np.arange(NUM_HASHES, dtype=np.uint64) << 32)
        )
        n_bands = NUM_HASHES // self.band_rows
        bands = (
            min_hashes[:, : n_bands * self.band_rows]
            .reshape(len(texts), n_bands, -1)
            .sum(2)
        )
        low_bits = (min_hashes % 2**LOW_BITS).reshape(len(texts), -1, _HASHES_PER_WORD)
        signatures = (low_bits << np.arange(0, 64, LOW_BITS, dtype=np.uint64)).sum(2)
        fingerprints = [
            xxhash.xxh3_128_digest(shingles[start:end]) if start < end else None
            for start, end in pairwise(offsets.tolist())
        ]
        return to_struct_array(
            n_shingles=np.diff(offsets).astype(np.int64),
            fingerprint=pa.array(fingerprints, pa.binary()),
            bands=to_list_array(bands.view(np.int64)),
            signature=to_list_array(signatures.view(np.int64)),
        )

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's minimum under each permutation. An odd multiplier permutes the odd 32-bit integers."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=NUM_HASHES, dtype=np.uint32
            )
            | 1
        )
        values = shingles.astype(np.uint32) | 1
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty].astype(np.int64)
        permuted = np.empty_like(values)
        min_hashes = np.zeros((len(offsets) - 1, NUM_HASHES), np.uint64)
        min_hashes[non_empty] = np.transpose(
            [
                np.minimum.reduceat(np.multiply(values, m, permuted), starts)
                for m in multipliers
            ]
        )
        return min_hashes

    def may_link(self, tile: tiles.Tile) -> np.ndarray:
        """Return a mask of the tile's cross-component pairs that pass the shingle count and signature filters."""
        components = tile["component"]
        sizes = tile["n_shingles"]
        n_common = tile["n_common"]
        left, right = tile.left[:, None], tile.right
        candidates = tile.pairs() & (components[left] != components[right])
        candidates &= self.is_similar(
            np.minimum(n_common[left], n_common[right]), sizes[left], sizes[right]
        )
        rows, columns = np.nonzero(candidates)
        signatures = tile.matrix("signature").view(np.uint64)
        diff_bits = signatures[tile.left[rows]] ^ signatures[tile.right[columns]]
        candidates[rows, columns] = self.is_plausible(
            np.bitwise_count((diff_bits | diff_bits >> 1) & _FIELD_LOW_BIT_MASK).sum(1)
        )
        return candidates

    def link(self, tile: tiles.Tile) -> pa.Table:
        """Return the component pairs to merge, verified on full shingle sets. Already connected pairs are skipped."""
        candidates = self.may_link(tile)
        sizes = tile["n_shingles"]
        offsets = sizes_to_offsets(sizes)
        components = tile["component"].copy()
        encoded = pa.array(tile.flat("shingles")).dictionary_encode()
        codes = encoded.indices.to_numpy()
        last_seen_in = np.full(len(encoded.dictionary), -1)
        for doc, candidate_mask in zip(tile.left, candidates):
            others = tile.right[
                candidate_mask & (components[tile.right] != components[doc])
            ]
            if len(others):
                last_seen_in[codes[offsets[doc] : offsets[doc + 1]]] = doc
                is_shared = (
                    last_seen_in[codes[span_indices(offsets[others], sizes[others])]]
                    == doc
                )
                n_shared = np.add.reduceat(
                    is_shared, sizes_to_offsets(sizes[others])[:-1]
                )
                matches = others[self.is_similar(n_shared, sizes[doc], sizes[others])]
                components[np.isin(components, components[matches])] = components[doc]
        is_relabeled = components != tile["component"]
        return pa.table(
            {"a": tile["component"][is_relabeled], "b": components[is_relabeled]}
        )


def _find_shared_buckets(unique_sketches: DataFrame) -> tuple[DataFrame, GroupSizes]:
    """Return the ``id``, ``bucket`` and ``pivot`` (smallest ID) rows of multi-document buckets, and the bucket sizes."""
    band_keys = unique_sketches.selectExpr("id", "explode(bands) AS bucket")
    shared_buckets = materialize(
        aggregate(band_keys, ["bucket"], pivot="min(id)", size="count(*)").filter(
            "size > 1"
        )
    )
    bucket_sizes = GroupSizes.of(shared_buckets, ["bucket"], "size")
    return (
        materialize(
            bucket_sizes.join(
                band_keys,
                broadcast_if_small(
                    shared_buckets.drop("size"), bucket_sizes.total // 2
                ),
                ["id"],
            )
        ),
        bucket_sizes,
    )


def _compute_shingle_sets(
    docs: DataFrame, unique_sketches: DataFrame, buckets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the sketch and ``shingles`` of each document that shares a bucket with another."""
    sketches = unique_sketches.select("id", "n_shingles", "signature").join(
        buckets.select("id").distinct(), "id"
    )
    candidates = broadcast_if_small(*materialize_with_metrics(sketches, "count(*)"))
    shingles = make_text_udf(minhash.shingle_sets, "array<bigint>")("text")
    return materialize(
        docs.join(candidates, "id").withColumn("shingles", shingles).drop("text")
    )


def _find_pivot_edges(
    buckets: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return at most one verified edge per document, to the pivot with the most similar signature."""

    def join_both_sides(pairs: DataFrame, column: str) -> DataFrame:
        pairs = materialize(pairs)
        pivot_values = shingle_sets.selectExpr("id AS pivot", f"{column} AS other")
        return GroupSizes.measure(pairs, ["pivot"]).join(
            pairs.join(shingle_sets.select("id", column), "id"), pivot_values, ["id"]
        )

    xor_exprs = [
        f"(signature[{word}] ^ other[{word}])"
        for word in range(NUM_HASHES // _HASHES_PER_WORD)
    ]
    n_differing_expr = " + ".join(
        f"bit_count(({bits} | shiftright({bits}, 1)) & {_FIELD_LOW_BIT_MASK})"
        for bits in xor_exprs
    )
    pairs = buckets.filter("id != pivot").select("id", "pivot").distinct()
    scored_pairs = add_columns(
        join_both_sides(pairs, "signature"), n_differing=n_differing_expr
    )
    candidates = scored_pairs.filter(minhash.is_plausible(col("n_differing")))
    best_pivots = aggregate(
        candidates, ["id"], pivot="min(struct(n_differing, pivot)).pivot"
    )
    sizes = (
        F.size(column).cast("bigint")
        for column in (array_intersect("shingles", "other"), "shingles", "other")
    )
    return (
        join_both_sides(best_pivots, "shingles")
        .filter(minhash.is_similar(*sizes))
        .select("id", "pivot")
    )


def _filter_candidates(shingle_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Add ``n_common``, the number of shingles also found in another set, and drop sketches with too few to match."""
    shingle_counts = aggregate(
        shingle_sets.selectExpr("id", "explode(shingles) AS shingle"),
        ["shingle"],
        id="min(id)",
        n="count(*)",
    )
    unique_counts = aggregate(shingle_counts.filter("n = 1"), ["id"], n_own="count(*)")
    with_counts = add_columns(
        shingle_sets.drop("shingles").join(unique_counts, "id", "left"),
        n_common="n_shingles - coalesce(n_own, 0)",
    )
    return with_counts.filter(
        minhash.is_similar(*map(col, ("n_common", "n_common", "n_shingles")))
    ).drop("n_own")


def _find_cross_component_edges(
    components: DataFrame,
    buckets: DataFrame,
    bucket_sizes: GroupSizes,
    shingle_sets: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    """Return verified edges between ``components`` that share a bucket."""
    block_weight = DOCUMENTS_PER_BLOCK.of(buckets.sparkSession) * _TYPICAL_SHINGLE_COUNT
    candidates = add_columns(
        _filter_candidates(shingle_sets, minhash).join(components, "id", "left"),
        component="coalesce(component, id)",
        weight=f"greatest(n_shingles, {_TYPICAL_SHINGLE_COUNT})",
    )
    members = buckets.drop("pivot").join(materialize(candidates), "id")
    component_weights = aggregate(
        members, ["bucket", "component"], weight="sum(weight)"
    )
    bucket_weights = aggregate(
        component_weights,
        ["bucket"],
        total="sum(weight)",
        main="max(struct(weight, component))",
    )
    # In a large bucket, the largest component gets dedicated blocks, which do not need to be compared with each other.
    multi_component_buckets = bucket_weights.filter("total > main.weight").selectExpr(
        "bucket",
        "main.component AS main",
        f"int(ceil((total - main.weight) / {block_weight})) AS n_open",
        f"IF(total > {block_weight}, int(ceil(main.weight / {block_weight})), 0) AS n_closed",
    )
    blocks = add_columns(
        bucket_sizes.join(members, multi_component_buckets, ["id"]),
        block="IF(component = main AND n_closed > 0, n_open + pmod(hash(id), n_closed), pmod(hash(id), n_open))",
        n_blocks="n_open + n_closed",
    )
    # The same documents often collide in many bands, so deduplicate the candidates to verify them only once.
    screened = tiles.screen_candidates(
        blocks, ["n_shingles", "signature"], minhash.may_link, ["component", "n_common"]
    ).distinct()
    return tiles.verify_candidates(
        screened, shingle_sets, minhash.link, "a bigint, b bigint"
    ).distinct()


def _cluster_documents(docs: DataFrame, minhash: MinHash) -> DataFrame:
    docs = docs.selectExpr("bigint(doc_id) AS id", "text")
    sketches = docs.select(
        "id", make_text_udf(minhash.sketch, _SKETCH_SCHEMA)("text").alias("sketch")
    )
    exact_duplicates = ExactDuplicates.find(sketches.select("id", "sketch.*"))
    buckets, bucket_sizes = _find_shared_buckets(exact_duplicates.originals)
    shingle_sets = _compute_shingle_sets(
        docs, exact_duplicates.originals, buckets, minhash
    )
    pivot_components = connected_components(
        _find_pivot_edges(buckets, shingle_sets, minhash)
    )
    components = connected_components(
        pivot_components.union(
            _find_cross_component_edges(
                pivot_components, buckets, bucket_sizes, shingle_sets, minhash
            )
        )
    )
    return exact_duplicates.inherit(components).selectExpr(
        "id AS doc_id",
        "n_shingles",
        "component AS component_id",
        "id = component AS kept",
    )


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the smallest ID in the duplicate cluster) and ``kept`` per ``doc_id``.

    Text that is null or has no words has no shingles and matches nothing. Rows with a null ID are dropped. Duplicate
    IDs are resolved by keeping the lexicographically greatest text. Other columns are ignored.
    """
    return _cluster_documents(
        deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text"), minhash
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return one row, with all input columns, for each document that :func:`find_near_duplicates` marks as ``kept``."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    duplicate_ids = (
        _cluster_documents(docs, minhash).filter("NOT kept").select("doc_id")
    )
    return docs.join(
        broadcast_if_small(*materialize_with_metrics(duplicate_ids, "count(*)")),
        "doc_id",
        "left_anti",
    )
