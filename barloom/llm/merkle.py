"""Merkle tree manifest for a corpus (Merkle, 1987): one root digest and a short inclusion proof per document.

Each source has its own tree, with documents ordered by ascending ID. Each run of ``arity`` consecutive nodes is hashed
into a parent, the SHA-256 of their concatenated hex digests; the last run may be shorter, even a single node. This
repeats until one node remains, the source's subroot. The subroots, ordered by source in byte order with null first,
are combined in the same way to produce the root.

Documents are never sorted. A rank query on the source's ID bitmap gives each leaf its position, which maps to a tile
(a fixed-height subtree) and a slot within it. Each tile reduces its slot array through several levels at once, and the
tile digests fill the slots of the next tier. Ten billion leaves take four shuffles, and only the first is large.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.columns import add_columns, aggregate, comma_join, literal
from barloom.llm.bitmap_ranks import RankIndex
from barloom.llm.tables import deduplicate_by_id
from barloom.operators.ranking import add_global_row_number
from barloom.operators.skew import broadcast_if_small, salted_join
from barloom.session import materialize, materialize_with_metrics
from barloom.sources.files import read_lines, write_lines

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Encodes the source as a non-null group key with the same sort order.
_SOURCE_TO_GROUP = "coalesce('=' || source, '')"
_GROUP_TO_SOURCE = "IF(_group = '', NULL, substr(_group, 2))"
_TILE_KEY = ["_group", "_tile"]
_EMPTY_PROOF = "CAST(array() AS array<struct<before: string, after: string>>)"


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> str:
    """Return SQL that hashes ``fields``, each encoded as ``<UTF-8 byte length>:<text>``, or as ``-`` if null."""
    encoded_fields = (
        f"coalesce(concat(octet_length(string({field})), ':', string({field})), '-')"
        for field in fields
    )
    return f"sha2(concat({comma_join(encoded_fields)}), 256)"


def compute_leaves(docs: DataFrame, fields: Sequence[str] = LEAF_FIELDS) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and ``leaf``. Texts are hashed in full, and null differs from empty."""
    return docs.selectExpr("doc_id", "source", f"{leaf_digest(fields)} AS leaf")


def root_from_proof(leaf: str, proof: str) -> str:
    """Return SQL that recomputes the root from a leaf and its inclusion proof."""
    return f"aggregate({proof}, {leaf}, (node, step) -> sha2(concat(step.before, node, step.after), 256))"


@dataclass(frozen=True)
class TreeShape:
    """The number of children per node and of levels per tile. ``tile_levels`` does not affect any digest.

    Methods operate on node rows: a ``_digest`` at position ``_rank`` of the ``_total`` nodes in a ``_group``'s level.
    """

    arity: int = 3
    tile_levels: int = 6

    def __post_init__(self) -> None:
        if self.arity < 2 or self.tile_levels < 1:
            raise ValueError(
                "A node needs at least two children, and a tile at least one level"
            )

    @property
    def n_slots(self) -> int:
        return self.arity**self.tile_levels

    def slotted(self, nodes: DataFrame) -> DataFrame:
        return add_columns(
            nodes,
            _tile=f"_rank DIV {self.n_slots}",
            _slot=f"int(_rank % {self.n_slots})",
        )

    def tiers(self, nodes: DataFrame, max_group_size: int) -> list[DataFrame]:
        """Build tiers of tiles bottom-up until each group of at most ``max_group_size`` nodes has a single tile."""
        tiles = materialize(self._tiles(nodes))
        return (
            [tiles]
            if max_group_size <= self.n_slots
            else [tiles, *self.tiers(tiles, -(-max_group_size // self.n_slots))]
        )

    def _tiles(self, nodes: DataFrame) -> DataFrame:
        """Aggregate nodes into tiles, the next tier's nodes. ``_levels`` runs from a tile's slots up to its digest."""
        slot_map = "map_from_entries(collect_list(struct(_slot, _digest)))"
        tiles = aggregate(self.slotted(nodes), [*_TILE_KEY, "_total"], _slots=slot_map)
        slot_array = "transform(sequence(0, size(_slots) - 1), slot -> _slots[slot])"
        top_level = "element_at(levels, -1)"
        children = comma_join(
            f"get({top_level}, head + {offset})" for offset in range(self.arity)
        )
        parents = f"transform(sequence(0, size({top_level}) - 1, {self.arity}), head -> sha2(concat_ws('', {children}), 256))"
        # The size of the whole group determines which levels are hashed, so the last tile may rehash a single node.
        spans = comma_join(f"{self.arity**level}L" for level in range(self.tile_levels))
        spans_to_hash = f"filter(array({spans}), span -> span < _total)"
        levels = f"aggregate({spans_to_hash}, array({slot_array}), (levels, span) -> concat(levels, array({parents})))"
        return add_columns(tiles, _levels=levels).selectExpr(
            "_group",
            "_tile AS _rank",
            f"(_total - 1) DIV {self.n_slots} + 1 AS _total",
            "element_at(_levels, -1)[0] AS _digest",
            "_levels",
        )

    def proof(self) -> str:
        """Return SQL for the proof of a node joined to its tile: its siblings per level, then the tile's ``proof``."""
        steps = []
        for level in range(self.tile_levels):
            node_index = f"int(_slot DIV {self.arity**level})"
            child_offset = f"{node_index} % {self.arity}"
            before, after = (
                comma_join(
                    f"IF({n} {op} {child_offset}, get(get(_above, {level}), {node_index} - {child_offset} + {n}), NULL)"
                    for n in offsets
                )
                for op, offsets in (
                    ("<", range(self.arity - 1)),
                    (">", range(1, self.arity)),
                )
            )
            steps.append(
                f"struct(concat_ws('', {before}) AS before, concat_ws('', {after}) AS after)"
            )
        return f"concat(slice(array({comma_join(steps)}), 1, array_size(_above) - 1), proof)"

    def hand_down(
        self, parent_tiles: DataFrame, lower_tiers: Sequence[DataFrame]
    ) -> DataFrame:
        """Extend the ``proof`` of ``parent_tiles`` down to the lowest tier, propagating their other public columns."""
        for nodes in reversed(lower_tiers):
            joined = self.slotted(nodes).join(_to_parent_nodes(parent_tiles), _TILE_KEY)
            parent_tiles = add_columns(joined, proof=self.proof()).drop(
                "_tile", "_slot", "_above"
            )
        return parent_tiles


def _to_parent_nodes(tiles: DataFrame) -> DataFrame:
    public_columns = [name for name in tiles.columns if not name.startswith("_")]
    return tiles.selectExpr(
        "_group", "_rank AS _tile", "_levels AS _above", *public_columns
    )


def _to_leaf_nodes(leaves: DataFrame) -> DataFrame:
    return leaves.selectExpr(
        f"{_SOURCE_TO_GROUP} AS _group", "bigint(doc_id) AS _id", "leaf AS _digest"
    )


@dataclass(frozen=True)
class Manifest:
    """The bitmap index and the lowest-tier ``tiles`` with their proofs, enough to derive any document's proof."""

    shape: TreeShape
    index: RankIndex
    tiles: DataFrame

    @classmethod
    def build(cls, leaves: DataFrame, shape: TreeShape = TreeShape()) -> Manifest:
        """Build a manifest from rows with the schema of :func:`compute_leaves`; other columns are ignored.

        Rows with a null ID or leaf are dropped. Duplicate IDs are resolved by keeping the row with the greatest leaf.
        Documents with a null source are grouped as a separate source. An empty manifest has no root.
        """
        valid_leaves = materialize(leaves.select("doc_id", "source", "leaf")).filter(
            "leaf IS NOT NULL"
        )
        leaf_nodes = _to_leaf_nodes(
            deduplicate_by_id(valid_leaves, "doc_id", "leaf", "source")
        )
        index, max_group_size = RankIndex.build(leaf_nodes)
        *lower_tiers, source_tiles = shape.tiers(index.rank(leaf_nodes), max_group_size)
        with_proofs = source_tiles.join(
            _build_source_proofs(source_tiles.select("_group", "_digest"), shape),
            "_group",
        )
        return cls(shape, index, materialize(shape.hand_down(with_proofs, lower_tiers)))

    def amended(self, leaves: DataFrame, removed: DataFrame | None = None) -> Manifest:
        """Return a new manifest after deleting the ``doc_id`` values in ``removed`` and then upserting ``leaves``.

        The result equals a full rebuild, but unchanged leaves come from this manifest, so no text is reread. An upsert
        may move a document to another source. Deletes of null or unknown IDs and upserts with a null leaf are ignored.
        """
        upserts = materialize(leaves.select("doc_id", "source", "leaf")).filter(
            "leaf IS NOT NULL"
        )
        stale_ids = (
            upserts.select("doc_id")
            if removed is None
            else upserts.select("doc_id").union(removed.select("doc_id"))
        )
        unchanged = self.leaves().join(stale_ids.distinct(), "doc_id", "left_anti")
        return Manifest.build(unchanged.unionByName(upserts), self.shape)

    def save(self, path: str) -> None:
        """Write the manifest to a new directory. A partially written manifest cannot be loaded."""
        self.index.containers.write.parquet(f"{path}/bitmaps")
        self.tiles.write.parquet(f"{path}/tiles")
        write_lines(
            self.tiles.sparkSession,
            f"{path}/shape",
            map(str, (self.shape.arity, self.shape.tile_levels)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Manifest:
        shape = TreeShape(*map(int, read_lines(spark, f"{path}/shape")))
        return cls(
            shape,
            RankIndex(spark.read.parquet(f"{path}/bitmaps")),
            spark.read.parquet(f"{path}/tiles"),
        )

    def sources(self) -> DataFrame:
        """Return the summary to publish: each ``source`` with its ``subroot``, the ``root`` and its ``n_leaves``."""
        with_source = add_columns(self.tiles, source=_GROUP_TO_SOURCE)
        return aggregate(
            with_source, ["source", "subroot", "root"], n_leaves="sum(size(_levels[0]))"
        )

    def leaves(self) -> DataFrame:
        """Return the ``doc_id``, ``source`` and ``leaf`` of every recorded document, using only the manifest."""
        slots = self.tiles.selectExpr(
            "_group", "_rank AS _tile", "posexplode(_levels[0]) AS (_slot, leaf)"
        )
        joined = self.shape.slotted(self.index.members()).join(
            slots, [*_TILE_KEY, "_slot"]
        )
        return joined.selectExpr(
            "_id AS doc_id", f"{_GROUP_TO_SOURCE} AS source", "leaf"
        )

    def changes_to(self, newer: Manifest) -> DataFrame:
        """Diff against ``newer``, returning ``doc_id``, ``source`` and ``change`` (``added``, ``altered``, ``removed``).

        Unlike :meth:`verify`, this detects missing documents and needs no text. Sources with equal subroots are
        skipped. A document that moved is reported as removed from one source and added to the other.
        """
        old, new = (
            manifest.tiles.select("_group", "subroot").distinct()
            for manifest in (self, newer)
        )
        unmatched = aggregate(
            old.union(new), ["_group", "subroot"], _n="count(*)"
        ).filter("_n = 1")
        changed_groups = broadcast_if_small(
            *materialize_with_metrics(unmatched.select("_group"), "count(*)")
        )
        old, new = (
            _to_leaf_nodes(manifest._within(changed_groups).leaves()).withColumnRenamed(
                "_digest", name
            )
            for manifest, name in ((self, "old"), (newer, "new"))
        )
        change_expr = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'altered' END"
        changed = old.join(new, ["_group", "_id"], "full").filter(
            "old IS DISTINCT FROM new"
        )
        return changed.selectExpr(
            "_id AS doc_id", f"{_GROUP_TO_SOURCE} AS source", f"{change_expr} AS change"
        )

    def _within(self, groups: DataFrame) -> Manifest:
        containers, tiles = (
            df.join(groups, "_group", "left_semi")
            for df in (self.index.containers, self.tiles)
        )
        return Manifest(self.shape, RankIndex(containers), tiles)

    def verify(self, leaves: DataFrame, published_root: str | None = None) -> DataFrame:
        """Verify rows with the schema of :func:`compute_leaves`, from any subset or modified copy of the corpus.

        For each distinct row, returns its ``doc_id``, ``source`` and ``leaf``; the manifest's ``position`` within the
        source, ``recorded_leaf``, ``subroot``, ``root`` and ``proof``; the ``folded_root`` recomputed from the row's
        own leaf; and ``verified``, which is true if that matches the root. Each proof step holds the concatenated
        siblings ``before`` and ``after`` the node at one level. Rows whose ID is null or not recorded for their source
        get nulls and fail verification.

        Anyone who can tamper with the corpus may also have rebuilt its manifest. If an independently obtained
        ``published_root`` is given, a row is verified only if its recomputed root matches that value.
        """
        ranked = materialize(
            self.index.rank(materialize(_to_leaf_nodes(leaves).distinct()))
        )
        joined = salted_join(
            self.shape.slotted(ranked),
            _to_parent_nodes(self.tiles),
            _TILE_KEY,
            ["_id", "_digest"],
            "left",
        )
        with_proofs = joined.selectExpr(
            "_id AS doc_id",
            f"{_GROUP_TO_SOURCE} AS source",
            "_digest AS leaf",
            "_rank AS position",
            "_above[0][_slot] AS recorded_leaf",
            "subroot",
            "root",
            f"{self.shape.proof()} AS proof",
        )
        with_folded_root = add_columns(
            with_proofs, folded_root=root_from_proof("leaf", "proof")
        )
        expected_root = (
            "root" if published_root is None else literal(published_root.lower())
        )
        return add_columns(
            with_folded_root, verified=f"(folded_root = {expected_root}) IS TRUE"
        )


def audit_copy(docs: DataFrame, copied_docs: DataFrame) -> DataFrame:
    """Build a manifest of ``docs`` and check every row of ``copied_docs`` against it with :meth:`Manifest.verify`.

    In the output, ``leaf`` is the recorded leaf, and the proof is replaced by ``proof_sha256``: the digest of all
    siblings, concatenated level by level from left to right.
    """
    siblings_expr = (
        "array_join(transform(proof, step -> concat(step.before, step.after)), '')"
    )
    results = Manifest.build(compute_leaves(docs)).verify(compute_leaves(copied_docs))
    return results.selectExpr(
        "doc_id",
        "recorded_leaf AS leaf",
        "subroot",
        "root",
        f"sha2({siblings_expr}, 256) AS proof_sha256",
        "folded_root",
        "verified",
        "source",
        "position",
    )


def _build_source_proofs(subroots: DataFrame, shape: TreeShape) -> DataFrame:
    """Return each ``_group`` with its ``subroot``, the overall ``root`` and the subroot's inclusion ``proof``."""
    n_sources = subroots.count()
    ranked = add_global_row_number(
        subroots, ["_group"], "_number", n_sources
    ).selectExpr(
        "_group AS _source",
        "'' AS _group",
        "_number - 1 AS _rank",
        f"{n_sources}L AS _total",
        "_digest",
    )
    nodes = materialize(ranked)
    *lower_tiers, top_tier = shape.tiers(nodes, n_sources)
    with_proofs = shape.hand_down(
        add_columns(top_tier, root="_digest", proof=_EMPTY_PROOF), [nodes, *lower_tiers]
    )
    return with_proofs.selectExpr(
        "_source AS _group", "_digest AS subroot", "root", "proof"
    )
