"""Cluster near-duplicate documents by the exact Jaccard similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, min_by, struct
from pyspark.sql.pandas.types import from_arrow_schema

from ledgermart.functions.sql import columns
from ledgermart.llm.batches import map_text_batches
from ledgermart.llm.expressions import unique_column_name
from ledgermart.llm.jaccard_candidates import find_candidate_groups, compute_signatures
from ledgermart.llm.prefix_filter import PrefixFilter
from ledgermart.llm.words import build_shingle_sets
from ledgermart.operators.components import label_components
from ledgermart.operators.frames import union_all
from ledgermart.operators.joins import lookup_with_row_count, lookup
from ledgermart.sources.scratch import discard, materialize, materialize_measured

# Broadcast up to this many ids (32 MB) to avoid shuffling full document texts.
MAX_BROADCAST_IDS = 4_000_000
# Approximate maximum number of documents per block, however short they are.
_BLOCK_DOCUMENTS = 1024
_PIVOTS = 12
_LINKS = pa.schema({"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()})


class _Candidates(NamedTuple):
    """All shingle set sizes, the edges between identical sets, and candidate group members with their texts.

    A member's ``weight`` is the fraction of a block it occupies. A *tile* is the one or two blocks that a task
    joins at a time.
    """

    sizes: DataFrame
    copies: DataFrame
    members: DataFrame
    texts: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than ``width`` words forms one shingle;
    a null or a text without words has no shingles and matches nothing. Shingles are compared by 64-bit hashes.

    Identical sets are deduplicated first. The rest are grouped by their rarest shingles (see ``jaccard_candidates``).
    Within a group, a pair is verified only if it shares a prefix token in each of ``orders`` token orderings.
    Groups larger than ``block_shingles`` are split into blocks for separate tasks. Only ``width`` and
    ``threshold`` affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    orders: int = 3
    counter_bits: int = 22
    block_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.width, self.orders, self.block_shingles) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the other settings at least 1"
            )

    def components(
        self, documents: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each row's integer ``key``, ``n_shingles`` and ``component_id`` (the smallest key in its component).

        Rows with the same key are treated as one document, even if their texts differ. A row with a null key
        matches nothing and has no component. Other columns are ignored.
        """
        candidates = self._candidates(documents, key, text)
        edges = union_all([candidates.copies, *self._spanning_edges(candidates)]).where(
            "a <> b"
        )
        labelled = lookup(
            candidates.sizes, label_components(edges).toDF("id", "label"), ["id"]
        )
        return labelled.select("id", "size", coalesce("label", "id")).toDF(
            key, "n_shingles", "component_id"
        )

    def links(
        self, documents: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return similar pairs as keys ``a`` < ``b`` with their ``similarity``, without expanding exact duplicates.

        Documents with identical sets are represented by their smallest key and paired only with it. The output
        is still quadratic in the size of a group of distinct but mutually similar texts; ``components`` is not.
        """

        def find_tile_pairs(tile: pa.Table) -> pa.Table:
            ids = tile["id"].to_numpy()
            shingle_sets = build_shingle_sets(tile["text"].combine_chunks(), self.width)
            batches = [
                pa.record_batch(
                    [
                        np.minimum(ids[matches], ids[index]),
                        np.maximum(ids[matches], ids[index]),
                        similarities,
                    ],
                    _LINKS,
                )
                for index, matches, similarities in self._prefixes.matches(
                    shingle_sets, ids
                )
            ]
            return pa.Table.from_batches(batches, _LINKS).combine_chunks()

        candidates = self._candidates(documents, key, text)
        tiles = _build_unmerged_tiles(
            self._linkable(candidates.members, candidates.texts)
        ).join(candidates.texts, "id")
        similar_pairs = tiles.groupBy("anchor", "tile").applyInArrow(
            find_tile_pairs, from_arrow_schema(_LINKS)
        )
        return similar_pairs.union(
            candidates.copies.where("a <> b").selectExpr("a", "b", "1D")
        ).distinct()

    def deduplicate(
        self, documents: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Keep the row with the smallest key in each connected component, plus all rows with a null key.

        If several rows share that key, the one whose text sorts first is kept. All columns are preserved.
        """
        components = (
            self.components(documents, key, text)
            .toDF("id", "size", "label")
            .where("id IS NOT NULL")
        )
        duplicate_ids = materialize(
            components.groupBy("id", "label").count().where("id <> label OR count > 1")
        )
        unique_rows = _filter_by_ids(documents, key, duplicate_ids, "left_anti")
        repeated_canonical_ids = duplicate_ids.where("id = label")
        if repeated_canonical_ids.isEmpty():
            return unique_rows
        row_col = unique_column_name(documents, "row")
        first_row = min_by(struct("*"), struct(text)).alias(row_col)
        return unique_rows.union(
            _filter_by_ids(documents, key, repeated_canonical_ids, "left_semi")
            .groupBy(key)
            .agg(first_row)
            .select(f"{row_col}.*")
        )

    @property
    def _prefixes(self) -> PrefixFilter:
        return PrefixFilter(Fraction(self.threshold).limit_denominator(), self.orders)

    def _candidates(self, documents: DataFrame, key: str, text: str) -> _Candidates:
        rows = documents.select(
            col(key).cast("long").alias("id"), col(text).cast("string").alias("text")
        )
        signatures = materialize(
            compute_signatures(rows, self.width, self._prefixes, 1 << self.counter_bits)
        )
        sizes = materialize(signatures.select("id", "size", "digest"))
        is_matchable = "id IS NOT NULL AND size > 0"
        aggregations = columns(
            *(
                f"min({name}) AS {name}"
                for name in ("id", "size", "commonness", "needed")
            ),
            "count(*) AS copies",
        )
        distinct_sets = materialize(
            signatures.where(is_matchable).groupBy("digest").agg(*aggregations)
        )
        groups = find_candidate_groups(signatures.where(is_matchable), distinct_sets)
        discard(signatures)

        duplicated_sets = distinct_sets.where("copies > 1").selectExpr(
            "digest", "id AS a"
        )
        duplicate_edges = lookup(
            sizes.where(is_matchable).selectExpr("id AS b", "digest"),
            duplicated_sets,
            ["digest"],
            "inner",
        )
        weight_expr = f"least(greatest(size / {self.block_shingles}, 1 / {_BLOCK_DOCUMENTS}), 0.5) AS weight"
        texts = materialize(_filter_by_ids(rows, "id", groups, "left_semi").distinct())
        members = groups.selectExpr("*", "id AS label", weight_expr)
        return _Candidates(sizes, duplicate_edges.drop("digest"), members, texts)

    def _spanning_edges(self, candidates: _Candidates) -> Iterator[DataFrame]:
        """Yield edges (``a``, ``b``) that span the similarity graph's components, at most one per tile member.

        Each block is first self-joined together with the pivots replicated to every block in its group: the likely
        original and a few random members. This connects a group of close duplicates of any size in linear time.
        Only the remaining members are then compared with the other blocks.
        """
        members = candidates.members
        texts = candidates.texts
        agg_exprs = (
            "ceil(sum(weight)) AS blocks",
            "count(*) AS members",
            "max_by(id, commonness) AS original",
        )
        group_stats = (
            members.groupBy("anchor").agg(*columns(*agg_exprs)).where("blocks > 1")
        )
        split_groups, metrics = materialize_measured(group_stats, "count(*) AS groups")
        is_pivot = f"(id = original OR pmod(xxhash64(0, id), members) < least({_PIVOTS}, members DIV blocks)) IS TRUE"
        block_ids_expr = f"if({is_pivot}, sequence(0, blocks - 1), array(pmod(xxhash64(1, id), blocks)))"
        tiles = lookup_with_row_count(
            members, split_groups, metrics["groups"], ["anchor"]
        ).selectExpr(
            *members.columns,
            f"{is_pivot} AS pivot",
            f"explode({block_ids_expr}) AS tile",
        )
        labelled_tiles = materialize(self._joined(tiles, texts))
        yield labelled_tiles.selectExpr("id AS a", "label AS b")
        if metrics["groups"]:
            split_members = self._linkable(
                labelled_tiles.where("tile IS NOT NULL").select(*members.columns), texts
            )
            yield self._joined(_build_unmerged_tiles(split_members), texts).selectExpr(
                "id AS a", "label AS b"
            )

    def _linkable(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Prune ``members`` with too many unique shingles (``own``) to match any other member of their group.

        This avoids pairwise comparison of many documents that share a long passage and nothing else.
        """

        def compute_shingles(text_batch: pa.Array) -> pa.Array:
            return pa.array(
                [
                    shingles.view(np.int64)
                    for shingles in build_shingle_sets(text_batch, self.width)
                ]
            )

        texts = _filter_by_ids(texts, "id", members, "left_semi")
        shingle_sets = texts.select(
            "id",
            map_text_batches(compute_shingles, "array<long>", col("text")).alias(
                "shingles"
            ),
        )
        shingle_counts = (
            shingle_sets.selectExpr("id", "explode(shingles)")
            .groupBy("col")
            .agg(*columns("min(id) id", "count(*) n"))
        )
        marker_rows = union_all(
            [shingle_counts.where("n = 1").select("id", "n"), texts.select("id")]
        )
        # An id with multiple texts is never pruned.
        unique_counts = marker_rows.groupBy("id").agg(
            *columns("if(count_if(n IS NULL) = 1, count(n), 0) AS own")
        )
        members_with_counts = materialize(members.join(unique_counts, "id").distinct())
        min_unique_counts = members_with_counts.groupBy("anchor").agg(
            F.min("own").alias("fewest")
        )
        min_unique_counts, metrics = materialize_measured(
            min_unique_counts, "count(*) AS groups"
        )
        threshold = self._prefixes.threshold
        can_match = f"{threshold.denominator} * (size - own) >= {threshold.numerator} * (size + fewest)"
        return (
            lookup_with_row_count(
                members_with_counts, min_unique_counts, metrics["groups"], ["anchor"]
            )
            .where(can_match)
            .select(*members.columns)
        )

    def _joined(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Assign one ``label`` to each connected component within a tile, preferring a pivot's label."""

        def label_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("pivot", "descending"), ("label", "ascending")])
            _, first_indices, inverse_indices = np.unique(
                tile["label"], return_index=True, return_inverse=True
            )
            roots = self._prefixes.connect(
                build_shingle_sets(tile["text"].combine_chunks(), self.width),
                first_indices[inverse_indices],
            )
            return tile.drop_columns(["text", "label"]).append_column(
                "label", tile["label"].take(roots)
            )

        return (
            tiles.join(texts, "id")
            .groupBy("anchor", "tile")
            .applyInArrow(label_tile, tiles.schema.toNullable())
        )


def _build_unmerged_tiles(members: DataFrame) -> DataFrame:
    """Pair each block of unmerged members (those outside their group's highest-weight component) with every block."""
    component_weights = members.groupBy("anchor", "label").agg(
        F.sum("weight").alias("weight")
    )
    agg_exprs = (
        "max_by(label, weight) AS core",
        "ceil(sum(weight) - max(weight)) AS strays",
        "ceil(max(weight)) AS cores",
    )
    group_stats, metrics = materialize_measured(
        component_weights.groupBy("anchor").agg(*columns(*agg_exprs)),
        "count(*) AS groups",
    )
    members_with_stats = lookup_with_row_count(
        members, group_stats.where("strays > 0"), metrics["groups"], ["anchor"], "inner"
    )
    return members_with_stats.selectExpr(
        "*",
        "if(label = core, strays + pmod(xxhash64(2, id), cores), pmod(xxhash64(2, id), strays)) AS own",
        "explode(sequence(0, if(label = core, strays, strays + cores) - 1)) AS other",
    ).selectExpr(
        *members.columns,
        "false AS pivot",
        "greatest(own, other) * strays + least(own, other) AS tile",
    )


def _filter_by_ids(
    rows: DataFrame, key: str, materialized_ids: DataFrame, how: str
) -> DataFrame:
    """Semi-join or anti-join ``rows`` against the ``id`` column of a materialized table."""
    id_col = unique_column_name(rows, "id")
    ids = materialized_ids.select(col("id").alias(id_col))
    return rows.join(
        broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids,
        col(key) == col(id_col),
        how,
    )
