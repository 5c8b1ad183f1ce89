"""Earliest-arrival reachability in a temporal graph, where each edge can be traversed only on its own day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import count

from pyspark.sql import DataFrame

from ledgermart.functions.sql import columns, literal, over
from ledgermart.operators.frames import union_all
from ledgermart.operators.joins import lookup
from ledgermart.sources.scratch import discard, materialize, materialize_measured

# Most graphs converge within this many iterations; longer paths are then handled by path doubling.
_PLAIN_PASSES = 16
# After this many iterations, most edges lead to nodes that were reached earlier and can be pruned.
_PASSES_BEFORE_PRUNING = 3
_MAX_LAYERS = 8
_LEADS_AWAY = "source <> target"


def find_earliest_arrivals(
    edges: DataFrame, origins: DataFrame, plain_passes: int = _PLAIN_PASSES
) -> DataFrame:
    """Return every ``node`` reachable from ``origins`` with its earliest ``arrival`` date.

    A path follows edges (``source``, ``target``, ``day``) in non-decreasing date order. Origins are flagged
    ``is_origin`` and have a null arrival. Each iteration propagates newly improved arrivals to neighbouring
    nodes. After ``plain_passes`` iterations, path doubling joins known paths into increasingly long shortcuts,
    so a chain converges in O(log n) iterations.
    """
    hops = edges.filter(_LEADS_AWAY).selectExpr(
        "source", "day AS departure", "target", "day AS arrival"
    )
    hops, shortcuts = _materialize_sorted_by_source(hops.distinct()), []
    initial_arrivals = origins.selectExpr(
        "node", "true AS is_origin", f"{literal(date.min)} AS arrival"
    )
    # Each iteration adds a layer with only the improved nodes, so a node's arrival is its minimum across layers.
    layers, frontier_filter = [materialize(initial_arrivals.distinct())], "true"
    for iteration in count(1):
        candidates = [
            _get_candidate_arrivals(layers[-1], hops.filter(frontier_filter), hops),
            *(_get_candidate_arrivals(_best(layers), s, s) for s in shortcuts),
        ]
        frontier, bounds = materialize_measured(
            _improving(union_all(candidates), layers), "min(node) low", "max(node) high"
        )
        if bounds["low"] is None:
            discard(hops, frontier, *shortcuts)
            return _best(layers).selectExpr(
                "node", "is_origin", "if(is_origin, NULL, arrival) AS arrival"
            )
        if len(layers) == _MAX_LAYERS:
            layers = [_replace_materialized(layers, materialize(_best(layers)))]
        layers.append(frontier)
        frontier_filter = (
            f"source BETWEEN {literal(bounds['low'])} AND {literal(bounds['high'])}"
        )
        if iteration in (_PASSES_BEFORE_PRUNING, plain_passes):
            hops = _replace_materialized(
                [hops], _materialize_sorted_by_source(_prune_hops(hops, _best(layers)))
            )
        if iteration >= plain_passes:
            shortcuts = [
                _replace_materialized(
                    shortcuts, materialize(_double_paths(*shortcuts or [hops]))
                )
            ]


def _materialize_sorted_by_source(hops: DataFrame) -> DataFrame:
    """Materialize ``hops`` sorted by source within partitions, so scans can skip row groups with no frontier nodes."""
    return materialize(hops.sortWithinPartitions("source"))


def _replace_materialized(
    superseded: Sequence[DataFrame], replacement: DataFrame
) -> DataFrame:
    discard(*superseded)
    return replacement


def _best(layers: Sequence[DataFrame]) -> DataFrame:
    return (
        union_all(layers)
        .groupBy("node")
        .agg(*columns("bool_or(is_origin) AS is_origin", "min(arrival) AS arrival"))
    )


def _get_candidate_arrivals(
    arrivals: DataFrame, hops: DataFrame, like: DataFrame
) -> DataFrame:
    source_arrivals = arrivals.selectExpr("node AS source", "arrival AS ready")
    traversable_hops = lookup(
        hops, source_arrivals, ["source"], "inner", "ready <= departure", like
    )
    return traversable_hops.selectExpr("target AS node", "arrival")


def _improving(offers: DataFrame, layers: Sequence[DataFrame]) -> DataFrame:
    combined = union_all(
        [offers, *(layer.selectExpr("node", "arrival AS known") for layer in layers)]
    )
    earliest = combined.groupBy("node").agg(
        *columns("min(arrival) AS arrival", "min(known) AS known")
    )
    return earliest.filter("known IS NULL OR arrival < known").selectExpr(
        "node", "false AS is_origin", "arrival"
    )


def _prune_hops(hops: DataFrame, arrivals: DataFrame) -> DataFrame:
    target_arrivals = arrivals.selectExpr("node AS target", "arrival AS known")
    return (
        lookup(hops, target_arrivals, ["target"])
        .filter("known IS NULL OR arrival < known")
        .drop("known")
    )


def _double_paths(paths: DataFrame) -> DataFrame:
    """Extend each path backwards with the latest paths that reach its source by its departure date.

    Two start points are kept per target and day, enough for both directions of a chain. Shortcuts only reduce
    the iteration count: anything they miss is still found edge by edge.
    """
    start = "struct(departure, source)"
    latest_starts = f"array_distinct(array(max({start}), min_by({start}, struct(-unix_date(departure), source))))"
    selected_paths = paths.groupBy("target", "arrival").agg(
        *columns(f"{latest_starts} AS starts")
    )
    incoming_paths = selected_paths.selectExpr(
        "target AS source",
        "arrival AS ready",
        f"lead(arrival) {over(['target'], 'arrival')} AS superseded",
        "starts",
    )
    as_of_condition = (
        "ready <= departure AND (superseded IS NULL OR superseded > departure)"
    )
    extended = lookup(
        selected_paths.selectExpr("inline(starts)", "target", "arrival"),
        incoming_paths,
        ["source"],
        "inner",
        as_of_condition,
    )
    return (
        extended.drop("departure", "source")
        .selectExpr("inline(starts)", "target", "arrival")
        .filter(_LEADS_AWAY)
    )
