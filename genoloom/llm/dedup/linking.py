"""Pairwise matching within blocks and clustering of rows into connected components, for any similarity measure.

Rows with the same `content` digest form one item. A block of any size is partitioned into stripes, and each pair of
stripes (a tile) is searched independently. A tile emits one row per linked item rather than one per link.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoloom.llm.dedup.components import connected_components
from genoloom.llm.support.arrays import flatten_lists, lengths_to_row_indices
from genoloom.llm.support.frames import (
    salted_join_summary,
    materialize,
    aggregate_with_salts,
    with_summary,
)

# Takes a tile's items and a square mask of candidate pairs; returns the left and right indices of the matches.
Matcher = Callable[[pa.Table, np.ndarray], tuple[np.ndarray, np.ndarray]]


def deduplicate_by_content(rows: DataFrame, *payload_columns: str) -> DataFrame:
    """Return one row per non-null `content`, with its smallest `key` as `node`, its `copies` count and the payload."""
    payload_aggs = [F.first(name).alias(name) for name in payload_columns]
    rows = rows.filter(F.col("content").isNotNull())
    return aggregate_with_salts(
        rows,
        "content",
        "key",
        F.min("key").alias("node"),
        F.count("*").alias("copies"),
        *payload_aggs,
    )


def assign_components_with_link_counts(
    rows: DataFrame, items: DataFrame, members: DataFrame, matcher: Matcher
) -> DataFrame:
    """Add `n_links`, the number of other rows linked directly, and `root`, the smallest key in the row's component.

    `members` assigns each item (`content`) to one or more `block`s and gives its `load` as a fraction of a stripe's
    capacity. Copies of an item link to each other, and rows with null content have no links. Counting links requires
    searching every tile, so the work per block is quadratic in its distinct items, though evenly distributed.
    """
    assignments = _assign_stripes(members).withColumn(
        "facing", F.sequence(F.lit(0), F.col("stripes") - 1)
    )
    links = _search_tiles(items, assignments, matcher)
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = _join_component_roots(items, connected_components(links)).join(
        degrees, "node", "left"
    )
    n_links = F.zeroifnull("n_links") + F.col("copies") - 1
    return _expand_to_rows(
        rows, components.select("content", "salts", "root", n_links.alias("n_links"))
    ).fillna(0, ["n_links"])


def assign_components(
    rows: DataFrame, items: DataFrame, members: DataFrame, matcher: Matcher
) -> DataFrame:
    """Add the same `root` as `assign_components_with_link_counts`, without counting links.

    Runs in roughly linear time on a near-duplicate cluster of any size. Each stripe is first compared only with itself
    and its two neighbours, which connects most of such a cluster. Items in a block's largest component are then
    already connected to each other, so the second pass compares them only with the remaining items.
    """
    striped = materialize(_assign_stripes(members), "stripes")
    neighbours = F.array(
        *(F.pmod(F.col("stripe") + offset, "stripes") for offset in (-1, 0, 1))
    )
    ring_assignments = striped.withColumn("facing", F.array_distinct(neighbours))
    roots = connected_components(_search_tiles(items, ring_assignments, matcher))
    large_block_members = striped.filter("stripes > 3")
    if not large_block_members.isEmpty():
        members_with_roots = large_block_members.join(
            _join_component_roots(items, roots).select("content", "root"), "content"
        )
        links = _search_tiles(
            items, _restripe_by_largest_component(members_with_roots), matcher
        )
        roots = connected_components(links.select("node", "other").union(roots))
    return _expand_to_rows(
        rows, _join_component_roots(items, roots).select("content", "salts", "root")
    )


def _join_component_roots(items: DataFrame, roots: DataFrame) -> DataFrame:
    return items.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _expand_to_rows(rows: DataFrame, components: DataFrame) -> DataFrame:
    linked = salted_join_summary(
        rows.filter(F.col("content").isNotNull()), components, "content", "key"
    )
    singletons = rows.filter(F.col("content").isNull()).withColumn("root", F.col("key"))
    return linked.unionByName(singletons, allowMissingColumns=True).drop("content")


def _required_stripe_count() -> Column:
    """Return the total load rounded up. Summing as decimals keeps the result deterministic across task retries."""
    return F.ceil(F.sum(F.col("load").cast("decimal(8,6)"))).cast("int")


def _assign_stripes(members: DataFrame) -> DataFrame:
    """Add each member's `stripe` and its block's number of `stripes`, dropping single-member blocks."""
    block_aggs = F.count("*").alias("n"), _required_stripe_count().alias("stripes")
    candidates = with_summary(members, "block", "content", *block_aggs, having="n > 1")
    return candidates.withColumn("stripe", F.pmod(F.hash("content"), "stripes"))


def _restripe_by_largest_component(members: DataFrame) -> DataFrame:
    """Move items outside their block's largest component to new stripes. Only those are paired with every stripe."""
    component_sizes = members.groupBy("block", "root").count()
    largest = component_sizes.groupBy("block").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest")
    )
    members = salted_join_summary(
        members,
        aggregate_with_salts(members, "block", "content").join(largest, "block"),
        "block",
        "content",
    )
    members = materialize(
        members.withColumn(
            "load", F.when(F.col("root") != F.col("largest"), F.col("load"))
        ),
        "outsiders",
    )
    members = with_summary(
        members,
        "block",
        "content",
        _required_stripe_count().alias("outer"),
        having="outer > 0",
    )
    in_largest = F.col("load").isNull()
    n_new_stripes = F.col("outer")
    stripe = F.when(in_largest, F.col("stripe")).otherwise(
        F.pmod(F.hash("content"), n_new_stripes) - n_new_stripes
    )
    last_paired_stripe = F.when(in_largest, -1).otherwise(F.col("stripes") - 1)
    return members.withColumns(
        {"stripe": stripe, "facing": F.sequence(-n_new_stripes, last_paired_stripe)}
    )


def _search_tiles(
    items: DataFrame, assignments: DataFrame, matcher: Matcher
) -> DataFrame:
    """Replicate each item to the tiles that pair its `stripe` with those in `facing`, and run the matcher on each.

    Returns (node, other, n_links) per tile and linked item, where `other` represents its component within the tile.
    """
    item_assignments = assignments.groupBy("content").agg(
        F.collect_list(F.struct("block", "stripe", "facing")).alias("places")
    )
    replicas = (
        items.drop("salts")
        .join(item_assignments.hint("merge"), "content")
        .withColumn("blocks", F.col("places.block"))
    )
    replicas = replicas.select("*", F.inline("places")).withColumn(
        "facing", F.explode("facing")
    )
    replicas = replicas.withColumns(
        {"low": F.least("stripe", "facing"), "high": F.greatest("stripe", "facing")}
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("content")
        pair_mask = _select_owned_pairs(tile)
        nodes = tile["node"]
        left, right = (
            matcher(tile, pair_mask) if pair_mask.any() else np.nonzero(pair_mask)
        )
        src = np.concatenate([left, right])
        dst = np.concatenate([right, left])
        n_links = np.bincount(src, np.asarray(tile["copies"])[dst], len(tile)).astype(
            np.int64
        )
        linked = np.flatnonzero(n_links)
        local_roots = _find_local_components(src, dst, len(tile))[linked]
        return pa.table(
            {
                "node": nodes.take(linked),
                "other": nodes.take(local_roots),
                "n_links": n_links[linked],
            }
        )

    schema = items.select(
        "node", F.col("node").alias("other"), F.col("copies").alias("n_links")
    ).schema
    return materialize(
        replicas.drop("places", "facing")
        .groupBy("block", "low", "high")
        .applyInArrow(search_tile, schema),
        "links",
    )


def _select_owned_pairs(tile: pa.Table) -> np.ndarray:
    """Return a mask of the pairs this tile owns: those between its stripes that share no lower-numbered block."""
    block, low, high = (tile[name][0].as_py() for name in ("block", "low", "high"))
    stripes = np.asarray(tile["stripe"])
    pair_mask = np.triu((stripes[:, None] != stripes) | (low == high), 1)
    blocks, lengths = flatten_lists(tile["blocks"])
    lower_blocks, column_indices = np.unique(
        blocks[blocks < block], return_inverse=True
    )
    incidence = np.zeros((len(tile), len(lower_blocks)), bool)
    incidence[lengths_to_row_indices(lengths)[blocks < block], column_indices] = True
    incidence = incidence[:, np.bincount(column_indices) > 1].astype(np.float32)
    return pair_mask & (incidence @ incidence.T == 0)


def _find_local_components(
    src: np.ndarray, dst: np.ndarray, n_items: int
) -> np.ndarray:
    """Label each item with the smallest index in its connected component. Edges must be listed in both directions."""
    labels = np.arange(n_items)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, labels[src], labels[dst])
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
