"""Validate a saved model, reporting anything that scoring would silently set to zero, ignore or never reach."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoloom.datasets import SavedModel
from genoloom.functions.variant_ids import clean_id, site_of

PROBABILITY_TOLERANCE = 1e-6


def validate_model(model: SavedModel, populations: DataFrame) -> DataFrame:
    """Return one row per `finding` and affected `item`, both as strings. The result is empty for a valid model.

    no_site, shadowed: a variant (by snp_idx) that no call can match, as its id has no site or an earlier id has the same site.
    no_feature, no_column: a forest input that is always 0, or a feature that is never passed to the forest.
    no_display_name: a class missing from `populations`.
    bad_root: a tree without exactly one root.
    bad_leaf, incomplete_node, unreachable_node: a node whose probabilities do not sum to 1, that is missing its
    split feature, threshold or a child, or that is unreachable from any root.
    """
    classes = (
        model.nodes.select(F.explode("leaf_probs.pop").alias("pop")).dropna().distinct()
    )
    findings = {
        **_check_variants(model.variants, model.columns),
        "no_display_name": classes.join(populations, "pop", "left_anti"),
        **_check_trees(model.nodes, model.columns),
    }
    finding_dfs = [
        items.select(
            F.lit(finding).alias("finding"),
            F.col(items.columns[0]).cast("string").alias("item"),
        )
        for finding, items in findings.items()
    ]
    return reduce(lambda left, right: left.union(right), finding_dfs)


def _check_variants(variants: DataFrame, columns: DataFrame) -> dict[str, DataFrame]:
    sites = variants.withColumn("clean_id", clean_id("snp_id")).withColumn(
        "site", site_of("clean_id")
    )
    first_id_per_site = sites.groupBy("site").agg(
        F.min_by("clean_id", "snp_idx").alias("owner")
    )
    components = variants.select("chunk_no", F.posexplode("loadings"))
    feature_name = F.format_string("PC%d_Chr%d", F.col("pos") + 1, "chunk_no").alias(
        "feature_name"
    )
    features = components.select("chunk_no", "pos").distinct().select(feature_name)
    forest_inputs = columns.select("feature_name")
    return {
        "no_site": sites.filter("site is null").select("snp_idx"),
        "shadowed": sites.join(first_id_per_site, "site")
        .filter("clean_id != owner")
        .select("snp_idx"),
        "no_feature": forest_inputs.subtract(features),
        "no_column": features.subtract(forest_inputs),
    }


def _check_trees(nodes: DataFrame, columns: DataFrame) -> dict[str, DataFrame]:
    total_prob = F.aggregate(
        "leaf_probs.prob", F.lit(0.0), lambda acc, prob: acc + F.zeroifnull(prob)
    )
    nodes_by_tree = nodes.select(
        "tree_no", "node_id", "is_root", "left_id", "right_id"
    ).groupBy("tree_no")
    reachability = nodes_by_tree.applyInArrow(
        _traverse_tree, "node_id bigint, reached boolean, has_children boolean"
    )
    internal_nodes = (
        nodes.filter("leaf_probs is null")
        .join(reachability, "node_id")
        .join(columns, "feature_idx", "left")
    )
    is_incomplete = "threshold is null or feature_name is null or not has_children"
    return {
        "bad_root": nodes.groupBy("tree_no")
        .agg(F.count_if("is_root").alias("roots"))
        .filter("roots != 1"),
        "bad_leaf": nodes.filter(F.abs(total_prob - 1) > PROBABILITY_TOLERANCE).select(
            "node_id"
        ),
        "incomplete_node": internal_nodes.filter(is_incomplete).select("node_id"),
        "unreachable_node": reachability.filter("not reached").select("node_id"),
    }


def _traverse_tree(tree: pa.Table) -> pa.Table:
    """Traverse one tree breadth-first from its roots. Each node is visited once, so cycles are safe."""
    children = np.array(
        [
            pc.index_in(tree[side], tree["node_id"]).fill_null(-1)
            for side in ("left_id", "right_id")
        ]
    )
    visited = np.zeros(len(tree), bool)
    frontier = np.flatnonzero(tree["is_root"])
    while len(frontier):
        visited[frontier] = True
        frontier = np.unique(children[:, frontier])
        frontier = frontier[(frontier >= 0) & ~visited[frontier]]
    return pa.table(
        {
            "node_id": tree["node_id"],
            "reached": visited,
            "has_children": (children >= 0).all(axis=0),
        }
    )
