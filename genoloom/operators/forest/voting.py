"""Predict class probabilities from a random forest stored as a table of nodes.

Malformed trees do not raise errors. A node with leaf_probs is a leaf, and any other node without a threshold routes to
its right child. A path contributes 0 to every class if it has a cycle or is missing a root, a feature_idx to compare,
or a child within the same tree. A null prob is treated as 0, and if a tree has several roots, the one with the smallest
id is used. Probabilities are always averaged over all trees, so they may sum to less than 1 for a malformed forest.
"""

from __future__ import annotations

from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoloom.functions import vectors
from genoloom.plans.joins import get_broadcast_limit
from genoloom.plans.shaping import (
    nested_literal,
    limit_arrow_batch_size,
    union_for_arrow,
)
from genoloom.plans.staging import materialize

BYTES_PER_NODE = 50
BYTES_PER_LEAF_ENTRY = 16
LEVELS_PER_CHECK = 4
TRAVERSALS_PER_STEP = 100_000
# Block sizes for scoring rows against a forest that is too large to broadcast.
NODES_PER_BLOCK = 1_000_000
ROWS_PER_BLOCK = 500_000
# Building tree arrays takes several times the memory of the result, so convert about this many nodes at a time.
NODES_PER_SUBFOREST = 100_000


def _build_tree_arrays(
    nodes: pa.Table, feature_ids: list[int], classes: list[str]
) -> dict[str, np.ndarray]:
    """Convert complete trees to flat arrays.

    Each leaf is its own child. Invalid paths lead to an empty sentinel leaf at the last index.
    """
    sentinel_idx = nodes.num_rows
    tree_nos = np.append(nodes["tree_no"].to_numpy(), 0)

    def lookup_indices(
        values: pa.ChunkedArray, value_set: pa.Array | pa.ChunkedArray, default: int
    ) -> np.ndarray:
        return np.append(
            pc.index_in(values, value_set, skip_nulls=True)
            .fill_null(default)
            .to_numpy(),
            default,
        )

    roots = np.flatnonzero(nodes["is_root"].to_numpy())
    roots = roots[nodes["node_id"].to_numpy()[roots].argsort()]
    is_inner = np.append(nodes["leaf_probs"].is_null().to_numpy(), False)
    feature = lookup_indices(
        nodes["feature_idx"], pa.array(feature_ids, pa.int64()), -1
    )
    has_valid_split = (feature >= 0) | np.append(
        nodes["threshold"].is_null().to_numpy(), False
    )
    children = np.array(
        [
            lookup_indices(nodes[side], nodes["node_id"], sentinel_idx)
            for side in ("right_id", "left_id")
        ]
    )
    children = np.where(
        has_valid_split & (tree_nos[children] == tree_nos), children, sentinel_idx
    )
    entries = pc.list_flatten(nodes["leaf_probs"])
    n_entries = np.append(
        pc.list_value_length(nodes["leaf_probs"]).fill_null(0).to_numpy(), 0
    )
    label = lookup_indices(
        pc.struct_field(entries, "pop"), pa.array(classes, pa.string()), -1
    )[:-1]
    return {
        "roots": roots[np.unique(tree_nos[roots], return_index=True)[1]],
        "is_inner": is_inner,
        "feature": feature.clip(min=0),
        "threshold": np.append(nodes["threshold"].fill_null(np.nan).to_numpy(), np.nan),
        "children": np.where(is_inner, children, np.arange(len(feature))).T.ravel(),
        "n_entries": n_entries,
        "first_entry": n_entries.cumsum() - n_entries,
        "label": label.clip(min=0),
        "prob": np.where(
            label >= 0, pc.struct_field(entries, "prob").fill_null(0).to_numpy(), 0
        ),
    }


def _find_leaves(
    trees: dict[str, np.ndarray],
    node_idx: np.ndarray,
    row_offsets: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    """Traverse from each node in `node_idx` to a leaf, reading features from `values` at the matching row offset.

    Cycles are detected with Brent's algorithm (1980): a traversal has a cycle if it returns to its checkpoint, which
    advances to the current node at doubling intervals.
    """
    feature, threshold, children, is_inner = (
        trees[name] for name in ("feature", "threshold", "children", "is_inner")
    )
    active = np.flatnonzero(is_inner[node_idx])
    checkpoint = node_idx.copy()
    n_checks = 0
    while len(active):
        current = node_idx[active]
        offsets = row_offsets[active]
        for _ in range(LEVELS_PER_CHECK):
            current = children[
                2 * current + (values[offsets + feature[current]] <= threshold[current])
            ]
        current[current == checkpoint[active]] = len(is_inner) - 1
        node_idx[active], n_checks = current, n_checks + 1
        if n_checks.bit_count() == 1:
            checkpoint[active] = current
        active = active[is_inner[current]]
    return node_idx


def _sum_votes(
    trees: dict[str, np.ndarray], values: np.ndarray, n_classes: int
) -> np.ndarray:
    """Sum the class probabilities of the leaves reached by each row of `values`, in tree order."""
    # Pad with a dummy value, since traversal reads one even if the forest has no features.
    votes = np.zeros(len(values) * n_classes)
    flat_values = np.append(values, 0)
    for tree_block in vectors.iter_row_blocks(
        len(trees["roots"]), len(values), TRAVERSALS_PER_STEP
    ):
        roots = trees["roots"][tree_block]
        row_idx = np.tile(np.arange(len(values)), len(roots))
        leaf_idx = _find_leaves(
            trees, roots.repeat(len(values)), row_idx * values.shape[1], flat_values
        )
        sizes = trees["n_entries"][leaf_idx]
        entry_idx = np.repeat(
            trees["first_entry"][leaf_idx] + sizes - sizes.cumsum(), sizes
        ) + np.arange(sizes.sum())
        np.add.at(
            votes,
            np.repeat(row_idx * n_classes, sizes) + trees["label"][entry_idx],
            trees["prob"][entry_idx],
        )
    return votes.reshape(len(values), n_classes)


def _score_batches(
    batches: Iterator[pa.RecordBatch],
    key: str,
    feature_ids: list[int],
    classes: list[str],
) -> Iterator[pa.RecordBatch]:
    """Yield each row's `votes` from a stream of nodes sorted by tree, followed by rows with a null tree_no.

    Only the tree arrays are kept in memory. Rows are scored one batch at a time.
    """
    subforests, node_buffer = [], []
    for batch in batches:
        n_nodes = len(batch) - batch["tree_no"].null_count
        rows = batch[n_nodes:]
        if n_nodes:
            node_buffer.append(batch[:n_nodes])
        if node_buffer and (
            len(rows) or sum(map(len, node_buffer)) > NODES_PER_SUBFOREST
        ):
            nodes = pa.Table.from_batches(node_buffer)
            # Until the first row arrives, the last tree may continue in the next batch.
            n_complete = (
                len(nodes)
                if len(rows)
                else pc.index(nodes["tree_no"], nodes["tree_no"][-1]).as_py()
            )
            if n_complete > 0:
                subforests.append(
                    _build_tree_arrays(nodes[:n_complete], feature_ids, classes)
                )
                node_buffer = (
                    nodes[n_complete:].to_batches() if n_complete < len(nodes) else []
                )
        if len(rows):
            values = vectors.lists_to_matrix(rows["_features"], len(feature_ids))
            votes = sum(
                (_sum_votes(trees, values, len(classes)) for trees in subforests),
                np.zeros((len(rows), len(classes))),
            )
            yield pa.record_batch(
                {key: rows[key], "votes": vectors.matrix_to_lists(votes)}
            )


@dataclass(frozen=True)
class Forest:
    """A stored random forest loaded for inference. Feature arrays must follow the order of `feature_ids`.

    Model size grows with the training set. A forest within the broadcast limit is broadcast, and rows are scored
    without a shuffle. A larger one stays distributed, and each block of rows is scored against each block of trees.
    """

    nodes: DataFrame
    feature_ids: list[int]
    classes: list[str]
    n_trees: int
    n_nodes: int
    linked: Broadcast[dict[str, np.ndarray]] | None

    @classmethod
    def load(cls, nodes: DataFrame, listed: Container[int] | None = None) -> Forest:
        """Load a model_nodes table, broadcasting it if its estimated size is within the limit.

        `listed` optionally gives the feature ids of the model's columns. Any other feature_idx is treated as missing.
        """

        def filter_feature_ids(ids: Iterable[int]) -> list[int]:
            return sorted(
                feature_idx
                for feature_idx in ids
                if listed is None or feature_idx in listed
            )

        spark = nodes.sparkSession
        node_bytes = BYTES_PER_NODE + BYTES_PER_LEAF_ENTRY * F.zeroifnull(
            F.array_size("leaf_probs")
        )
        n_nodes, n_trees, n_bytes = nodes.agg(
            F.count("*"), F.size(F.collect_set("tree_no")), F.sum(node_bytes)
        ).first()
        if not n_trees:
            raise ValueError("The model has no trees.")
        if n_bytes > get_broadcast_limit(spark):
            entries = nodes.select(
                "feature_idx", F.explode_outer("leaf_probs.pop").alias("pop")
            )
            feature_ids, classes = entries.agg(
                F.collect_set("feature_idx"), F.collect_set("pop")
            ).first()
            return cls(
                nodes,
                filter_feature_ids(feature_ids),
                sorted(classes),
                n_trees,
                n_nodes,
                None,
            )
        table = nodes.toArrow()
        feature_ids = filter_feature_ids(
            table["feature_idx"].drop_null().unique().to_pylist()
        )
        classes = sorted(
            pc.struct_field(pc.list_flatten(table["leaf_probs"]), "pop")
            .drop_null()
            .unique()
            .to_pylist()
        )
        broadcast_trees = spark.sparkContext.broadcast(
            _build_tree_arrays(table, feature_ids, classes)
        )
        return cls(nodes, feature_ids, classes, n_trees, n_nodes, broadcast_trees)

    def vote(
        self,
        df: DataFrame,
        key: str,
        features: Column,
        output_col: str = "probabilities",
    ) -> DataFrame:
        """Add `output_col`, an array of (pop, probability) sorted by population code, or null if `features` is null.

        `key` must uniquely identify the rows of `df`.
        """
        limit_arrow_batch_size(df.sparkSession)
        if self.linked is None:
            scored_df = self._vote_in_blocks(df, key, features, output_col)
        else:
            scored_df = df.withColumn(output_col, self._vote_in_place(features))
        class_probs = F.arrays_zip(
            nested_literal(self.classes, "array<string>"), output_col
        )
        return scored_df.withColumn(
            output_col,
            class_probs.cast("array<struct<pop: string, probability: double>>"),
        )

    def _vote_in_place(self, features: Column) -> Column:
        broadcast_trees = self.linked
        n_trees = self.n_trees
        n_features = len(self.feature_ids)
        n_classes = len(self.classes)

        def score_batch(feature_lists: pa.Array) -> pa.Array:
            votes = _sum_votes(
                broadcast_trees.value,
                vectors.lists_to_matrix(feature_lists, n_features),
                n_classes,
            )
            return vectors.matrix_to_lists(votes / n_trees)

        return vectors.map_batches(score_batch, features, "array<double>")

    def _vote_in_blocks(
        self, df: DataFrame, key: str, features: Column, output_col: str
    ) -> DataFrame:
        df = materialize(df.withColumn("_features", features))
        rows = df.filter(F.col("_features").isNotNull()).select(key, "_features")
        n_blocks = {
            "row_block": rows.count() // ROWS_PER_BLOCK + 1,
            "tree_block": self.n_nodes // NODES_PER_BLOCK + 1,
        }
        feature_ids = self.feature_ids
        classes = self.classes

        def assign_tiles(
            input_df: DataFrame, block_col: str, hash_col: str, other_block_col: str
        ) -> DataFrame:
            bucketed_df = input_df.withColumn(
                block_col, F.pmod(F.hash(hash_col), F.lit(n_blocks[block_col]))
            )
            replicated_df = bucketed_df.withColumn(
                other_block_col,
                F.explode(F.sequence(F.lit(0), F.lit(n_blocks[other_block_col] - 1))),
            )
            tile_id = F.col("row_block") * n_blocks["tree_block"] + F.col("tree_block")
            return replicated_df.withColumn("_tile", tile_id).drop(*n_blocks)

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _score_batches(batches, "_key", feature_ids, classes)

        combined_df = union_for_arrow(
            assign_tiles(
                rows.withColumnRenamed(key, "_key"), "row_block", "_key", "tree_block"
            ),
            assign_tiles(
                self.nodes.dropna(subset="tree_no"),
                "tree_block",
                "tree_no",
                "row_block",
            ),
        )
        tiles = combined_df.repartitionById(
            n_blocks["row_block"] * n_blocks["tree_block"], "_tile"
        )
        sorted_tiles = tiles.sortWithinPartitions(F.asc_nulls_last("tree_no"))
        partial_votes = sorted_tiles.mapInArrow(
            score_partition,
            f"{combined_df.select('_key').schema.toDDL()}, votes array<double>",
        )
        partial_votes = partial_votes.withColumnRenamed("_key", key)
        means = F.array(
            *(
                F.sum(F.col("votes")[label]) / self.n_trees
                for label in range(len(classes))
            )
        )
        return df.drop("_features").join(
            partial_votes.groupBy(key).agg(means.alias(output_col)), key, "left"
        )
