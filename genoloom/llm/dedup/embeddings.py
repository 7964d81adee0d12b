"""Near-duplicate detection for embeddings: E8 lattice LSH generates candidates, and cosine similarity verifies them."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoloom.llm.dedup.e8 import LatticeHasher
from genoloom.llm.dedup.lattice_blocks import assign_blocks, batch_by_dimension
from genoloom.llm.dedup.linking import (
    deduplicate_by_content,
    assign_components_with_link_counts,
)
from genoloom.llm.support.frames import row_key, materialize


def link_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    *,
    recall: float = 0.995,
    lattices: int = 5,
    seed: int = 0,
    shard_bytes: int = 12 * 2**20,
    stripe_vectors: int = 1024,
) -> DataFrame:
    """Cluster near-duplicates, returning vec_id, n_links, component_id and kept for each (vec_id, embedding) row.

    Two vectors are linked if their double-precision cosine similarity is at least `threshold`. Pairs below it are
    never linked, and a pair exactly at it is found with probability `recall`. `n_links` is the number of other rows
    linked directly, `component_id` is the smallest vec_id in the connected component, and `kept` is true if that is
    the row's own id. More `lattices` per table reduce collisions between unrelated vectors in a larger corpus, but
    require more tables. `shard_bytes` and `stripe_vectors` control task size.

    A vector that is null, empty or zero, or has a null or non-finite element, is never linked, and vectors of
    different dimensions are never linked to each other. Duplicate rows are linked to each other, and rows that only
    share an id are separate vectors. A null id sorts last. Other columns are ignored, and empty input gives no rows.
    """
    if not 0 < threshold < 1 or not 0 < recall < 1:
        raise ValueError("The threshold and the recall must lie between 0 and 1.")
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid_embedding = F.when(
        is_finite & F.exists(vector, lambda x: x != 0), F.col("embedding")
    )
    rows = vectors.select(
        row_key("vec_id", "embedding").alias("key"), valid_embedding.alias("embedding")
    )
    hasher_factory = partial(
        LatticeHasher, threshold=threshold, recall=recall, lattices=lattices, seed=seed
    )
    content_hash = F.unhex(F.md5(F.col("embedding").cast("string")))
    rows = materialize(
        assign_blocks(rows, hasher_factory, shard_bytes).withColumn(
            "content", content_hash
        ),
        "lattice-blocks",
    )
    distinct_vectors = materialize(
        deduplicate_by_content(rows, "embedding", "blocks"), "distinct-vectors"
    )

    def find_similar_pairs(
        tile: pa.Table, pair_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_similar = np.zeros_like(pair_mask)
        for indices, unit_vectors in batch_by_dimension(tile["embedding"], len(tile)):
            is_similar[np.ix_(indices, indices)] = (
                unit_vectors @ unit_vectors.T >= threshold
            )
        return np.nonzero(is_similar & pair_mask)

    block_members = distinct_vectors.select(
        "content",
        F.lit(1 / stripe_vectors).alias("load"),
        F.explode("blocks").alias("block"),
    )
    components = assign_components_with_link_counts(
        rows.select("key", "content"),
        distinct_vectors.drop("blocks"),
        block_members,
        find_similar_pairs,
    )
    vec_id = F.col("key.id")
    component_id = F.col("root.id")
    is_kept = F.coalesce(vec_id == component_id, F.col("key") == F.col("root"))
    return components.select(
        vec_id.alias("vec_id"),
        "n_links",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )
