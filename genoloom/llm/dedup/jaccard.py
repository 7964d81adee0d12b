"""An exact self-join of documents on the Jaccard similarity of their word shingles.

A single tree over the whole corpus would not fit in one task and would prune poorly in so many dimensions. The corpus
is therefore first split into overlapping blocks such that every similar pair shares a block. Each tile of a block
indexes its sets' count vectors in an R-tree, generates candidate pairs from the tree's upper bound, and verifies them.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genoloom.llm.dedup.count_tree import CountTree, meets_jaccard_threshold
from genoloom.llm.dedup.linking import (
    Matcher,
    assign_components,
    deduplicate_by_content,
    assign_components_with_link_counts,
)
from genoloom.llm.dedup.prefix_blocks import assign_blocks
from genoloom.llm.dedup.shingles import compute_intersection_sizes, build_shingle_sets
from genoloom.llm.support.frames import row_key, materialize

SHARD_BYTES = 8 * 2**20
SETS_PER_STRIPE = 512
# A set larger than this takes more than one slot in a stripe.
_TYPICAL_SHINGLE_COUNT = 1024


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    *,
    shard_bytes: int = SHARD_BYTES,
    stripe_sets: int = SETS_PER_STRIPE,
) -> DataFrame:
    """Cluster near-duplicates, returning doc_id, n_shingles, component_id and n_links for each row of `docs`.

    Two documents are linked if their sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.
    `n_links` is the number of other rows linked directly, and `component_id` is the smallest doc_id in the connected
    component. Shingles are compared by 64-bit hash. `shard_bytes` and `stripe_sets` only affect task size.

    Texts are never truncated. A text with fewer than `width` words is a single shingle, and a null, empty or blank
    text has no shingles and is never linked. Duplicate rows are linked to each other, and rows that only share an id
    are separate documents. A null id sorts last, so component_id is null only if every id in the component is null.
    Other columns are ignored, and empty input gives no rows.
    """
    components = assign_components_with_link_counts(
        *_prepare_blocks(docs, threshold, width, shard_bytes, stripe_sets)
    )
    return components.selectExpr(
        "key.id AS doc_id", "n_shingles", "root.id AS component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    *,
    shard_bytes: int = SHARD_BYTES,
    stripe_sets: int = SETS_PER_STRIPE,
) -> DataFrame:
    """Keep the row with the smallest doc_id in each `jaccard_join` component, with all its columns.

    Links are not counted, which avoids most comparisons within a large cluster of near-duplicates. Rows with the same
    id and text are deduplicated even if the text is empty, with a hash of the other columns as the tiebreaker.
    """
    components = assign_components(
        *_prepare_blocks(docs, threshold, width, shard_bytes, stripe_sets)
    )
    rows = docs.select(F.struct("*").alias("row"), row_key().alias("key"))
    duplicate_rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    rows = rows.withColumn("repeat", duplicate_rank).filter("repeat = 1")
    return rows.join(
        components.filter("key != root").select("key").distinct(), "key", "left_anti"
    ).select("row.*")


def _prepare_blocks(
    docs: DataFrame, threshold: float, width: int, shard_bytes: int, stripe_sets: int
) -> tuple[DataFrame, DataFrame, DataFrame, Matcher]:
    """Return the keyed rows, their distinct shingle sets, the sets' block memberships, and the per-tile matcher."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and a shingle needs at least one word."
        )
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)

    def find_similar_pairs(
        tile: pa.Table, pair_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        shingles, sizes = build_shingle_sets(tile["text"], width)
        left, right = CountTree(shingles, sizes).candidate_pairs(
            threshold_ratio, pair_mask
        )
        is_similar = meets_jaccard_threshold(
            compute_intersection_sizes(shingles, sizes, left, right),
            sizes[left] + sizes[right],
            threshold_ratio,
        )
        return left[is_similar], right[is_similar]

    texts = docs.select(row_key().alias("key"), "text")
    rows = materialize(
        assign_blocks(texts, width, threshold_ratio, shard_bytes), "shingle-blocks"
    )
    distinct_sets = materialize(
        deduplicate_by_content(rows, "text", "n_shingles", "blocks"), "shingle-sets"
    )
    n_slots = F.greatest(F.lit(1.0), F.col("n_shingles") / _TYPICAL_SHINGLE_COUNT)
    load = F.least(F.lit(0.5), n_slots / stripe_sets)
    block_members = distinct_sets.select(
        "content", load.alias("load"), F.explode("blocks").alias("block")
    )
    return (
        rows.select("key", "content", "n_shingles"),
        distinct_sets.drop("n_shingles", "blocks"),
        block_members,
        find_similar_pairs,
    )
