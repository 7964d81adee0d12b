"""Tests that source mix targets match a reference allocation and that row order follows the schedule."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from genoloom.llm import queries
from genoloom.llm.curriculum import MIX_COLUMNS, mix_sources
from genoloom.plans.joins import BROADCAST_SETTING
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import (
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

SCHEDULE_SCHEMA = "source string, weights array<double>"


def reference_targets(sizes, weights, budget, max_epochs):
    targets = {}
    while remaining_sources := [source for source in sizes if source not in targets]:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining_sources
        )
        shares = {
            source: budget_per_weight * weights[source] for source in remaining_sources
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in shares
            if shares[source] > max_epochs * sizes[source]
        }
        targets |= capped or shares
    return targets


def test_mix_follows_schedule_at_every_position(spark):
    docs = documents(
        spark,
        [
            (doc_id, "word " * (1 + doc_id % 7), "ab"[doc_id % 2])
            for doc_id in range(4000)
        ],
    )
    schedule = make_dataframe(
        spark, SCHEDULE_SCHEMA, [("a", [4.0, 0.0, 0.0, 2.0]), ("b", [1.0])]
    )
    mixed_df = mix_sources(docs, schedule, max_epochs=2)
    assert not re.search(
        "Python|Arrow|Pandas", get_physical_plan(mixed_df)
    ) and "rangepartitioning(position" in get_physical_plan(mixed_df)
    rows = mixed_df.collect()
    sizes = np.array([row.size for row in rows])
    positions = np.array([row.position for row in rows])
    assert (np.diff(positions) >= 0).all() and np.abs(
        positions - (np.cumsum(sizes) - sizes / 2)
    ).max() <= 7

    rates = np.interp(np.linspace(0, 3, 300_001), range(4), [4, 0, 0, 2])
    cumulative_weight_a = np.cumsum(rates)
    cumulative_weight = np.cumsum(rates + 1)
    scale = docs.selectExpr("sum(n_chars) / 5").first()[0] / cumulative_weight[-1]
    cumulative_size_a = np.cumsum(sizes * [row.source == "a" for row in rows])
    assert (
        np.abs(
            cumulative_size_a
            - np.interp(
                positions, cumulative_weight * scale, cumulative_weight_a * scale
            )
        ).max()
        <= 7
    )

    with settings(spark, {"spark.sql.shuffle.partitions": 3, BROADCAST_SETTING: 0}):
        assert (
            mix_sources(docs.repartition(5), schedule, max_epochs=2).collect() == rows
        )
    assert mix_sources(docs, schedule, max_epochs=2, seed=1).collect() != rows


def test_mix_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " \n", "blank"),
        *[(3, "x y", None)] * 2,
        (None, "z " * 99_999, "a"),
        (5, "x", "new"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    schedule = make_dataframe(
        spark,
        SCHEDULE_SCHEMA,
        [(source, [1.0]) for source in ("a", "blank", None, "absent")],
    )
    mixed_df = mix_sources(
        docs, schedule, budget_share=9, max_epochs=2, keep_unused=True
    )
    assert Counter(
        collect_sorted_rows(mixed_df, "doc_id", "size", "target", "copies", "epoch")
    ) == Counter(
        [(1, 0, 199_998, 0, None), (2, 0, 0, 0, None), (5, 1, 0, 0, None)]
        + [(3, 2, 8, 2, epoch) for epoch in (0, 0, 1, 1)]
        + [(None, 99_999, 199_998, 2, epoch) for epoch in (0, 1)]
    )
    assert_columns_preserved(mixed_df, *MIX_COLUMNS)
    assert (
        mix_sources(docs.limit(0), schedule).collect()
        == mix_sources(docs, schedule.limit(0)).collect()
        == []
    )


@pytest.mark.parametrize(
    "rows",
    [
        [("a", [-1.0])],
        [("a", [1.0])] * 2,
        [("a", [1.0] * 2), ("b", [1.0] * 3)],
        [("a", None)],
    ],
)
def test_rejects_invalid_schedule(spark, rows):
    with pytest.raises(ValueError, match="schedule"):
        mix_sources(
            documents(spark, [(1, "x", "a")]),
            make_dataframe(spark, SCHEDULE_SCHEMA, rows),
        )


def test_round_robin_orders_sources_by_code_point_nulls_last(spark):
    sorted_sources = ["", "B", "a", "Ａ", "\U0001f600", None]
    schedule = queries.build_round_robin_schedule(
        documents(spark, [(1, "x", source) for source in sorted_sources[::-1] * 2])
    )
    means = [
        (source, np.trapezoid(weights) / 2)
        for source, weights in collect_sorted_rows(schedule)
    ]
    assert means == list(zip(sorted_sources, [5, 2, 1] * 2))


def test_source_mix_meets_capped_targets(spark, supplied_tables):
    docs = queries.read_table(spark, supplied_tables, "documents").collect()
    by_doc_id = {
        row.doc_id: row for row in queries.source_mix(spark, supplied_tables).collect()
    }
    by_source = defaultdict(list)
    for doc in docs:
        assert by_doc_id[doc.doc_id].size == len(doc.text.encode().split())
        by_source[doc.source].append(by_doc_id[doc.doc_id])
    sizes = {
        source: sum(row.size for row in rows)
        for source, rows in sorted(by_source.items())
    }
    targets = reference_targets(
        sizes, dict(zip(sizes, [5, 2, 1] * len(sizes))), 1.5 * sum(sizes.values()), 2
    )
    for source, rows in by_source.items():
        assert all(
            (row.source_size, row.target)
            == pytest.approx((sizes[source], targets[source]))
            for row in rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2
        )
