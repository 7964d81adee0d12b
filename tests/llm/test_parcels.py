"""Tests that direct and relayed shuffle routes deliver the same records."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from genoloom.llm.dedup.jaccard import jaccard_join
from genoloom.llm.queries import PIECE_FILE
from genoloom.llm.support import parcels
from genoloom.llm.support.frames import count_shards
from genoloom.llm.support.parcels import ShuffleRoute, unpack_messages
from genoloom.llm.support.vocabularies import resolve_vocabulary_path
from genoloom.llm.tokens.piece_model import PieceModel
from genoloom.llm.tokens.pieces import encode_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows


def group_by_destination(messages):
    messages = pa.concat_tables(messages)
    return {
        dest: messages.filter(pc.field("destination") == dest)
        for dest in messages["destination"].unique().to_pylist()
    }


def collect_routed_records(route, n_records):
    """Route random records and return the values and senders per destination, plus the total message count."""
    rng = np.random.default_rng(0)
    values = rng.integers(0, 2**40, (route.size, n_records))
    destinations = rng.integers(0, route.size, values.shape, np.uint8)
    messages = [
        route.send(pa.table({"value": values[sender]}), destinations[sender], sender)
        for sender in range(route.size)
    ]
    n_messages = sum(map(len, messages))
    if route.width > 1:
        messages = [
            route.relay(group)
            for group in group_by_destination(messages[::-1]).values()
        ]
        n_messages += sum(map(len, messages))
    unpacked = {
        dest: unpack_messages(group)
        for dest, group in group_by_destination(messages).items()
    }
    return {
        dest: (records.to_pydict(), senders.tolist())
        for dest, (records, senders) in unpacked.items()
    }, n_messages


@pytest.mark.parametrize("size, width", [(2, 2), (7, 2), (10, 3), (16, 4), (255, 15)])
def test_relays_preserve_records_order_and_senders(size, width):
    assert (
        collect_routed_records(ShuffleRoute(size, width), 6)[0]
        == collect_routed_records(ShuffleRoute(size, 1), 6)[0]
    )


def test_relays_avoid_quadratic_message_count():
    assert collect_routed_records(ShuffleRoute(36, 1), 1000)[1] == 36 * 36
    assert collect_routed_records(ShuffleRoute(36, 6), 1000)[1] == 2 * 36 * 6
    assert (
        ShuffleRoute.among(parcels.MAX_DIRECT).width,
        ShuffleRoute.among(10**6).width,
    ) == (1, 1000)


def test_operator_results_match_for_direct_and_relayed_shuffles(spark, monkeypatch):
    texts = [
        f"{generate_text(80, doc_id % 25)} {generate_text(doc_id % 4, doc_id)}"
        for doc_id in range(60)
    ]
    docs = documents(spark, list(enumerate([*texts, *EDGE_CASE_TEXTS])))
    model = PieceModel.load(resolve_vocabulary_path(PIECE_FILE))

    def run_operators(**kwargs):
        return collect_sorted_rows(jaccard_join(docs, **kwargs)), collect_sorted_rows(
            encode_pieces(docs, model, **kwargs), "doc_id", "ids"
        )

    direct_results = run_operators()
    monkeypatch.setattr(parcels, "MAX_DIRECT", 3)
    assert ShuffleRoute.among(count_shards(docs, 3000)).width > 1
    assert run_operators(shard_bytes=3000) == direct_results
