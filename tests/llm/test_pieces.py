"""Tests that lattice tokenization matches SentencePiece and that token IDs decode to the original text."""

import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from genoloom.llm import queries
from genoloom.llm.support.vocabularies import resolve_vocabulary_path
from genoloom.llm.tokens import pieces as encoding
from genoloom.llm.tokens.lattice import segment_words
from genoloom.llm.tokens.piece_model import PieceModel
from genoloom.llm.tokens.pieces import decode_pieces, encode_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_dataframe, get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(resolve_vocabulary_path(queries.PIECE_FILE))


def load_edited_model(model, tmp_path, edit):
    proto = ModelProto.FromString(model.definition)
    edit(proto)
    (tmp_path / "edited.model").write_bytes(proto.SerializeToString())
    return PieceModel.load(str(tmp_path / "edited.model"))


def make_adversarial_texts(model):
    """Generate texts with many competing merges: concatenated pieces, small-alphabet strings and very long words."""
    rng = random.Random(0)
    pieces = model.pieces["piece"].to_pylist()
    concatenated = [
        "".join(rng.choices(pieces, k=12)).replace(" ", "", 8) for _ in range(400)
    ]
    alphabets = ("a", "ab", "e s", "-=", "   x", "ino")
    repetitive = [
        "".join(rng.choices(alphabet, k=40))
        for alphabet in alphabets
        for _ in range(30)
    ]
    space_padded = [" " * count + "a" for count in range(40)]
    long_words = ["a" * 3001, "in" * 2**15, "x" + " " * (2**15 + 5), "ino" * 700]
    long_words += [
        char * count
        for char in "a -"
        for count in (126, 127, 128, 129, 239, 240, 255, 256, 257)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *concatenated,
        *repetitive,
        *space_padded,
        *long_words,
        generate_text(5000, 1).replace(" ", ""),
        generate_text(50_000, 2),
    ]


def assert_token_ids_match_reference(spark, model):
    processor = SentencePieceProcessor(model_proto=model.definition)
    rows = [
        *enumerate(make_adversarial_texts(model)),
        (None, "no id"),
        *[(1, "again")] * 9,
    ]
    encoded = encode_pieces(documents(spark, rows), model, shard_bytes=100_000)
    result = decode_pieces(encoded, model).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    for row in result:
        assert row.ids == (
            None if row.text is None else processor.encode(row.text)
        ), row.text


def test_bpe_ids_match_sentencepiece(spark, model):
    assert_token_ids_match_reference(spark, model)


def test_unigram_ids_match_sentencepiece(spark, model, tmp_path):
    def convert_to_unigram(proto):
        proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
        for index, piece in enumerate(proto.pieces):
            piece.score = -2 - index % 7

    assert_token_ids_match_reference(
        spark, load_edited_model(model, tmp_path, convert_to_unigram)
    )


def test_million_character_word_matches_sentencepiece(spark, model):
    word = "".join(random.Random(0).choices("ino", k=400_001)) + "a" * 600_000
    encoded = encode_pieces(documents(spark, [(1, word)]), model)
    assert encoded.toArrow()["ids"].to_pylist() == [
        SentencePieceProcessor(model_proto=model.definition).encode(word)
    ]


def test_lattice_plan_uses_broadcast_join_one_shuffle_and_no_python_udf(spark, model):
    words = make_dataframe(
        spark, "number int, word string", [(1, " lattice")]
    ).repartition("number")
    plan = get_physical_plan(segment_words(words, ["number"], model))
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and "BroadcastHashJoin" in plan
        and "Python" not in plan
    )


def test_preserves_extra_columns_and_handles_empty_input(spark, model):
    docs = with_conflicting_columns(documents(spark, [(1, None), (2, "")]))
    assert_columns_preserved(decode_pieces(encode_pieces(docs, model), model), "ids")
    assert (
        decode_pieces(encode_pieces(documents(spark, []), model), model).collect() == []
    )


def test_decodes_special_and_invalid_token_ids(spark, model):
    processor = SentencePieceProcessor(model_proto=model.definition)
    word_ids = processor.encode("word")
    id_sequences = [
        [1, *word_ids, 2],
        [None, *word_ids],
        [*word_ids, 99_999, -1],
        [*word_ids, model.first_byte_id + 0xE6],
        [],
    ]
    decoded = decode_pieces(
        make_dataframe(
            spark, "place int, ids array<int>", list(enumerate(id_sequences))
        ),
        model,
    )
    assert [text for _, text in collect_sorted_rows(decoded, "place", "text")] == [
        "word",
        "word",
        "word ⁇  ⁇ ",
        "word�",
        "",
    ]


def test_rejects_models_unsupported_by_lattice(model, tmp_path):
    with pytest.raises(ValueError, match="byte fallback"):
        load_edited_model(model, tmp_path, lambda proto: proto.pieces.pop(100))
    with pytest.raises(ValueError, match="outranks"):
        load_edited_model(
            model, tmp_path, lambda proto: setattr(proto.pieces[20_000], "score", -1.0)
        )


def test_supplied_documents_round_trip(spark, small_tables, model):
    processor = SentencePieceProcessor(model_proto=model.definition)
    rows = collect_sorted_rows(
        queries.read_table(spark, small_tables, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, ids := processor.encode(text), len(ids), True) for doc_id, text in rows
    ]
    assert (
        collect_sorted_rows(queries.piece_round_trip(spark, small_tables)) == expected
    )


def test_shard_is_assembled_in_batches(spark, model, monkeypatch):
    concatenate_rows = encoding.concatenate_rows
    processor = SentencePieceProcessor(model_proto=model.definition)

    def concatenate_with_size_limit(lists, counts):
        if len(lists) > 60_000:
            raise MemoryError("Too many words at once.")
        return concatenate_rows(lists, counts)

    monkeypatch.setattr(encoding, "concatenate_rows", concatenate_with_size_limit)
    # Synthetic input for one shard, with null and empty texts between texts that each fill a batch.
    texts = [
        text
        for seed in range(3)
        for text in (None, "", generate_text(50_000, seed), generate_text(20, seed))
    ]
    encoded = encode_pieces(
        documents(spark, list(enumerate(texts))).coalesce(1), model
    ).collect()
    expected = [None if text is None else processor.encode(text) for text in texts]
    assert [row.ids for row in sorted(encoded, key=lambda row: row.doc_id)] == expected
