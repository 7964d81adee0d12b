"""Load a SentencePiece model file into an Arrow table of pieces."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from genoloom.llm.support.vocabularies import read_vocabulary

# SentencePiece represents a space with this symbol. We keep plain spaces, which take one byte instead of three.
SPACE_SYMBOL = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class PieceModel:
    """A byte-pair or unigram model with byte fallback.

    `pieces` lists the pieces that an encoding can hold, with id and score: single characters first, and then, in a
    byte-pair model, by priority. There each is the merge of two others, whose places in the list are `left` and
    `right`, and `last_tied` is the last place with the same priority.
    """

    definition: bytes
    merges: bool
    pieces: pa.Table
    longest: int
    first_byte_id: int

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a model file. Raises `ValueError` if the lattice cannot reproduce its encodings exactly."""
        definition = read_vocabulary(path)
        proto = ModelProto.FromString(definition)
        piece_types = ModelProto.SentencePiece
        ids = {piece.piece: index for index, piece in enumerate(proto.pieces)}
        scores = {
            piece.piece: piece.score
            for piece in proto.pieces
            if piece.type == piece_types.NORMAL
        }
        first_byte_id = ids.get("<0x00>", 0)
        if any(
            ids.get(f"<0x{byte:02X}>") != first_byte_id + byte for byte in range(256)
        ):
            raise ValueError("The model has no byte fallback.")
        if any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in proto.pieces
        ):
            raise ValueError("User-defined and unused pieces are not supported.")
        if proto.trainer_spec.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM):
            raise ValueError("Only byte-pair and unigram models are supported.")
        is_bpe = proto.trainer_spec.model_type == TrainerSpec.BPE
        return cls(
            definition,
            is_bpe,
            _build_piece_table(scores, ids, is_bpe),
            max(map(len, scores)),
            first_byte_id,
        )

    def separable_bytes(self) -> np.ndarray:
        """Return a mask of the byte pairs that no piece or character spans, indexed by `256 * left + right`."""
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        for left, right in {
            pair
            for piece in self.pieces["piece"].to_pylist()
            for pair in pairwise(piece.encode())
        }:
            separable[left, right] = False
        return separable.ravel()


def _build_piece_table(
    scores: dict[str, float], ids: dict[str, int], is_bpe: bool
) -> pa.Table:
    right_lengths = {
        piece: _find_last_merge(piece, scores) if is_bpe else 0 for piece in scores
    }
    reachable = [
        piece
        for piece, right_length in right_lengths.items()
        if right_length is not None
    ]
    reachable.sort(
        key=lambda piece: (len(piece) > 1, -scores[piece] * is_bpe, len(piece))
    )
    index_by_piece = {piece: index for index, piece in enumerate(reachable)}
    last_index_by_score = {
        scores[piece]: index for piece, index in index_by_piece.items()
    }
    columns = {
        "piece": [piece.replace(SPACE_SYMBOL, " ") for piece in reachable],
        "id": [ids[piece] for piece in reachable],
        "score": [scores[piece] for piece in reachable],
        "left": [
            (
                index_by_piece[piece[: -right_lengths[piece]]]
                if right_lengths[piece]
                else None
            )
            for piece in reachable
        ],
        "right": [
            (
                index_by_piece[piece[-right_lengths[piece] :]]
                if right_lengths[piece]
                else None
            )
            for piece in reachable
        ],
        "last_tied": [last_index_by_score[scores[piece]] for piece in reachable],
    }
    column_types = dict.fromkeys(columns, pa.int64()) | {
        "piece": pa.string(),
        "score": pa.float64(),
    }
    return pa.table(columns, pa.schema(column_types))


def _find_last_merge(piece: str, scores: dict[str, float]) -> int | None:
    """Return the length of the right part in the final merge of `piece`: 0 for a character, None if unreachable.

    A piece is formed by the same merges inside a word as in isolation, so no other split needs to be considered.
    """
    parts = list(piece)
    right_length = 0
    previous_score = math.inf
    while len(parts) > 1:
        pair_scores = [
            scores.get(left + right, -math.inf) for left, right in pairwise(parts)
        ]
        best_score = max(pair_scores)
        if best_score == -math.inf:
            return None
        if best_score > previous_score:
            raise ValueError(f"The piece {piece!r} outranks one of its own parts.")
        index = pair_scores.index(best_score)
        right_length = len(parts[index + 1])
        previous_score = best_score
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return right_length
