"""SentencePiece model loading, and lattice path selection for unigram and BPE models."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

SPACE_MARK = "▁"

# In a unigram model, an out-of-vocabulary character scores this much below the rarest piece.
UNKNOWN_PENALTY = 10

# Sentinel piece ids for lattice positions that have not been reached yet or that start a path.
UNREACHED, ORIGIN = -1, -2

# A lattice edge: (end position, start position, piece id).
Edge = tuple[int, int, int]


@dataclass(frozen=True)
class PieceModel:
    """Model data needed for encoding and decoding. It is serialized with each task and grows with the vocabulary.

    Attributes:
        pieces: Maps the text of each normal piece, with plain spaces, to its id.
        surfaces: The bytes that each id decodes to.
        byte_ids: The ids of the 256 byte fallback pieces, which encode out-of-vocabulary characters.
        control_ids: The ids of control tokens, which decode to no text.
    """

    serialized: bytes
    is_bpe: bool
    adds_space: bool
    pieces: dict[str, int]
    scores: list[float]
    surfaces: list[bytes]
    unknown_id: int
    byte_ids: list[int]
    control_ids: frozenset[int]


def load_piece_model(path: str) -> PieceModel:
    """Load a BPE or unigram model from a local file on the driver."""
    serialized = Path(path).read_bytes()
    proto = ModelProto.FromString(serialized)
    piece_types = ModelProto.SentencePiece
    trainer_spec = proto.trainer_spec
    pieces_by_type: dict[int, dict[str, int]] = {
        piece_type: {} for piece_type in piece_types.Type.values()
    }
    for piece_id, piece in enumerate(proto.pieces):
        pieces_by_type[piece.type][piece.piece.replace(SPACE_MARK, " ")] = piece_id
    if (
        trainer_spec.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM)
        or trainer_spec.treat_whitespace_as_suffix
    ):
        raise ValueError(
            "only BPE and unigram models whose pieces begin with their space are supported"
        )
    if (
        pieces_by_type[piece_types.USER_DEFINED]
        or pieces_by_type[piece_types.UNUSED]
        or not trainer_spec.byte_fallback
    ):
        raise ValueError(
            "a model must fall back on bytes, and have no user-defined or unused pieces"
        )
    if (
        not set("".join(pieces_by_type[piece_types.NORMAL]))
        <= pieces_by_type[piece_types.NORMAL].keys()
    ):
        raise ValueError("every character of a piece must be a piece itself")

    (unknown_id,) = pieces_by_type[piece_types.UNKNOWN].values()
    byte_ids = [
        pieces_by_type[piece_types.BYTE][f"<0x{byte:02X}>"] for byte in range(256)
    ]
    surfaces = {
        piece_id: text.encode()
        for text, piece_id in pieces_by_type[piece_types.NORMAL].items()
    }
    surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
    surfaces[unknown_id] = trainer_spec.unk_surface.encode()
    return PieceModel(
        serialized=serialized,
        is_bpe=trainer_spec.model_type == TrainerSpec.BPE,
        adds_space=proto.normalizer_spec.add_dummy_prefix,
        pieces=pieces_by_type[piece_types.NORMAL],
        scores=[piece.score for piece in proto.pieces],
        surfaces=[surfaces.get(piece_id, b"") for piece_id in range(len(proto.pieces))],
        unknown_id=unknown_id,
        byte_ids=byte_ids,
        control_ids=frozenset(pieces_by_type[piece_types.CONTROL].values()),
    )


class UnigramRelaxation:
    """Viterbi edge relaxation for unigram models, which selects the path with the highest total score."""

    def __init__(self, model: PieceModel) -> None:
        self._scores = list(model.scores)
        self._scores[model.unknown_id] = (
            min(model.scores[piece_id] for piece_id in model.pieces.values())
            - UNKNOWN_PENALTY
        )

    def relax(
        self, edges: Iterable[Edge], last_piece: list[int], backpointers: list[int]
    ) -> None:
        """Relax the sorted edges, recording each position's last piece and that piece's start position in place."""
        scores = self._scores
        best_scores = [0.0] * len(last_piece)
        for end, start, piece_id in edges:
            score = best_scores[start] + scores[piece_id]
            if last_piece[end] == UNREACHED or score > best_scores[end]:
                best_scores[end], last_piece[end], backpointers[end] = (
                    score,
                    piece_id,
                    start,
                )


class BpeRelaxation:
    """Edge relaxation for BPE models, whose scores are merge priorities and must not be summed.

    A sequence of pieces is the BPE encoding of a text if and only if every adjacent pair is the BPE encoding of its
    own text (Berglund and van der Merwe, 2023). So exactly one edge into each position is compatible with the piece
    that ends where the edge starts. Pair compatibility checks are cached.
    """

    MAX_REMEMBERED = 1_000_000

    def __init__(self, model: PieceModel) -> None:
        self._scores = {
            text: model.scores[piece_id] for text, piece_id in model.pieces.items()
        }
        self._texts = {piece_id: text for text, piece_id in model.pieces.items()}
        self._stable: list[dict[int, bool]] = [{} for _ in model.scores]

    def relax(
        self, edges: Iterable[Edge], last_piece: list[int], backpointers: list[int]
    ) -> None:
        """Relax the sorted edges, recording each position's last piece and that piece's start position in place."""
        if sum(map(len, self._stable)) > self.MAX_REMEMBERED:
            self._stable = [{} for _ in self._stable]
        cache = self._stable
        for end, start, piece_id in edges:
            if last_piece[end] == UNREACHED:
                is_compatible = cache[piece_id].get(last_piece[start])
                if is_compatible is None:
                    is_compatible = cache[piece_id][last_piece[start]] = (
                        self._are_stable(last_piece[start], piece_id)
                    )
                if is_compatible:
                    last_piece[end], backpointers[end] = piece_id, start

    def _are_stable(self, *piece_ids: int) -> bool:
        """Check whether BPE merges (highest score first, then leftmost) reproduce these pieces from their characters."""
        texts = [
            self._texts[piece_id] for piece_id in piece_ids if piece_id in self._texts
        ]
        symbols = list("".join(texts))
        get_score = self._scores.get
        scores = [
            get_score(left + right, -math.inf) for left, right in pairwise(symbols)
        ]
        while scores and (best_score := max(scores)) > -math.inf:
            merge_index = scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)
            del scores[merge_index]
            if merge_index:
                scores[merge_index - 1] = get_score(
                    symbols[merge_index - 1] + symbols[merge_index], -math.inf
                )
            if merge_index < len(scores):
                scores[merge_index] = get_score(
                    symbols[merge_index] + symbols[merge_index + 1], -math.inf
                )
        return symbols == texts
