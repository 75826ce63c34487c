"""SentencePiece encoding and decoding of whole texts.

Each task splits a batch of texts at positions that no piece can span, and concatenates the distinct fragments.
It looks up every piece in the suffix array of that text, sorts the matches by position to form the edges of a
lattice, and relaxes them from left to right. The resulting ids match those of the SentencePiece library, which is
used here only to apply the model's normalisation rules.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.batches import make_batch_udf, offsets, slices
from tillhouse.llm.columns import empty_if_null, with_fields
from tillhouse.llm.piece_model import (
    ORIGIN,
    SPACE_MARK,
    UNREACHED,
    UnigramRelaxation,
    Edge,
    PieceModel,
    BpeRelaxation,
)
from tillhouse.llm.suffix_array import SEPARATOR, PatternSet

# Per-task memory limits: bytes per lattice, edges unpacked per chunk, and the size of the fragment cache.
LATTICE_BYTES = 1 << 18
EDGES_AT_ONCE = 1 << 16
MAX_KNOWN_BYTES = 4 << 20


def encode_texts(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each ``text`` in full and add the ``token_ids``, ``n_tokens`` and ``lossless`` columns.

    ``lossless`` is true if decoding the ids reproduces the text. It is false if normalisation changes the text,
    or if the text contains U+2581, which SentencePiece treats as a space. Control strings such as ``<s>`` are
    encoded as ordinary text, and no BOS or EOS token is added.

    Runs in one scan with no shuffle. Null text is treated as empty and produces no ids. Duplicate rows are
    preserved, and existing columns with these three names are overwritten.
    """

    def init_encoder():
        encoder = _Encoder(model)
        decoder = _Decoder(model)

        def encode(texts: pa.Array) -> list[pa.Array]:
            ids = encoder.encode(texts)
            return [
                ids,
                ids.value_lengths().cast(pa.int64()),
                pc.equal(decoder.decode(ids), texts),
            ]

        return encode

    encode_udf = make_batch_udf(
        init_encoder, "token_ids array<int>, n_tokens bigint, lossless boolean"
    )
    return with_fields(documents, encode_udf(empty_if_null("text")))


def decode_ids(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``text`` column, overwriting any existing one.

    Control ids produce no output, null or out-of-vocabulary ids decode to the unknown piece, and invalid
    UTF-8 becomes U+FFFD. A null list decodes to an empty string.
    """

    def init_decoder():
        decoder = _Decoder(model)
        return lambda ids: [decoder.decode(ids)]

    return with_fields(
        encoded,
        make_batch_udf(init_decoder, "text string")(coalesce("token_ids", array())),
    )


class _Encoder:
    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._normaliser = SentencePieceProcessor(model_proto=model.serialized)
        self._rule = BpeRelaxation(model) if model.is_bpe else UnigramRelaxation(model)
        patterns = [text.encode() for text in model.pieces]
        self._patterns = PatternSet(patterns)
        self._piece_ids = np.array(list(model.pieces.values()), np.int32)
        # Indexed by adjacent byte pair: a split is safe if no piece has the pair and its second byte starts a character.
        self._can_cut = np.ones((256, 256), bool)
        piece_bytes = np.frombuffer(b"\xff".join(patterns), np.uint8)
        self._can_cut[piece_bytes[:-1], piece_bytes[1:]] = self._can_cut[
            :, 0x80:0xC0
        ] = False
        self._forget()

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Only fragments not cached by earlier batches are segmented."""
        normalised = [
            self._normaliser.normalize(text).replace(SPACE_MARK, " ").encode()
            for text in texts.to_pylist()
        ]
        data = np.frombuffer(b"".join(normalised), np.uint8)
        bounds = offsets([len(text) for text in normalised])
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = self._can_cut.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_split[bounds] = True
        splits = np.flatnonzero(is_split).astype(np.int32)
        fragments = pa.Array.from_buffers(
            pa.binary(),
            len(splits) - 1,
            [None, pa.py_buffer(splits), pa.py_buffer(data)],
        )

        if self._known.nbytes > MAX_KNOWN_BYTES:
            self._forget()
        # Dictionary indices are assigned in order of first appearance, so cached fragments keep theirs.
        dict_array = pa.concat_arrays([self._known, fragments]).dictionary_encode()
        indices = dict_array.indices[len(self._known) :]
        uncached = dict_array.dictionary[len(self._known) :]
        chunks = slices(pc.binary_length(uncached).to_numpy(), LATTICE_BYTES)
        self._known_ids = pa.concat_arrays(
            [self._known_ids, *(self._segment(uncached[chunk]) for chunk in chunks)]
        )
        self._known = dict_array.dictionary
        token_ids = self._known_ids.take(indices)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(np.searchsorted(splits, bounds)), token_ids.values
        )

    def _segment(self, fragments: pa.Array) -> pa.ListArray:
        """Return the token ids of each fragment, using a single lattice for all fragments."""
        joined = b"\xff".join(fragments.to_numpy(zero_copy_only=False)) + b"\xff"
        text = np.frombuffer(joined, np.uint8) + np.uint8(1)
        ends = np.flatnonzero(text == SEPARATOR)
        last_piece = np.where(np.roll(text, 1) == SEPARATOR, ORIGIN, UNREACHED).tolist()
        backpointers = [0] * len(last_piece)
        self._rule.relax(self._edges(text), last_piece, backpointers)

        unknown_id = self._model.unknown_id
        byte_ids = self._model.byte_ids
        reversed_ids, counts = [], [0]
        for pos in reversed(ends.tolist()):
            while (piece := last_piece[pos]) != ORIGIN:
                if piece == unknown_id:
                    reversed_ids.extend(
                        byte_ids[byte]
                        for byte in reversed(joined[backpointers[pos] : pos])
                    )
                else:
                    reversed_ids.append(piece)
                pos = backpointers[pos]
            counts.append(len(reversed_ids))
        bounds = len(reversed_ids) - np.array(counts[::-1], np.int32)
        return pa.ListArray.from_arrays(bounds, np.array(reversed_ids[::-1], np.int32))

    def _edges(self, text: np.ndarray) -> Iterator[Edge]:
        """Return the lattice edges sorted by end offset, longest first.

        Each piece match is an edge, and each character without a piece of its own gets an unknown-piece edge.
        """
        starts, pattern_idx = self._patterns.occurrences(text)
        ends, pieces = (
            starts + self._patterns.lengths[pattern_idx],
            self._piece_ids[pattern_idx],
        )

        char_starts = np.flatnonzero((text - np.uint8(1)) & 0xC0 != 0x80)
        char_ends = np.zeros(len(text), np.int64)
        char_ends[char_starts[:-1]] = char_starts[1:]
        char_ends[starts[ends == char_ends[starts]]] = char_ends[text == SEPARATOR] = 0
        missing = np.flatnonzero(char_ends)
        starts, ends = np.append(starts, missing), np.append(ends, char_ends[missing])
        pieces = np.append(pieces, np.full(len(missing), self._model.unknown_id))

        order = np.argsort(ends << 32 | starts)
        chunks = np.array_split(order, len(order) // EDGES_AT_ONCE + 1)
        return chain.from_iterable(
            zip(ends[idx].tolist(), starts[idx].tolist(), pieces[idx].tolist())
            for idx in chunks
        )


class _Decoder:
    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._surfaces = pa.array(model.surfaces, pa.binary())
        self._spaced = {
            piece
            for text, piece in model.pieces.items()
            if model.adds_space and text.startswith(" ")
        }

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, stripping the prefix space added during encoding."""
        model = self._model
        bounds = offsets(ids.value_lengths().to_numpy())
        flat_ids = ids.flatten().fill_null(model.unknown_id).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            model.unknown_id,
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(
                bounds.astype(np.int32), self._surfaces.take(flat_ids)
            ),
            b"",
        )
        texts = []
        for content, token_ids in zip(
            joined.to_pylist(), np.split(flat_ids, bounds[1:-1])
        ):
            first_piece = next(
                (piece for piece in token_ids if piece not in model.control_ids), None
            )
            texts.append(
                content[first_piece in self._spaced :].decode(errors="replace")
            )
        return pa.array(texts, pa.string())
