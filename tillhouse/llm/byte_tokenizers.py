"""Tokenizers that map every token to known bytes, so the output of two tokenizers can be aligned.

Tokenizer files are read on the driver and serialized with the tasks, so executors do not need access to them.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken

# Pre-tokenization regex for byte-level BPE. Whitespace is matched 256 characters at a time where possible, which gives
# the same splits as the standard pattern but avoids a regex stack overflow on runs of millions of characters.
BYTE_LEVEL_SPLIT = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|(?:\s{256})*\s+(?!\S)|\s"""

# Byte-level vocabularies map these bytes to the same code points, and all other bytes to code points from U+0100 up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

Encoder = Callable[[list[str]], Sequence[Sequence[int]]]


@dataclass(frozen=True)
class ByteTokenizer:
    """The bytes of each token id (``tokens``) and a factory that tasks call to create an encoder (``start``).

    The encoder prepends a space to each text. It adds no special tokens and treats any in the input as plain text.
    """

    tokens: Sequence[bytes]
    start: Callable[[], Encoder]


def load_tokenizer(path: str) -> ByteTokenizer:
    """Load a byte-level BPE from a ``tokenizers`` ``.json`` file, or a SentencePiece model from any other file."""
    content = Path(path).read_bytes()
    return (
        _load_byte_level_bpe(json.loads(content))
        if path.endswith(".json")
        else _load_sentencepiece(content)
    )


def _load_byte_level_bpe(config: dict) -> ByteTokenizer:
    """Load BPE merges into ``tiktoken``, which is several times faster than ``tokenizers`` and tracks no offsets."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    uses_default_split = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if model.get("type") != "BPE" or config.get("normalizer") or not uses_default_split:
        raise ValueError(
            "only a byte-level BPE with the usual split rule and no normalizer can be read from JSON"
        )
    if not all(token["special"] for token in config.get("added_tokens", ())):
        raise ValueError("added tokens must be special ones")
    non_printable_bytes = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
    code_point_to_byte = {0x100 + i: byte for i, byte in enumerate(non_printable_bytes)}

    def token_to_bytes(token: str) -> bytes:
        return token.translate(code_point_to_byte).encode("latin-1", "replace")

    vocabulary = model["vocab"]
    merged_tokens = ("".join(merge).replace(" ", "") for merge in model["merges"])
    tokens_by_rank = list(
        dict.fromkeys(
            [*(token for token in vocabulary if len(token) == 1), *merged_tokens]
        )
    )
    ranks = {token_to_bytes(token): rank for rank, token in enumerate(tokens_by_rank)}
    rank_to_id = np.array([vocabulary[token] for token in tokens_by_rank], np.int32)

    def make_encoder() -> Encoder:
        encoding = tiktoken.Encoding(
            "bpe", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
        )
        return lambda texts: [
            rank_to_id[encoding.encode_to_numpy(f" {text}")] for text in texts
        ]

    id_to_token = {token_id: token for token, token_id in vocabulary.items()}
    return ByteTokenizer(
        [token_to_bytes(id_to_token.get(i, "")) for i in range(max(id_to_token) + 1)],
        make_encoder,
    )


def _load_sentencepiece(model: bytes) -> ByteTokenizer:
    """Load a serialized SentencePiece model, which adds the leading space itself."""

    def make_encoder() -> Encoder:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: processor.encode(texts, num_threads=1)

    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)

    def id_to_bytes(token_id: int) -> bytes:
        piece = tokenizer.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    return ByteTokenizer(
        [id_to_bytes(token_id) for token_id in range(len(tokenizer))], make_encoder
    )
