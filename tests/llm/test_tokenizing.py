from __future__ import annotations

import random

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.support import TEXTS_SCHEMA, create_dataframe, stored
from tillhouse.llm import tokenizing
from tillhouse.llm.jobs import document_tokens, piece_model
from tillhouse.llm.tokenizing import decode_ids, encode_texts


@pytest.fixture(scope="module")
def model():
    return piece_model()


def generate_edge_case_texts(model) -> list[str]:
    """Concatenate random vocabulary pieces, whitespace runs, control strings and out-of-vocabulary characters."""
    rng = random.Random(0)
    edge_cases = [
        " ",
        "   ",
        " " * 19,
        "\n",
        "\x00",
        "<s>",
        "<0x41>",
        "𓀀",
        "�",
        "=" * 23,
        "ﬁ",
    ]
    fragments = list(model.pieces) + edge_cases * 900
    return ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3_000)]


def collect_encoded_texts(spark, model, texts: list[str | None]) -> list[dict]:
    documents = create_dataframe(spark, TEXTS_SCHEMA, enumerate(texts)).coalesce(2)
    return encode_texts(documents, model).drop("text").toArrow().to_pylist()


def reference_token_ids(model, texts: list[str]) -> list[list[int]]:
    return SentencePieceProcessor(model_proto=model.serialized).encode(
        texts, num_threads=1
    )


def test_job_token_ids_match_sentencepiece(spark, corpus, model):
    texts = [
        row["text"]
        for row in sorted(stored(corpus, "documents"), key=lambda row: row["doc_id"])
    ]
    rows = document_tokens(spark, corpus).toArrow().sort_by("doc_id").to_pylist()
    assert [row["token_ids"] for row in rows] == reference_token_ids(model, texts)
    assert all(
        row["lossless"] and row["n_tokens"] == len(row["token_ids"]) for row in rows
    )


def test_encoding_matches_sentencepiece_on_edge_cases_and_long_texts(
    spark, model, monkeypatch
):
    monkeypatch.setattr(tokenizing, "MAX_KNOWN_BYTES", 100_000)
    long_texts = [
        "a" * 100_001,
        " " * 20_003,
        "word, " * 400_000,
        "语言" * 20_000,
        "-" * 5_001,
    ]
    texts = long_texts + generate_edge_case_texts(model)
    rows = collect_encoded_texts(spark, model, texts)
    assert [row["token_ids"] for row in rows] == reference_token_ids(
        model, texts
    ) and all(row["lossless"] for row in rows)


def test_unigram_model_selects_highest_scoring_segmentation(spark, model, tmp_path):
    # Reuse the vocabulary with synthetic scores whose sums are exact in single precision.
    proto = ModelProto.FromString(model.serialized)
    rng = random.Random(1)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in proto.pieces:
        piece.score = -rng.randint(64, 1_024) / 64
    (path := tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    unigram = piece_model(str(path))
    texts = generate_edge_case_texts(model)
    assert [
        row["token_ids"] for row in collect_encoded_texts(spark, unigram, texts)
    ] == reference_token_ids(unigram, texts)


def test_handles_null_empty_duplicate_and_lossy_texts(spark, model):
    rows = [
        (1, None),
        (1, ""),
        (None, " two  spaces"),
        (None, " two  spaces"),
        (3, "a▁b"),
    ]
    documents = (
        create_dataframe(spark, TEXTS_SCHEMA, rows)
        .coalesce(1)
        .selectExpr("*", "'x' AS token_ids", "1 AS value")
    )
    decoded = decode_ids(encode_texts(documents, model), model).collect()
    assert [row.text for row in decoded] == [
        "",
        "",
        " two  spaces",
        " two  spaces",
        "a b",
    ]
    assert [(row.lossless, row.value) for row in decoded] == [(True, 1)] * 4 + [
        (False, 1)
    ] and not decoded[0].token_ids
    assert encode_texts(documents.limit(0), model).count() == 0


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model):
    rng = random.Random(2)
    ids = [0, 1, 2, 35, 258] * 3_000 + list(range(259, 32_000))
    id_sequences = [rng.choices(ids, k=rng.randint(1, 6)) for _ in range(500)]
    edge_cases = [None, [], [None, -1, 10**6]]
    decoded = decode_ids(
        create_dataframe(
            spark, "token_ids array<int>", zip(id_sequences + edge_cases)
        ).coalesce(1),
        model,
    ).collect()
    expected = SentencePieceProcessor(model_proto=model.serialized).decode(id_sequences)
    assert [row.text for row in decoded] == [*expected, "", "", " ⁇ " * 3]
