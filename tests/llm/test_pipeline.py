from __future__ import annotations

import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.support import create_dataframe, stored
from tillhouse.llm.jobs import piece_model
from tillhouse.llm.tables import DOCUMENT_COLUMNS, SCHEMAS


@pytest.fixture
def run_on(spark, tmp_path, out):
    def run_pipeline(rows: list[tuple]) -> dict[str, list]:
        documents = create_dataframe(spark, SCHEMAS["documents"], rows).selectExpr(
            "*", "1 AS rejected", "2 AS copies"
        )
        documents.write.parquet(str(tmp_path / "documents.parquet"))
        corpus_pipeline.run(spark, str(tmp_path), out)
        stages = {
            name: spark.read.parquet(f"{out}/{name}")
            for name, _ in corpus_pipeline.STAGES
        }
        assert all(
            stage.dtypes == documents.select(*DOCUMENT_COLUMNS).dtypes
            for stage in list(stages.values())[:-1]
        )
        return {name: stage.collect() for name, stage in stages.items()}

    return run_pipeline


def test_each_stage_transforms_previous_stage_output(run_on, corpus):
    sample = stored(corpus, "documents")[:300]
    vocabulary = " ".join(row["text"] for row in sample if row["lang"] == "en").split()
    # Build synthetic documents from the sample vocabulary, each targeting one stage's filter.
    first, second, footer = (
        " ".join(random.Random(n).choices(vocabulary, k=n)) for n in (200, 150, 12)
    )
    synthetic_texts = {
        -9: f"{first}\n{footer}",
        -8: f"{second}\n{footer}!",
        -7: f"{first}\n{footer}",
        -6: f"{first} and some more",
        -5: "0123 4567",
        -4: None,
    }
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in synthetic_texts.items()
    ]
    stages = run_on([tuple(row.values()) for row in sample] + rows + rows[:1])

    retained_ids = {
        name: sorted(row.doc_id for row in stage_rows if row.doc_id < 0)
        for name, stage_rows in stages.items()
    }
    assert retained_ids["language_id"] == [-9, -9, -8, -7, -6]
    assert retained_ids["line_dedup"] == [-9, -9, -8, -6] and retained_ids[
        "near_dedup"
    ] == [-9, -8]
    assert (-8, second, "en", None, len(second)) in stages["near_dedup"]
    copies = Counter(stages["source_mixing"])
    assert set(copies) <= set(stages["near_dedup"]) and set(copies.values()) == {1, 2}
    decode = SentencePieceProcessor(model_proto=piece_model().serialized).decode
    decoded = Counter(
        (row.doc_id, decode(row.token_ids)) for row in stages["sentencepiece"]
    )
    assert decoded == Counter((row.doc_id, row.text) for row in stages["source_mixing"])


def test_empty_corpus_produces_empty_stage_outputs(run_on):
    assert not any(run_on([]).values())


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("language_id", [3, 4, 4, 5]),
        ("line_dedup", [1, 2, 3, 4, 4]),
        ("near_dedup", [1, 2, 3, 4]),
        ("source_mixing", [1, 1, 2, 2, 3, 4, 4, 4, 4, 5, 5]),
        ("sentencepiece", [1, 2, 3, 4, 4, 5]),
    ],
)
def test_each_stage_handles_null_empty_long_duplicate_and_tied_rows(
    spark, corpus, stage, kept
):
    vocabulary = " ".join(
        row["text"] for row in stored(corpus, "documents") if row["lang"] == "en"
    ).split()
    long_text, short_text = (
        " ".join(random.Random(count).choices(vocabulary, k=count))
        for count in (60_000, 50)
    )
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, long_text, None),
        (4, short_text, "a"),
        (4, short_text, "a"),
        (5, short_text, "a"),
    ]
    documents = create_dataframe(
        spark,
        SCHEMAS["documents"],
        [(doc_id, text, None, source, None) for doc_id, text, source in rows],
    )

    result = dict(corpus_pipeline.STAGES)[stage](
        spark, documents.selectExpr("*", "1 AS score", "2 AS size"), corpus
    )

    assert sorted(row.doc_id for row in result.collect()) == kept
