from __future__ import annotations

import random
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate, product

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.support import TEXTS_SCHEMA, create_dataframe, stored
from tillhouse.llm import alignment, jobs, spill_runs
from tillhouse.llm.alignment import align_tokens, count_links
from tillhouse.llm.byte_tokenizers import ByteTokenizer, load_tokenizer

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces \n\n\tand tabs  ",
    "a piece's own space ▁ cannot be spelled",
    "<|endoftext|> <s></s><unk><0x41> are plain text",
    "naïve 東京 🙂👩‍👩‍👧 \0\x7f� \u0085ﬁ 1234567",
    "=" * 3001 + " " * 777 + "a" * 2000,
    "the same",
    "the same",
]


@pytest.fixture(scope="module")
def tokenizers():
    return [
        load_tokenizer(jobs.tokenizer_path(name))
        for name in (jobs.BYTE_MODEL, jobs.PIECE_MODEL)
    ]


@pytest.fixture(scope="module")
def plain_groups():
    """Reference aligner using each tokenizer's native library. Each character of a byte-level token is one byte."""
    bpe = Tokenizer.from_file(jobs.tokenizer_path(jobs.BYTE_MODEL))
    bpe.encode_special_tokens = True
    sp_model = sentencepiece.SentencePieceProcessor(
        model_file=jobs.tokenizer_path(jobs.PIECE_MODEL)
    )

    @cache
    def decode_piece(token_id):
        piece = sp_model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if sp_model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text):
        if (
            not text
            or b"".join(map(decode_piece, ids_b := sp_model.encode(text)))
            != f" {text}".encode()
        ):
            return []
        encoded = bpe.encode(f" {text}", add_special_tokens=False)
        ids_by_end_a = dict(zip(accumulate(map(len, encoded.tokens)), encoded.ids))
        ids_by_end_b = dict(
            zip(accumulate(len(decode_piece(token_id)) for token_id in ids_b), ids_b)
        )
        groups = [([], [])]
        for end in sorted(ids_by_end_a | ids_by_end_b):
            for token_ids, ids_by_end in zip(groups[-1], (ids_by_end_a, ids_by_end_b)):
                token_ids += [ids_by_end[end]] if end in ids_by_end else []
            groups += [([], [])] if end in ids_by_end_a and end in ids_by_end_b else []
        return groups[:-1]

    return align_text


def reference_link_counts(documents):
    """Compute the expected document rows and token pair rows from each document's (id, groups)."""
    links = [
        [pair for group in groups for pair in product(*group)]
        for _, groups in documents
    ]
    counts = Counter(pair for doc_links in links for pair in set(doc_links))
    max_counts = defaultdict(int)
    for (id_a, _), count in counts.items():
        max_counts[id_a] = max(max_counts[id_a], count)
    document_rows = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(doc_links),
            sum(counts[pair] == max_counts[pair[0]] for pair in doc_links),
            sum(counts[pair] for pair in doc_links),
            ";".join(
                "|".join(",".join(map(str, token_ids)) for token_ids in group)
                for group in groups
            ),
        )
        for (doc_id, groups), doc_links in zip(documents, links)
    ]
    return document_rows, [
        (*pair, count, count == max_counts[pair[0]]) for pair, count in counts.items()
    ]


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    runs=st.lists(
        st.dictionaries(st.integers(0, 30) | st.just(2**63 - 1), st.integers(1, 2**40)),
        max_size=6,
    )
)
def test_merge_runs_sums_counts_by_key_across_frames(runs):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(spill_runs, "FRAME_RECORDS", 3)
        serialized_runs = [
            spill_runs.write_run(
                [np.array(sorted(run.items()), np.int64).reshape(-1, 2).T]
            )
            for run in runs
        ]
    merged = [
        record
        for frame in spill_runs.merge_runs(serialized_runs)
        for record in zip(*frame)
    ]
    assert merged == sorted(sum(map(Counter, runs), Counter()).items())


def test_job_matches_brute_force_on_sample_data(spark, corpus, plain_groups):
    rows, _ = reference_link_counts(
        [
            (row["doc_id"], plain_groups(row["text"]))
            for row in stored(corpus, "documents")
        ]
    )
    expected = [
        (*fields, groups and sha256(groups.encode()).hexdigest())
        for *fields, groups in rows
    ]
    result_df = jobs.token_alignments(spark, corpus)

    assert (
        result_df.columns
        == "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256".split()
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_counts_match_reference_with_many_spills_frames_and_merge_levels(
    spark, corpus, tokenizers, plain_groups, monkeypatch
):
    monkeypatch.setattr(alignment, "SLICE_BYTES", 500)
    monkeypatch.setattr(spill_runs, "FRAME_RECORDS", 7)
    texts = EDGE_CASE_TEXTS + [row["text"] for row in stored(corpus, "documents")[:30]]
    rows = [*enumerate(texts), (None, "no id"), (None, "no id"), (3, texts[3])]
    input_df = (
        create_dataframe(spark, TEXTS_SCHEMA, rows)
        .repartition(2)
        .withColumns(dict.fromkeys(["row", "groups", "n_a"], lit("x")))
    )

    link_counts = count_links(
        input_df, *tokenizers, buffer_records=200, radix_bits=1, fan_in=3
    )

    expected_documents, expected_pairs = reference_link_counts(
        [(doc_id, plain_groups(text)) for doc_id, text in rows]
    )
    assert Counter(map(tuple, link_counts.documents.collect())) == Counter(
        expected_documents
    )
    assert sorted(map(tuple, link_counts.pairs.collect())) == sorted(expected_pairs)
    assert [row[0] for row in expected_documents if not row[1]] == [0, 1, 4]


def test_aligned_ids_match_native_tokenizer_libraries(spark, tokenizers, plain_groups):
    rng = random.Random(0)
    alphabet = [*"abest  \n\t'1é中🙂.　\u001c", "'ll", " " * 256, "\n" * 300]
    texts = (
        EDGE_CASE_TEXTS
        + ["".join(rng.choices(alphabet, k=25)) for _ in range(400)]
        + ["A long text, 42. " * 40_000]
    )
    aligned_df = align_tokens(
        create_dataframe(spark, TEXTS_SCHEMA, enumerate(texts)).withColumn(
            "ids_a", lit(0)
        ),
        *tokenizers,
    )

    for row in aligned_df.collect():
        groups = plain_groups(row.text)
        for side, suffix in enumerate("ab"):
            assert row[f"ids_{suffix}"] == [
                token_id for group in groups for token_id in group[side]
            ]
            assert row[f"sizes_{suffix}"] == [len(group[side]) for group in groups]


def test_counts_span_with_no_shared_boundaries_without_materializing_links(spark):
    even_tokenizer = ByteTokenizer(
        [b" x", b"xx", b"x"],
        lambda: lambda texts: [[0, *[1] * 99_999, 2] for _ in texts],
    )
    odd_tokenizer = ByteTokenizer(
        [b" ", b"xx"], lambda: lambda texts: [[0, *[1] * 100_000] for _ in texts]
    )
    link_counts = count_links(
        create_dataframe(
            spark, TEXTS_SCHEMA, [(1, "x" * 200_000), (2, "x" * 200_000), (3, "y")]
        ),
        even_tokenizer,
        odd_tokenizer,
        keep=(),
    )

    n_links = 100_001**2
    expected = [
        (doc_id, 100_001, 100_001, 1, n_links, n_links, 2 * n_links)
        for doc_id in (1, 2)
    ]
    assert sorted(link_counts.documents.collect()) == [*expected, (3, 0, 0, 0, 0, 0, 0)]


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["empty", "without tokens"])
def test_input_without_links_returns_no_pairs(spark, tokenizers, rows):
    link_counts = count_links(create_dataframe(spark, TEXTS_SCHEMA, rows), *tokenizers)
    assert (
        link_counts.documents.collect() == [(1, 0, 0, 0, 0, 0, 0, "")] * len(rows)
        and link_counts.pairs.count() == 0
    )


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set the variable TOKENIZER_DIR"):
        jobs.piece_model()
