"""Corpus preprocessing pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except
the last return the ``documents`` columns and drop any others. Every stage accepts an empty table and processes
texts of any length without truncation.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from tillhouse.llm.jobs import MIX_OPTIONS, piece_model
from tillhouse.llm.language import fit_dictionaries, identify_languages
from tillhouse.llm.line_dedup import drop_repeated_lines
from tillhouse.llm.mixing import mix_sources, explode_copies
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.tables import DOCUMENT_COLUMNS, held_out, read_corpus_table
from tillhouse.llm.tokenizing import encode_texts
from tillhouse.session import new_scratch_path

log = logging.getLogger(__name__)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, e.g. due to a tie, null text or text without letters.

    The language model is trained on the ``documents`` table in ``sf_dir``. A null ``lang`` is filled with the
    prediction. Duplicate rows are either all kept or all dropped.
    """
    train_df = read_corpus_table(spark, sf_dir, "documents").filter(~held_out())
    identified_df = identify_languages(docs, fit_dictionaries(train_df)).filter(
        ~col("rejected")
    )
    return identified_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, drop documents that lose all their words, and recompute ``n_chars``.

    A duplicate line is kept in the document with the smallest id, including duplicates of that row. Null and
    empty texts are kept.
    """
    deduplicated_df = drop_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
    filtered_df = deduplicated_df.filter(
        (col("lines_removed") == 0) | col("text").rlike(r"\S")
    )
    return filtered_df.withColumn("n_chars", length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, and drop duplicate rows.

    Documents with null or empty text, no words or a null id never match another document.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the target source weights, emitting each document 0, 1 or 2 times with the same ``doc_id``.

    Documents with a null source are treated as one source, and null or empty text counts as zero words. Duplicate
    rows get the same random draw, so they are sampled the same number of times.
    """
    return explode_copies(mix_sources(docs, **MIX_OPTIONS)).select(*DOCUMENT_COLUMNS)


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with SentencePiece and flag whether the token ids decode to the original text.

    Null or empty text produces no tokens. Duplicate rows are kept, and merge score ties are broken left to right.
    """
    return encode_texts(docs, piece_model()).select(
        "doc_id", "lang", "source", "token_ids", "n_tokens", "lossless"
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("sentencepiece", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the output of the last stage.

    Each stage writes Parquet to a subdirectory named after it, which the next stage reads. These subdirectories
    must not already exist in ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
    """
    base_dir = output_dir or new_scratch_path(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        input_df = docs
        docs = spark.read.parquet(f"{base_dir}/{name}")
        log.info("%s: %d rows in, %d rows out", name, input_df.count(), docs.count())
    return docs
