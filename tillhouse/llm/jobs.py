"""Jobs that run the corpus operators on the tables in a data directory, using production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    length,
    sha2,
    size,
    sort_array,
    when,
)

from tillhouse.llm.alignment import LinkCounts, count_links
from tillhouse.llm.byte_tokenizers import load_tokenizer
from tillhouse.llm.chat import chat_windows
from tillhouse.llm.embedding_dedup import embedding_groups
from tillhouse.llm.html_text import extract_main_text, fit_block_weights
from tillhouse.llm.language import fit_dictionaries, identify_languages
from tillhouse.llm.license_texts import BASE_PHRASES
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.line_dedup import drop_repeated_lines
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.near_dedup import near_duplicate_groups
from tillhouse.llm.nearest import build_index, search_index
from tillhouse.llm.negatives import mine_hard_negatives
from tillhouse.llm.piece_model import PieceModel, load_piece_model
from tillhouse.llm.quality import fit_quality, score_quality
from tillhouse.llm.tables import held_out, read_corpus_table
from tillhouse.llm.tokenizing import encode_texts
from tillhouse.session import checkpoint_to_parquet

# Source weights cycle through 5, 2 and 1. The budget is 1.5x the corpus size, and each document is used at most twice.
MIX_OPTIONS = {"weights": (5, 2, 1), "budget": 1.5, "max_repeats": 2}

# Default tokenizer files, resolved against the ``TOKENIZER_DIR`` environment variable when no path is given.
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_MODEL = "byte_bpe_50k.json"


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 20, k: int = 20
) -> DataFrame:
    """Index all embeddings and find the ``k`` nearest neighbours of those whose id is divisible by ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % query_every == 0)
    return search_index(checkpoint_to_parquet(build_index(embeddings)), queries, k)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as training windows with their loss masks."""
    return chat_windows(read_corpus_table(spark, data_dir, "conversations"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_block_weights(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 75% of their five-word shingles."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    mixed_df = mix_sources(
        read_corpus_table(spark, data_dir, "documents"), **MIX_OPTIONS
    )
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.9."""
    return embedding_groups(read_corpus_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the labels in the training split and score every document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    )
    return score_quality(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines within edit distance 2 of an earlier line."""
    deduplicated_df = drop_repeated_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        "lines_removed",
    )


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids and check whether it round-trips losslessly."""
    encoded_df = encode_texts(
        read_corpus_table(spark, data_dir, "documents"), piece_model(model_path)
    )
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "lossless")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language dictionaries on the training split and predict the language of every document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, fit_dictionaries(documents.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def hard_negatives(
    spark: SparkSession, data_dir: str, anchor_every: int = 50
) -> DataFrame:
    """Mine training triples from the embeddings table, using ids divisible by ``anchor_every`` as anchors."""
    return mine_triples(read_corpus_table(spark, data_dir, "embeddings"), anchor_every)


def mine_triples(embeddings: DataFrame, anchor_every: int = 50) -> DataFrame:
    """Mine training triples from any labelled embeddings, using ids divisible by ``anchor_every`` as anchors."""
    return mine_hard_negatives(
        embeddings, embeddings.filter(col("vec_id") % anchor_every == 0)
    ).drop("label")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licences it names or quotes, and locate its ``BASE_PHRASES`` matches."""
    scanned_df = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    base_mentions = F.filter(
        "mentions", lambda mention: mention["phrase"].isin(*BASE_PHRASES)
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        size(base_mentions).cast("bigint").alias("n_base"),
        array_min(base_mentions["first_word"]).alias("first_word"),
        array_max(base_mentions["first_word"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_mentions["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def token_alignments(
    spark: SparkSession,
    data_dir: str,
    path_a: str | None = None,
    path_b: str | None = None,
) -> DataFrame:
    """Align each document's tokens across two tokenizers and report how frequent its links are in the corpus."""
    digest = (
        when(col("groups") == "", "")
        .otherwise(sha2("groups", 256))
        .alias("groups_sha256")
    )
    return _link_counts(spark, data_dir, path_a, path_b, digest).documents


def token_pairs(
    spark: SparkSession,
    data_dir: str,
    path_a: str | None = None,
    path_b: str | None = None,
) -> DataFrame:
    """Map one vocabulary to another: count documents per aligned token id pair and flag each id's best matches."""
    return _link_counts(spark, data_dir, path_a, path_b).pairs


def piece_model(path: str | None = None) -> PieceModel:
    """Load the SentencePiece model at ``path``, defaulting to ``PIECE_MODEL``."""
    return load_piece_model(path or tokenizer_path(PIECE_MODEL))


def tokenizer_path(name: str) -> str:
    """Resolve a file name against the directory in the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of {name}, or set the variable TOKENIZER_DIR to the folder that holds it"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _link_counts(
    spark: SparkSession,
    data_dir: str,
    path_a: str | None,
    path_b: str | None,
    *extra_cols: Column,
) -> LinkCounts:
    paths = path_a or tokenizer_path(BYTE_MODEL), path_b or tokenizer_path(PIECE_MODEL)
    return count_links(
        read_corpus_table(spark, data_dir, "documents"),
        *map(load_tokenizer, paths),
        extra_cols,
    )
