"""Compression-based language identification.

A text compresses best with a dictionary built from its own language. Each dictionary consists of passages
sampled from labelled documents, which zstandard uses as a raw content dictionary.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from tillhouse.llm.batches import make_batch_udf
from tillhouse.llm.columns import OVERSAMPLING, empty_if_null, uniform, with_fields
from tillhouse.operators.keyed import lookup_join
from tillhouse.session import saved

UNDETERMINED = "und"

COMPRESSION_LEVEL = 6

# Texts are compressed in frames of this many bytes. In one long frame, a text would act as its own dictionary.
FRAME_BYTES = 4096

# zstandard skips match finding in the last bytes of a frame and stores the frame raw if the gain is small, so short
# texts would tie across languages. Pad each frame to avoid this, and add spaces so its first and last words match fully.
FRAME_TEMPLATE = b" %b " + bytes(32)

# Maps ASCII digits, punctuation and control characters to spaces, since all languages share them.
LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)


def fit_dictionaries(
    examples: DataFrame,
    passages: int = 512,
    passage_chars: int = 512,
    max_chars: int = 1 << 24,
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang`` from its examples' ``text``, most frequent language first.

    Each example yields one candidate passage at a hash-derived offset, and up to ``passages`` distinct passages
    are sampled per language, also by hash. Any number of languages is supported: to keep the total size within
    ``max_chars``, the passage count is reduced first, then the passage length. Examples with a null language or no
    letters are ignored, duplicates do not affect dictionary contents, and empty input returns an empty dict.
    """
    text = col("text")
    valid_df = examples.select("lang", "text").filter(
        col("lang").isNotNull() & text.rlike(r"\p{L}")
    )
    count_exprs = count("*").alias("count"), count_distinct(xxhash64(text)).alias(
        "distinct"
    )
    lang_counts = saved(valid_df.groupBy("lang").agg(*count_exprs))
    chars_per_lang = max(1, max_chars // max(1, lang_counts.count()))
    passage_chars = min(passage_chars, chars_per_lang)
    passages = min(passages, chars_per_lang // passage_chars)
    oversampled_df = lookup_join(valid_df, lang_counts, "lang", "inner").filter(
        uniform(text) * col("distinct") < OVERSAMPLING * passages
    )
    offset = pmod(
        xxhash64(text), greatest(length(text) - passage_chars, lit(0)) + 1
    ).cast("int")
    candidates = oversampled_df.select(
        "lang", "count", substring(text, offset + 1, passage_chars).alias("passage")
    ).distinct()
    sample_rank = row_number().over(
        Window.partitionBy("lang").orderBy(xxhash64("passage"), "passage")
    )
    sampled_df = candidates.withColumn("draw", sample_rank).filter(
        col("draw") <= passages
    )
    sorted_passages = sort_array(collect_list(struct("draw", "passage")))["passage"]
    samples = (
        sampled_df.groupBy(-col("count"), "lang")
        .agg(array_join(sorted_passages, " "))
        .collect()
    )
    return {lang: _normalize_text(sample) for _, lang, sample in sorted(samples)}


def identify_languages(
    documents: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Classify each row's full ``text`` and add the ``lang_pred``, ``score`` and ``rejected`` columns.

    ``lang_pred`` is the language whose dictionary gives the smallest compressed size; ties go to the first.
    ``score`` is the fraction of bytes saved relative to the runner-up, or to using no dictionary if only one
    language is known. A text is ``rejected`` if its score is below ``min_margin``, as happens with unknown scripts.

    If the text is null or has no letters, or ``dictionaries`` is empty, the row is labelled ``und``, scores 0 and
    is rejected. Duplicate rows are preserved, and existing columns with these three names are overwritten.
    """
    classify_udf = make_batch_udf(
        lambda: _make_classifier(dictionaries), "lang_pred string, score double"
    )
    predictions = with_fields(documents, classify_udf(empty_if_null("text")))
    return predictions.withColumn(
        "rejected", (col("score") < min_margin) | (col("lang_pred") == UNDETERMINED)
    )


def _make_classifier(dictionaries: Mapping[str, bytes]) -> Callable[[pa.Array], list]:
    compressors = {
        lang: _make_compressor(content) for lang, content in dictionaries.items()
    }
    baseline_compressor = _make_compressor(b"")

    def classify(text: str) -> tuple[str, float]:
        if not compressors or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        normalized = _normalize_text(text)
        frames = [
            FRAME_TEMPLATE % normalized[start : start + FRAME_BYTES]
            for start in range(0, len(normalized), FRAME_BYTES)
        ]
        sizes = {
            lang: _compressed_size(frames, compressor)
            for lang, compressor in compressors.items()
        }
        best_lang, *other_langs = sorted(sizes, key=sizes.get)
        runner_up_size = (
            sizes[other_langs[0]]
            if other_langs
            else _compressed_size(frames, baseline_compressor)
        )
        return best_lang, max(0.0, 1 - sizes[best_lang] / runner_up_size)

    return lambda texts: list(zip(*map(classify, texts.to_pylist())))


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL, dict_data=dictionary, write_content_size=False
    )


def _compressed_size(frames: list[bytes], compressor: zstandard.ZstdCompressor) -> int:
    return sum(len(compressor.compress(frame)) for frame in frames)


def _normalize_text(text: str) -> bytes:
    return b" ".join(text.lower().encode().translate(LETTERS_ONLY).split())
