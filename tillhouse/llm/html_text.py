"""Extract the main text of web pages using a minimum cut.

A classifier estimates each block's log odds of being content from its text features and surrounding markup.
These become the capacities of the edges to the source and sink. Edges between neighbouring blocks penalize
labelling them differently, with higher weights for blocks that are closer in the DOM tree. As a result, a
short line inside an article is kept and a long line inside a menu is dropped.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, length

from tillhouse.llm.batches import make_batch_udf
from tillhouse.llm.columns import hash_sample, empty_if_null, with_fields
from tillhouse.llm.html_blocks import HEADING_TAGS, Block, parse_page
from tillhouse.llm.html_hints import (
    ARTICLE,
    BOILERPLATE,
    MAIN,
    UNMARKED,
    BlockClassification,
    classify_blocks,
)
from tillhouse.llm.logistic import fit_logistic
from tillhouse.llm.min_cut import minimum_cut

# Prior for the classifier: the intercept, then one weight per feature from ``_extract_block_features``.
PRIOR_WEIGHTS = (-4.5, 1.5, -5.0, 5.0, 1.0, 0.8, 1.0, 0.5)
PRIOR_STRENGTH = 0.05

# A block's boilerplate score interpolates between the log odds of its declared region and those of boilerplate.
MAX_FEATURE_LOG_ODDS = 3.5
REGION_LOG_ODDS = {BOILERPLATE: -9.0, UNMARKED: 0.0, MAIN: 0.5, ARTICLE: 4.0}
OUTSIDE_ARTICLE_LOG_ODDS = -5.0

# The cost of labelling two blocks differently, also in log odds.
SIBLING_COST = 2.0
NEPHEW_COST = 0.6
ADJACENT_COST = 0.2

# Capacities are quantized to integers so that flows are exact.
CAPACITY_UNIT = 0.01

# Multiplier for the text length of a container that holds a main headline.
HEADLINE_FACTOR = 4


def fit_block_weights(
    pages: DataFrame, max_pages: int = 500, blocks_per_page: int = 64
) -> tuple[float, ...]:
    """Fit the block classifier on blocks that the markup labels as article or boilerplate.

    Samples at most ``blocks_per_page`` blocks from each of up to ``max_pages`` pages, selected by the hash of
    their ``html``. The weights are regularized towards ``PRIOR_WEIGHTS`` and equal them if no block is labelled.
    """

    def extract_examples(html: str) -> list[list[float]]:
        elements, blocks = parse_page(html)
        regions = [
            classification.region
            for classification in classify_blocks(elements, blocks)
        ]
        region_features = zip(regions, _extract_block_features(blocks, regions))
        examples = [
            [float(region == ARTICLE), *features]
            for region, features in region_features
            if region in (ARTICLE, BOILERPLATE)
        ]
        return examples[:: len(examples) // blocks_per_page + 1]

    examples_udf = make_batch_udf(
        lambda: lambda batch: [[extract_examples(html) for html in batch.to_pylist()]],
        "examples array<array<double>>",
    )
    sample_df = hash_sample(
        pages.select(empty_if_null("html").alias("html")), max_pages
    )
    rows = sample_df.select(explode(examples_udf(col("html"))["examples"])).collect()
    matrix = np.array([row[0] for row in rows]).reshape(len(rows), len(PRIOR_WEIGHTS))
    return tuple(
        fit_logistic(
            matrix[:, 1:],
            matrix[:, 0],
            ridge=PRIOR_STRENGTH,
            prior=np.array(PRIOR_WEIGHTS),
        ).tolist()
    )


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Add the main ``text`` extracted from each page's full ``html``, and its length in code points as ``n_chars``.

    The text contains the article's blocks in page order, one per line, with character references decoded and
    whitespace collapsed; ``<br>`` ends a block. Menus, page headers, footers, sidebars, notices, ads, forms,
    reader comments, scripts, styles and hidden elements are excluded.

    Runs in one scan with no shuffle. Null or empty HTML and pages without content yield an empty string.
    Duplicate rows are preserved, and existing ``text`` and ``n_chars`` columns are overwritten.
    """

    def extract_batch(batch: pa.Array) -> list[list[str]]:
        return [[main_text(html, weights) for html in batch.to_pylist()]]

    extracted_df = with_fields(
        pages,
        make_batch_udf(lambda: extract_batch, "text string")(empty_if_null("html")),
    )
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))


def main_text(html: str, weights: Sequence[float] = PRIOR_WEIGHTS) -> str:
    """Extract the main text of a single page."""
    elements, blocks = parse_page(html)
    classifications = classify_blocks(elements, blocks)
    capacities = [
        round(log_odds / CAPACITY_UNIT)
        for log_odds in _content_log_odds(blocks, classifications, weights)
    ]
    costs = _smoothness_edges(
        blocks, [classification.region for classification in classifications]
    )
    edges = ((left, right, round(cost / CAPACITY_UNIT)) for left, right, cost in costs)
    return "\n".join(
        block.text
        for block, is_content in zip(blocks, minimum_cut(capacities, edges))
        if is_content
    )


def _extract_block_features(
    blocks: list[Block], regions: list[str]
) -> list[tuple[float, ...]]:
    """Return a feature vector for each block.

    The features are log length, link density, membership of the container with the most non-link text, the relative
    amount of non-link text in the block's own container, and paragraph, heading and end-of-sentence flags.
    Non-link text has full weight in its own container and half weight in that container's parent.
    """
    prose_chars = Counter()
    candidates = [
        block for block, region in zip(blocks, regions) if region != BOILERPLATE
    ]
    for block in candidates:
        prose_chars.update(dict(zip(block.containers, (block.prose, block.prose / 2))))
    for container in {block.containers[0] for block in candidates if block.is_headline}:
        prose_chars[container] *= HEADLINE_FACTOR
    ((top_container, max_chars),) = prose_chars.most_common(1) or [(None, 0)]
    in_top_container = [top_container in block.containers for block in blocks]
    return [
        (
            min(math.log(len(block.text)) / math.log(200), 1.0),
            block.link_share,
            float(
                in_top_container[idx]
                or block.is_headline
                and any(in_top_container[idx : idx + 3])
            ),
            prose_chars[block.containers[0]] / (max_chars or 1),
            float(block.tag == "p"),
            float(block.tag in HEADING_TAGS),
            float(block.text[-1] in ".!?"),
        )
        for idx, block in enumerate(blocks)
    ]


def _content_log_odds(
    blocks: list[Block],
    classifications: list[BlockClassification],
    weights: Sequence[float],
) -> Iterator[float]:
    (intercept, *coefs), regions, prose_chars = (
        weights,
        [c.region for c in classifications],
        Counter(),
    )
    for block, region in zip(blocks, regions):
        prose_chars[region] += block.prose
    # Penalize blocks outside a marked article, but less if the article is relatively short and may be a teaser.
    outside_log_odds = OUTSIDE_ARTICLE_LOG_ODDS * min(
        1.0, 4 * prose_chars[ARTICLE] / (prose_chars[UNMARKED] + prose_chars[MAIN] + 1)
    )
    for block, (region, boilerplate_score), features in zip(
        blocks, classifications, _extract_block_features(blocks, regions)
    ):
        feature_log_odds = max(
            -MAX_FEATURE_LOG_ODDS,
            min(MAX_FEATURE_LOG_ODDS, intercept + sum(map(mul, coefs, features))),
        )
        markup_log_odds = REGION_LOG_ODDS[region] * (1 - block.link_share) + (
            0 if region == ARTICLE else outside_log_odds
        )
        yield feature_log_odds + (
            1 - boilerplate_score
        ) * markup_log_odds + boilerplate_score * REGION_LOG_ODDS[BOILERPLATE]


def _smoothness_edges(
    blocks: list[Block], regions: list[str]
) -> Iterator[tuple[int, int, float]]:
    """Yield weighted edges linking each block to the previous block and to its previous sibling in the same region."""
    last_sibling: dict[tuple[int, str], int] = {}
    for idx, (block, region) in enumerate(zip(blocks, regions)):
        sibling_key = (block.containers[0], region)
        if sibling_key in last_sibling:
            yield last_sibling[sibling_key], idx, SIBLING_COST
        if idx and last_sibling.get(sibling_key) != idx - 1:
            is_related = regions[idx - 1] == region and not set(
                blocks[idx - 1].lineage
            ).isdisjoint(block.lineage)
            yield idx - 1, idx, NEPHEW_COST if is_related else ADJACENT_COST
        last_sibling[sibling_key] = idx
