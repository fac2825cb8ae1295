"""Main text extraction from HTML by maximum subsequence segmentation (Pasternack and Roth, 2009).

Labelled pages are used to estimate, per feature, the probability p that a token is main content.
A word scores -log(1 - p), which is always positive, and a tag scores log p, which is always
negative. A linear scan then finds the contiguous token span with the highest total score. Pages
are never shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.documents import text_or_empty, training_sample
from tillbook.llm.html_tokens import (
    Feature,
    Token,
    block_texts,
    tokenize_page,
    strip_landmarks,
)
from tillbook.llm.texts import map_text_blocks

# Prior content probabilities by zone and kind, weighted by a pseudocount of _PRIOR_TOKENS.
_PRIOR_RATES = {
    "article": {
        "words": 0.95,
        "links": 0.02,
        "inline": 0.98,
        "prose": 0.9,
        "layout": 0.3,
    },
    "unmarked": {
        "words": 0.6,
        "links": 0.02,
        "inline": 0.95,
        "prose": 0.8,
        "layout": 0.02,
    },
    "core": {"words": 0.9, "links": 0.02, "inline": 0.95, "prose": 0.8, "layout": 0.02},
    "margin": {
        "words": 0.25,
        "links": 0.02,
        "inline": 0.8,
        "prose": 0.5,
        "layout": 0.02,
    },
    "outside": {
        "words": 0.05,
        "links": 0.02,
        "inline": 0.5,
        "prose": 0.1,
        "layout": 0.02,
    },
    "furniture": {
        **{"words": 0.001, "links": 0.001, "inline": 0.9, "prose": 0.3, "layout": 0.3},
        "nested": 0.999,
    },
}
_PRIOR_TOKENS = 20
_RATE_RANGE = (0.001, 0.999)
_COUNTS_SCHEMA = (
    "zone string, kind string, name string, in_content boolean, tokens long"
)


@dataclass(frozen=True)
class ContentWeights:
    """Learned per-word or per-tag feature scores. Unseen features fall back to the priors."""

    scores: Mapping[tuple[str, str, str], float] = field(default_factory=dict)

    def score(self, token: Token) -> float:
        weight = self.scores.get(token.feature) or _score_feature(token.feature, 0, 0)
        return weight * token.words if token.text else weight


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the slice with the largest positive sum. Ties go to the earliest and shortest."""
    best_span, best_sum = slice(0, 0), 0.0
    start, current_sum = 0, 0.0
    for i, score in enumerate(scores):
        if current_sum <= 0:
            start, current_sum = i, 0.0
        current_sum += score
        if current_sum > best_sum:
            best_span = slice(start, i + 1)
            best_sum = current_sum
    return best_span


def extract_page_text(page: str, weights: ContentWeights) -> str:
    """Return the text of the blocks overlapping the top-scoring span, excluding boilerplate."""
    tokens = tokenize_page(page)
    best_span = tokens[find_max_subarray(map(weights.score, tokens))]
    if not best_span:
        return ""
    blocks = range(best_span[0].block, best_span[-1].block + 1)
    return "\n".join(
        block_texts(token for token in tokens if token.block in blocks).values()
    )


def extract_main_text(pages: DataFrame, weights: ContentWeights) -> DataFrame:
    """Replace the ``html`` column with a ``text`` column containing the extracted article.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null or empty pages, and pages with no article, produce an empty string. Each
    page is parsed independently and in full, however long or malformed, so duplicate rows and null
    ids are allowed. An existing ``text`` column is overwritten and other columns are preserved.
    Empty input returns an empty DataFrame.
    """

    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page, weights) for page in batch.to_pylist()],
            pa.string(),
        )

    return pages.withColumn("text", map_text_blocks(extract, "string", "html")).drop(
        "html"
    )


def learn_weights(labelled_pages: DataFrame) -> ContentWeights:
    """Learn weights from pages (``html``) labelled with their ``main_text``, one block per line.

    Pages with article markup are also processed with that markup stripped, to train the weights
    for pages that lack it. Pages with a null label are skipped. One row per feature is collected
    to the driver.
    """
    pages = labelled_pages.filter("main_text IS NOT NULL").select(
        *[
            F.make_valid_utf8(text_or_empty(name)).alias(name)
            for name in ("html", "main_text")
        ]
    )
    counts = pages.mapInArrow(_count_features, _COUNTS_SCHEMA).groupBy(*Feature._fields)
    content_count = F.sum(F.col("tokens") * F.col("in_content").cast("int"))
    rows = counts.agg(content_count, F.sum("tokens")).collect()
    return ContentWeights(
        {row[:3]: _score_feature(Feature(*row[:3]), *row[3:]) for row in rows}
    )


def label_by_markup(pages: DataFrame, max_pages: int = 5_000) -> DataFrame:
    """Derive weak ``main_text`` labels from pages whose markup identifies the article.

    Labels a sample of at most ``max_pages`` ids (``page_id``). Unmarked pages get a null label.
    """

    def label(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_marked_text(page) or None for page in batch.to_pylist()],
            pa.string(),
        )

    sample = training_sample(pages, "page_id", max_pages)
    return sample.select(
        "html", map_text_blocks(label, "string", "html").alias("main_text")
    )


def _extract_marked_text(page: str) -> str:
    tokens = (
        token
        for token in tokenize_page(page)
        if token.feature[:2] == ("article", "words")
    )
    return "\n".join(block_texts(tokens).values())


def _score_feature(feature: Feature, content_count: int, total_count: int) -> float:
    prior = _PRIOR_RATES[feature.zone].get(feature.kind, 0.5)
    rate = (content_count + prior * _PRIOR_TOKENS) / (total_count + _PRIOR_TOKENS)
    rate = min(max(rate, _RATE_RANGE[0]), _RATE_RANGE[1])
    return -math.log1p(-rate) if feature.kind in ("words", "links") else math.log(rate)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[tuple] = Counter()
    for batch in batches:
        for page, label in zip(*batch.to_pydict().values()):
            original_counts = _count_page_features(page, label)
            counts.update(original_counts)
            if any(zone == "article" for zone, *_ in original_counts):
                stripped_counts = _count_page_features(strip_landmarks(page), label)
                counts.update(
                    {
                        key: n
                        for key, n in stripped_counts.items()
                        if key[0] in ("core", "margin")
                    }
                )
    if counts:
        columns = zip(*((*key, n_tokens) for key, n_tokens in counts.items()))
        yield pa.record_batch(
            list(map(list, columns)), [*Feature._fields, "in_content", "tokens"]
        )


def _count_page_features(page: str, label: str) -> Counter[tuple]:
    """Count a page's words and tags by feature and by whether they are in the main content."""
    counts: Counter[tuple] = Counter()
    tokens = tokenize_page(page)
    content_span = _find_labelled_span(tokens, label)
    for i, token in enumerate(tokens):
        if token.feature.kind != "nested":
            key = (*token.feature, content_span.start <= i < content_span.stop)
            counts[key] += token.words if token.text else 1
    return counts


def _find_labelled_span(tokens: list[Token], label: str) -> slice:
    """Find the span best matching the label, whose lines may recur elsewhere (e.g. in a teaser)."""
    lines = {" ".join(line.split()) for line in label.split("\n")}
    signs = {
        block: 1 if text in lines else -1 for block, text in block_texts(tokens).items()
    }
    return find_max_subarray(
        signs.get(token.block, 0) * token.words for token in tokens
    )
