"""Main text extraction from HTML by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words score above 0 and tags below 0, weighted by how often their feature occurs inside or outside
the article in labelled pages. A single scan finds the contiguous token range with the highest sum.
Elements within that range that are marked up as adverts or forms are excluded from the text. This
does not apply to a form or layout element that wraps the article itself.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8

from odograph.llm.frames import with_arrow_columns
from odograph.llm.html_tokens import Token, tokenize

_TAG_COSTS = (4.0, 2.0, 8.0, 1.0, 16.0)


@dataclass(frozen=True)
class ContentModel:
    """Per-feature weights for scoring words and tags.

    Unseen tags score -1. Unseen words score 1, or 0 in boilerplate, which is never extracted.
    """

    weights: dict[str, float]

    def region(self, tokens: list[Token]) -> range:
        """Return the highest-scoring contiguous range of ``tokens``."""
        return find_max_subarray(
            token.size * self.weights.get(token.feature, _unseen_score(token))
            for token in tokens
        )

    def extract(self, html: str) -> str:
        """Extract the main text of one page."""
        tokens = tokenize(html)
        return "\n\n".join(
            text for text, _ in _iter_text_blocks(tokens, self.region(tokens))
        )


def find_max_subarray(scores: Iterable[float]) -> range:
    """Return the first maximum-sum index range, or an empty range if no sum is positive."""
    best_range = range(0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for i, score in enumerate(scores):
        if current_sum <= 0:
            start, current_sum = i, 0.0
        current_sum += score
        if current_sum > best_sum:
            best_range = range(start, i + 1)
            best_sum = current_sum
    return best_range


def fit_main_text(labelled: DataFrame) -> ContentModel:
    """Fit a model on each page's ``html`` and main ``text`` (blocks separated by blank lines).

    The first pass counts how often each feature occurs inside the article. The second tunes the
    weight of tags relative to words. Both use every row where neither column is null.
    """
    pages = labelled.select(make_valid_utf8("html"), make_valid_utf8("text")).dropna()

    def count_features(
        tokens: list[Token], article: range
    ) -> Iterator[tuple[str, float, float]]:
        for i, token in enumerate(tokens):
            is_content = i in article and not (token.furniture and token.text)
            yield token.feature, token.size * is_content, token.size

    content_rates = _compute_smoothed_rates(pages, count_features)
    models = {
        str(cost): _build_content_model(content_rates, cost) for cost in _TAG_COSTS
    }

    def evaluate_costs(
        tokens: list[Token], article: range
    ) -> Iterator[tuple[str, float, float]]:
        expected = set(_iter_text_blocks(tokens, article))
        for cost, model in models.items():
            predicted = set(_iter_text_blocks(tokens, model.region(tokens)))
            yield cost, len(predicted & expected), len(predicted | expected)

    jaccard_by_cost = _compute_smoothed_rates(pages, evaluate_costs)
    return models[max(models, key=lambda cost: jaccard_by_cost.get(cost, 0))]


def extract_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """Add or replace a ``text`` column with the main text of each row's full ``html`` page.

    Character references are decoded, whitespace and line breaks within a block collapse to one
    space, and blocks are joined by blank lines. Null, empty and wordless pages give an empty string.
    Rows are processed independently with no shuffle, so duplicate rows and null ids are preserved.
    """

    def extract_batch(html_batch: pa.Array) -> pa.StructArray:
        texts = [model.extract(html or "") for html in html_batch.to_pylist()]
        return pa.StructArray.from_arrays([pa.array(texts, pa.string())], ["text"])

    return with_arrow_columns(
        pages, extract_batch, "text string", make_valid_utf8("html")
    )


def _unseen_score(token: Token) -> float:
    return -1.0 if token.text is None else 0.0 if token.furniture else 1.0


def _iter_text_blocks(
    tokens: list[Token], region: range
) -> Iterator[tuple[str, range]]:
    """Yield the text and token range of each non-empty block in ``region``."""
    content_indices = (i for i in region if tokens[i].text and not tokens[i].furniture)
    for _, group in groupby(content_indices, lambda i: tokens[i].block):
        indices = list(group)
        if words := "".join(tokens[i].text for i in indices).split():
            yield " ".join(words), range(indices[0], indices[-1] + 1)


def _find_labelled_region(tokens: list[Token], text: str) -> range:
    """Return the token range of the consecutive blocks that best match the labelled ``text``."""
    expected = {" ".join(block.split()) for block in text.split("\n\n")}
    blocks = list(_iter_text_blocks(tokens, range(len(tokens))))
    span = find_max_subarray(
        len(block) if block in expected else -1 for block, _ in blocks
    )
    return range(blocks[span[0]][1].start, blocks[span[-1]][1].stop) if span else span


def _compute_smoothed_rates(
    pages: DataFrame,
    count_fn: Callable[[list[Token], range], Iterator[tuple[str, float, float]]],
) -> dict[str, float]:
    """Aggregate each page's (key, numerator, denominator) from ``count_fn`` into smoothed rates."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        numerators, denominators = Counter(), Counter()
        for batch in batches:
            for html, text in zip(*batch.columns):
                tokens = tokenize(html.as_py())
                for key, num, denom in count_fn(
                    tokens, _find_labelled_region(tokens, text.as_py())
                ):
                    numerators[key] += float(num)
                    denominators[key] += float(denom)
        if denominators:
            sums = [
                {"key": k, "part": numerators[k], "whole": denominators[k]}
                for k in denominators
            ]
            yield pa.RecordBatch.from_pylist(sums)

    by_key = pages.mapInArrow(
        aggregate_partition, "key string, part double, whole double"
    ).groupBy("key")
    return dict(by_key.agg((F.sum("part") + 0.5) / (F.sum("whole") + 1)).collect())


def _build_content_model(
    content_rates: dict[str, float], tag_cost: float
) -> ContentModel:
    """Weight words by the log loss of exclusion, and penalize tags by the log loss of inclusion."""
    weights = {
        feature: (
            tag_cost * math.log(rate)
            if feature.startswith("tag/")
            else -math.log1p(-rate)
        )
        for feature, rate in content_rates.items()
    }
    return ContentModel(weights)
