"""Extract the main text of web pages by maximum subsequence segmentation (Pasternack and Roth 2009).

Words have positive scores and tags negative scores, with one weight per token kind. An article has many words
and few tags, so a single linear scan for the maximum-sum subarray finds it.

The weights are learned from labelled pages by a structured perceptron, whose multiplicative updates preserve
each weight's sign. A page is labelled if it marks its content with a single ``article`` or ``main`` element.
Each labelled page is also used with that markup ignored, so the weights generalize to pages without it.

Null or empty HTML, and pages with only boilerplate and links, return an empty string. Pages are never
truncated. Ties go to the first region. Every input row produces one output row, including duplicate rows and
rows with null keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import configure_session, sliced_udf
from shelfcast.llm.columns import text_or_empty
from shelfcast.llm.html_tokens import TokenKind, TokenizedPage
from shelfcast.llm.sampling import sample_keys

Weights = dict[TokenKind, float]

# Initial weights for training, and the defaults for token kinds that the labelled pages provide no signal for.
PRIOR_WEIGHTS: Weights = {
    TokenKind.PROSE_WORD: 1.0,
    TokenKind.HEADLINE_WORD: 5.0,
    TokenKind.LIST_WORD: 0.75,
    TokenKind.LOOSE_WORD: 0.5,
    TokenKind.OUTSIDE_WORD: 0.02,
    TokenKind.LINK_WORD: 0.1,
    TokenKind.INLINE_TAG: -0.2,
    TokenKind.LINK_TAG: -0.5,
    TokenKind.PROSE_TAG: -0.2,
    TokenKind.LIST_TAG: -1.0,
    TokenKind.INNER_BOX_TAG: -0.2,
    TokenKind.BOX_TAG: -6.0,
    TokenKind.STORY_TAG: -100.0,
    TokenKind.FURNITURE: -0.2,
}
# Maximum number of pages sampled for training. Only token kinds and sizes are collected to the driver, not text.
MAX_TRAINING_PAGES = 2_000
_MIN_EPOCHS = 4
_MIN_STEPS = 1000
_LEARNING_RATE = 0.1
# Training scales labelled words down and other words up by this fraction, so the labelled region must win by a margin.
_MARGIN = 0.5


class Example(NamedTuple):
    """A training example: a page's tokens and the token range from the first content word to the last."""

    kinds: np.ndarray
    sizes: np.ndarray
    content: range


def max_sum_subarray(scores: Iterable[float]) -> range:
    """Return the index range of the maximum-sum subarray, or an empty range if no score is positive."""
    best_range = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_range = range(start, position + 1)
            best_sum = running_sum
    return best_range


def extract_main_text(html: str, weights: Weights = PRIOR_WEIGHTS) -> str:
    """Extract the main text from a single HTML page."""
    page = TokenizedPage(html)
    kinds = page.kinds()
    region = max_sum_subarray(
        weights[kind] * size for kind, size in zip(kinds, page.sizes)
    )
    if not any(
        page.sizes[token] and kinds[token] < TokenKind.LINK_WORD for token in region
    ):
        return ""
    # Expand to block boundaries to keep leading or trailing links whose net score is negative.
    start, stop = region.start, region.stop
    while start and page.texts[start - 1] is not None:
        start -= 1
    while stop < len(page.texts) and page.texts[stop] is not None:
        stop += 1
    return page.text_of(range(start, stop))


def _label_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "kinds": pa.binary(),
            "sizes": pa.binary(),
            "start": pa.int32(),
            "stop": pa.int32(),
        }
    )
    for batch in batches:
        examples = []
        for page in map(TokenizedPage, batch["html"].to_pylist()):
            scored_tokens = np.flatnonzero(page.sizes)
            sizes = np.array(page.sizes, np.int32)[scored_tokens].tobytes()
            for use_markup in (True, False) if page.marked else ():
                kinds = np.array(page.kinds(use_markup), np.uint8)[scored_tokens]
                words = np.flatnonzero(
                    (kinds < TokenKind.LINK_WORD) & np.isin(scored_tokens, page.marked)
                )
                examples.append(
                    {
                        "kinds": kinds.tobytes(),
                        "sizes": sizes,
                        "start": words[0],
                        "stop": words[-1] + 1,
                    }
                )
        yield pa.RecordBatch.from_pylist(examples, schema)


def _perceptron_step(weights: np.ndarray, example: Example) -> np.ndarray:
    """Apply one perceptron update, moving the weights towards the labelled region and away from the predicted one."""
    kinds, sizes, content = example
    margin_scale = np.full(len(kinds), 1 + _MARGIN)
    margin_scale[content.start : content.stop] = 1 - _MARGIN
    scaled_sizes = sizes * np.where(kinds <= TokenKind.LINK_WORD, margin_scale, 1)
    predicted = max_sum_subarray((weights[kinds] * scaled_sizes).tolist())
    if predicted == content:
        return weights
    true_counts, pred_counts = (
        np.bincount(kinds[span], scaled_sizes[span], len(TokenKind))
        for span in (content, predicted)
    )
    gradient = weights * (true_counts - pred_counts)
    updated = weights * np.exp(
        _LEARNING_RATE * gradient / max(np.abs(gradient).sum(), 1e-9)
    )
    return updated / updated[TokenKind.PROSE_WORD]


def train_weights(examples: Sequence[Example]) -> Weights:
    """Train the perceptron on labelled pages and return the weights averaged over the second half of the steps."""
    if not examples:
        return dict(PRIOR_WEIGHTS)
    n_steps = max(_MIN_STEPS, _MIN_EPOCHS * len(examples))
    prior = np.array([PRIOR_WEIGHTS[kind] for kind in TokenKind])
    weight_history = accumulate(
        islice(cycle(examples), n_steps), _perceptron_step, initial=prior
    )
    return dict(
        zip(
            TokenKind,
            np.mean(list(islice(weight_history, n_steps // 2, None)), axis=0).tolist(),
        )
    )


def fit_weights(
    pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    id_col: str = "page_id",
    html_col: str = "html",
) -> Weights:
    """Fit weights on the labelled pages in a sample of up to ``max_pages``. Return the priors if there are none."""
    configure_session(pages.sparkSession)
    pages = pages.select(
        F.col(id_col).alias("id"), text_or_empty(html_col).alias("html")
    )
    sample_df = pages.join(
        F.broadcast(sample_keys(pages, "id", max_pages)), "id", "left_semi"
    )
    labelled_df = sample_df.mapInArrow(
        _label_pages, "kinds binary, sizes binary, start int, stop int"
    ).distinct()
    examples = [
        Example(
            np.frombuffer(row.kinds, np.uint8),
            np.frombuffer(row.sizes, np.int32),
            range(row.start, row.stop),
        )
        for row in labelled_df.orderBy(F.xxhash64(*labelled_df.columns))
        .limit(2 * max_pages)
        .collect()
    ]
    return train_weights(examples)


def main_text(html: Column | str, weights: Weights = PRIOR_WEIGHTS) -> Column:
    """Return each page's main text, with character references decoded, one line per block and whitespace collapsed."""

    def extract_main_texts(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(page, weights) for page in pages.to_pylist()],
            pa.string(),
        )

    return sliced_udf(extract_main_texts, "string")(text_or_empty(html))
