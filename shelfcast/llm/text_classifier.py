"""Logistic regression text classifier using character, repetition and hashed bag-of-words features."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import sliced_udf
from shelfcast.llm.columns import text_or_empty
from shelfcast.llm.sampling import sample_keys
from shelfcast.llm.words import RollingHasher, Words

# Maximum number of labelled training documents. Only their features (1 kB each) are collected to the driver.
MAX_LABELLED = 20_000
WORD_BUCKETS = 192
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0x100)),
    bytes(range(0x09)) + bytes(range(0x0E, 0x20)),
    b" ",
    b"\n",
    string.punctuation.encode(),
    *(char.encode() for char in string.punctuation),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)],
    np.float32,
)
_N_SHAPE_FEATURES = len(_BYTE_CLASSES) + 7
N_FEATURES = _N_SHAPE_FEATURES + WORD_BUCKETS
# Lower bound on the standard deviation, so that standardization does not amplify near-constant features.
_MIN_SCALE = 0.05
_RIDGE, _NEWTON_STEPS = 1.0, 50


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``N_FEATURES`` per text. Proportions are square-root transformed to stabilize variance."""
    words = Words(texts)
    trigrams = RollingHasher(words.codes).windows(3)
    byte_counts = np.zeros((len(texts), 256), np.float32)
    repeat_counts = np.zeros((len(texts), 4))
    for row in range(len(texts)):
        byte_counts[row] = np.bincount(
            words.data[words.text_offsets[row] : words.text_offsets[row + 1]],
            minlength=256,
        )
        codes = words.codes[words.of(row)]
        if len(codes):
            counts = np.unique_counts(codes).counts
            sorted_trigrams = np.sort(trigrams[words.of(row)][: max(len(codes) - 2, 0)])
            adjacent_repeats, repeated_trigrams = (
                np.count_nonzero(values[1:] == values[:-1])
                for values in (codes, sorted_trigrams)
            )
            repeat_counts[row] = (
                len(codes) - len(counts),
                counts.max() - 1,
                adjacent_repeats,
                repeated_trigrams,
            )
    n_bytes, n_words = (
        np.maximum(np.diff(offsets), 1)[:, None]
        for offsets in (words.text_offsets, words.offsets)
    )
    buckets = words.owners * WORD_BUCKETS + (
        words.hashes % np.uint64(WORD_BUCKETS)
    ).astype(np.int64)
    bag_of_words = np.bincount(buckets, minlength=len(texts) * WORD_BUCKETS).reshape(
        len(texts), WORD_BUCKETS
    )
    length_features = (np.log(n_words), n_words**-0.5, np.log(n_bytes / n_words))
    proportions = (
        byte_counts @ _BYTE_CLASS_MATRIX / n_bytes,
        repeat_counts / n_words,
        bag_of_words / n_words,
    )
    return np.hstack((*length_features, *map(np.sqrt, proportions))).astype(np.float32)


@dataclass(frozen=True)
class TextClassifier:
    """Fitted logistic regression model. ``base_rate`` is the smoothed fraction of positive training labels."""

    weights: np.ndarray
    intercept: float
    base_rate: float

    @classmethod
    def from_examples(cls, features: np.ndarray, labels: np.ndarray) -> TextClassifier:
        """Fit using Newton's method. With fewer than two distinct labels, return an intercept-only model."""
        base_rate = float((labels.sum() + 1) / (len(labels) + 2))
        base_log_odds = float(np.log(base_rate / (1 - base_rate)))
        if len(np.unique(labels)) < 2:
            return cls(np.zeros(N_FEATURES), base_log_odds, base_rate)
        mean = features.mean(axis=0, dtype=np.float64)
        scale = np.ones(N_FEATURES)
        scale[:_N_SHAPE_FEATURES] = np.maximum(
            features[:, :_N_SHAPE_FEATURES].std(axis=0), _MIN_SCALE
        )
        design_matrix = np.column_stack(
            ((features - mean) / scale, np.ones(len(labels)))
        )
        coefficients = np.zeros(N_FEATURES + 1)
        for _ in range(_NEWTON_STEPS):
            probabilities = (
                1 + np.tanh((design_matrix @ coefficients + base_log_odds) / 2)
            ) / 2
            gradient = (
                design_matrix.T @ (probabilities - labels) + _RIDGE * coefficients
            )
            hessian = (
                design_matrix.T * (probabilities * (1 - probabilities))
            ) @ design_matrix + _RIDGE * np.eye(len(coefficients))
            step = np.linalg.solve(hessian, gradient)
            # Clip the step norm, since a full Newton step can overshoot far from the optimum.
            coefficients -= step / max(1, np.linalg.norm(step))
            if np.linalg.norm(step) < 1e-4:
                break
        weights = coefficients[:-1] / scale
        return cls(
            weights, float(coefficients[-1] + base_log_odds - mean @ weights), base_rate
        )

    def log_odds(self, text: Column | str) -> Column:
        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                (extract_text_features(texts) * self.weights).sum(axis=1)
                + self.intercept
            )

        return sliced_udf(score_texts, "double")(text_or_empty(text))


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_labelled: int = MAX_LABELLED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> TextClassifier:
    """Fit a classifier on a sample of at most ``max_labelled`` documents labelled 0 or 1.

    Null labels and labels with no matching document are ignored. Multiple labels for one document are averaged.
    """

    def serialize_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in extract_text_features(texts)], pa.binary()
        )

    valid_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
    ).dropna()
    sampled_labels = valid_labels.join(
        F.broadcast(sample_keys(valid_labels, "id", max_labelled)), "id", "left_semi"
    )
    mean_labels = sampled_labels.groupBy("id").agg(F.avg("label").alias("label"))
    labelled = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text")
    ).join(F.broadcast(mean_labels), "id")
    featurized = labelled.select(
        "id",
        "label",
        sliced_udf(serialize_features, "binary")(text_or_empty("text")).alias("row"),
    )
    examples = (
        featurized.groupBy("id", "label")
        .agg(F.min("row").alias("row"))
        .toArrow()
        .sort_by("id")
    )
    features = np.frombuffer(b"".join(examples["row"].to_pylist()), np.float32).reshape(
        -1, N_FEATURES
    )
    return TextClassifier.from_examples(features, examples["label"].to_numpy())
