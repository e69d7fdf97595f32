"""Text quality scores from a linear model on n-grams scaled by their class log-count ratios.

Features are the distinct byte trigrams and words of a text, and whether one,
several or many words directly follow themselves. Each is scaled by the log of
how much more often it occurs in good texts than in poor ones, the rows are
brought to about unit length, and a linear model is fitted to them with the
hinge loss by dual coordinate descent. Margins of texts left out of a fit set
the scale from margins to probabilities.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from harrow.llm.linear_text import (
    fit_calibration, labelled_sample, sample_features, score_texts,
)
from harrow.llm.text_arrays import byte_view, distinct, row_bounds, span_hashes, word_spans
from harrow.session import read_table

TRIGRAM_BITS = 16
WORD_BITS = 17
# Numbers of directly repeated words from which a text has the repetition features.
REPEATS = np.array([1, 2, 4, 8, 16])
N_FEATURES = (1 << TRIGRAM_BITS) + (1 << WORD_BITS) + len(REPEATS)


def ngram_features(texts: pa.Array) -> list[np.ndarray]:
    """The distinct feature numbers of each text: hashed byte trigrams, then hashed words."""
    data, offsets = byte_view(texts)
    wide = data.astype(np.uint32)
    grams = np.zeros(len(data), dtype=np.uint32)
    if len(data) > 2:
        grams[:-2] = wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)
    grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - TRIGRAM_BITS)
    starts, ends = word_spans(data, offsets)
    hashes = span_hashes(data, starts, ends)
    words = (hashes >> np.uint64(64 - WORD_BITS)).astype(np.uint32) + np.uint32(1 << TRIGRAM_BITS)
    repeated = np.concatenate([[0, 0], np.cumsum(hashes[1:] == hashes[:-1])])
    repetition = np.arange(N_FEATURES - len(REPEATS), N_FEATURES, dtype=np.uint32)
    bounds = row_bounds(starts, offsets)
    found = []
    for a, b, c, d in zip(offsets[:-1], offsets[1:], bounds[:-1], bounds[1:], strict=True):
        again = repeated[d] - repeated[c + 1] if d > c else 0
        found.append(distinct(np.concatenate([grams[a:max(a, b - 2)], words[c:d], repetition[REPEATS <= again]])))
    return found


def log_count_ratios(labels: np.ndarray, starts: np.ndarray, features: np.ndarray, smoothing: float) -> np.ndarray:
    """Per feature, the log of its smoothed share among label 1 over its share among label 0."""
    by_entry = np.repeat(labels, np.diff(starts))
    good = smoothing + np.bincount(features[by_entry > 0], minlength=N_FEATURES)
    poor = smoothing + np.bincount(features[by_entry == 0], minlength=N_FEATURES)
    return np.log(good / good.sum()) - np.log(poor / poor.sum())


def scale_by_class(labels: np.ndarray, starts: np.ndarray, features: np.ndarray, rows: np.ndarray,
                   smoothing: float) -> tuple[np.ndarray, float, np.ndarray]:
    """Class ratios learned from ``rows``, what is added to squared lengths, and the scaled value of every entry."""
    counts = np.diff(starts)
    learned = np.isin(np.arange(len(labels)), rows)
    ratios = log_count_ratios(labels[learned], np.append(0, np.cumsum(counts[learned])),
                              features[np.repeat(learned, counts)], smoothing)
    scaled = ratios[features]
    squares = np.bincount(np.repeat(np.arange(len(labels)), counts), scaled**2, len(labels))
    # Added to every squared length, so that a text with few features stays near the usual score.
    least = float(np.median(squares[learned])) / 4 + 1e-9
    return ratios, least, scaled / np.repeat(np.sqrt(squares + least), counts)


def fit_hinge(labels: np.ndarray, starts: np.ndarray, features: np.ndarray, values: np.ndarray, rows: np.ndarray,
              cost: float, passes: int) -> np.ndarray:
    """Weights that minimise the squared hinge loss over ``rows``, one dual variable at a time."""
    weights = np.zeros(N_FEATURES + 1)
    dual = np.zeros(len(labels))
    signs = np.where(labels > 0, 1.0, -1.0)
    damping = 0.5 / cost
    lengths = np.array([values[starts[i]:starts[i + 1]] @ values[starts[i]:starts[i + 1]] for i in range(len(labels))])
    order = np.random.default_rng(7)
    for _ in range(passes):
        largest = 0.0
        for i in order.permutation(rows):
            at = features[starts[i]:starts[i + 1]]
            x = values[starts[i]:starts[i + 1]]
            gradient = signs[i] * (weights[at] @ x + weights[-1]) - 1 + damping * dual[i]
            changed = max(dual[i] - gradient / (lengths[i] + 1 + damping), 0.0)
            step = (changed - dual[i]) * signs[i]
            if step:
                weights[at] += step * x
                weights[-1] += step
                dual[i] = changed
                largest = max(largest, abs(step))
        if largest < 1e-3:
            break
    return weights


def train_quality_model(documents: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 6000,
                        smoothing: float = 1.0, cost: float = 4.0, passes: int = 12, folds: int = 3):
    """A function from an Arrow text array to the probability of label 1 for each text.

    ``max_rows`` bounds the labelled texts used for fitting. If the sample
    lacks one of the labels, every text gets the smoothed share of label 1.
    """
    y, starts, features = sample_features(labelled_sample(documents, labels, label, max_rows), ngram_features)
    if min(y.sum(), len(y) - y.sum()) < folds:
        share = float((y.sum() + 1) / (len(y) + 2))
        return lambda texts: np.full(len(texts), share)
    ratios, least, scaled = scale_by_class(y, starts, features, np.arange(len(y)), smoothing)
    fold = np.random.default_rng(3).permutation(len(y)) % folds
    margins = np.zeros(len(y))
    for k in range(folds):
        # Neither the ratios nor the weights of this fit have seen the texts left out.
        rest = np.flatnonzero(fold != k)
        _, _, values = scale_by_class(y, starts, features, rest, smoothing)
        part = fit_hinge(y, starts, features, values, rest, cost, passes)
        for i in np.flatnonzero(fold == k):
            span = slice(starts[i], starts[i + 1])
            margins[i] = part[features[span]] @ values[span] + part[-1]
    slope, offset = fit_calibration(margins, y)
    weights = fit_hinge(y, starts, features, scaled, np.arange(len(y)), cost, passes)
    bias, scale = float(weights[-1]), ratios.astype(np.float32)
    product = (weights[:-1] * ratios).astype(np.float32)

    def score(texts: pa.Array) -> np.ndarray:
        found = np.empty(len(texts))
        for i, at in enumerate(ngram_features(texts)):
            found[i] = product[at].sum() / np.sqrt(np.square(scale[at]).sum() + least) + bias
        return 1 / (1 + np.exp(-np.clip(slope * found + offset, -30, 30)))

    return score


def score_quality(documents: DataFrame, labels: DataFrame, threshold: float = 0.7, **training) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    Repeated rows get a row each, null and empty texts are scored as texts
    without features, and an empty table gives an empty result.
    """
    return score_texts(documents, train_quality_model(documents, labels, **training), threshold)


def score_quality_job(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that are not held out."""
    return score_quality(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
