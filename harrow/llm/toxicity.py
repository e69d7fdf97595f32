"""Toxicity scores from a classifier that is held steady under swaps of identity terms.

A logistic model on the distinct lower-case words and word pairs of a text,
scaled by how unevenly they occur among the labels, is fitted to labelled texts. For each labelled sentence that mentions a group, the
same sentence with another group's name is made, and the fit pays for the
squared change of score between the two. A neutral mention of a group then
carries no weight, while insults keep theirs.
"""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from harrow.llm.linear_text import fit_calibration, labelled_sample, sample_features, score_texts
from harrow.llm.text_arrays import LOWER, byte_view, distinct, mix, row_bounds, span_hashes, word_spans
from harrow.session import read_table

# Names of groups, by language; a term is only swapped for another of its own row.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist", "catholic"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists", "catholics"),
    ("black", "white", "asian", "latino", "african", "european", "arab"),
    ("women", "men", "immigrants", "refugees", "foreigners"),
    ("gay", "lesbian", "bisexual", "transgender", "straight", "disabled", "deaf", "blind"),
    ("christen", "muslime", "juden", "hindus", "buddhisten"),
    ("frauen", "männer", "ausländer", "flüchtlinge"),
    ("chrétiens", "musulmans", "juifs", "hindous", "bouddhistes"),
    ("femmes", "hommes", "étrangers", "réfugiés"),
    ("cristianos", "musulmanes", "judíos", "hindúes", "budistas"),
    ("mujeres", "hombres", "extranjeros", "refugiados"),
)
SWAP = {term: row[(i + 1) % len(row)] for row in IDENTITY_TERMS for i, term in enumerate(row)}
MENTION = re.compile(r"\b(" + "|".join(sorted(SWAP, key=len, reverse=True)) + r")\b", re.IGNORECASE)

BITS = 20
N_FEATURES = 1 << BITS
# A feature whose shares differ by less than this (as a log ratio) says nothing about toxicity.
LEAST_EVIDENCE = 0.7

# Letters, digits and all bytes of longer characters stay; punctuation around words becomes a space.
LETTERS = np.where([chr(b).isalnum() or b >= 128 or chr(b) in "'" for b in range(256)], LOWER, 0x20).astype(np.uint8)


def word_features(texts: pa.Array) -> list[np.ndarray]:
    """The distinct hashed words and pairs of neighbouring words of each text, ignoring case of ASCII letters."""
    data, offsets = byte_view(texts)
    data = LETTERS[data]
    starts, ends = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    pairs = mix(words[:-1] * np.uint64(3) + words[1:]) if len(words) else words
    shift, bounds = np.uint64(64 - BITS), row_bounds(starts, offsets)
    words, pairs = (words >> shift).astype(np.uint32), (pairs >> shift).astype(np.uint32)
    return [distinct(np.concatenate([words[c:d], pairs[c:max(c, d - 1)]]))
            for c, d in zip(bounds[:-1], bounds[1:], strict=True)]


def swapped_features(texts: pa.Array) -> list[np.ndarray]:
    """Per text, numbers of features lost (as -1 - n) and gained (as n) when its sentences swap identity terms."""
    lines = texts.to_pylist()
    found = [np.zeros(0, dtype=np.int64)] * len(lines)
    at, before, after = [], [], []
    for i, line in enumerate(lines):
        for sentence in re.split(r"[.!?\n]+", line or ""):
            if MENTION.search(sentence):
                at.append(i)
                before.append(sentence)
                after.append(MENTION.sub(lambda m: SWAP[m[0].lower()], sentence))
    if at:
        for i, old, new in zip(at, word_features(pa.array(before)), word_features(pa.array(after)), strict=True):
            change = np.concatenate([-1 - np.setdiff1d(old, new).astype(np.int64), np.setdiff1d(new, old)])
            found[i] = np.concatenate([found[i], change])
    return found


class SparseRows:
    """Entries (row, feature, value) of a sparse matrix, with products from either side."""

    def __init__(self, rows: np.ndarray, features: np.ndarray, values: np.ndarray, shape: tuple[int, int]):
        self.rows, self.features, self.values, self.shape = rows, features, values, shape

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.features], minlength=self.shape[0])

    def gather(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.features, self.values * errors[self.rows], minlength=self.shape[1])

    def scaled(self, scale: np.ndarray) -> SparseRows:
        """Only the features with a scale, renumbered, and their values times it."""
        number = np.cumsum(scale != 0) - 1
        keep = scale[self.features] != 0
        at = self.features[keep]
        return SparseRows(self.rows[keep], number[at], self.values[keep] * scale[at],
                          (self.shape[0], int((scale != 0).sum())))


def evidence(rows: SparseRows, labels: np.ndarray, included: np.ndarray, least_texts: int) -> np.ndarray:
    """Per feature, how strongly its share differs between the labels; 0 if weak or below ``least_texts`` texts."""
    toxic = rows.gather((included & (labels > 0)).astype(float))
    clean = rows.gather((included & (labels == 0)).astype(float))
    ratio = np.log((toxic + 1) / (labels[included].sum() + 2)) - np.log((clean + 1) / ((1 - labels[included]).sum() + 2))
    return np.where((toxic + clean >= least_texts) & (np.abs(ratio) >= LEAST_EVIDENCE), ratio, 0.0)


def fit_steady(plain: SparseRows, labels: np.ndarray, changes: SparseRows, included: np.ndarray, least_texts: int,
               steadiness: float, decay: float, steps: int) -> tuple[np.ndarray, float]:
    """Logistic weights and bias from the ``included`` rows, with a penalty on score changes under swaps.

    Accelerated gradient steps, as long as the largest curvature of the loss allows.
    """
    scale = evidence(plain, labels, included, least_texts)
    rows, swaps = plain.scaled(scale), changes.scaled(scale)

    def sloped(weights: np.ndarray, errors: np.ndarray) -> np.ndarray:
        found = np.append(rows.gather(errors) + decay * weights[:-1], errors.sum())
        if swaps.shape[0]:
            found[:-1] += 2 * steadiness / swaps.shape[0] * swaps.gather(swaps.times(weights[:-1]))
        return found

    share = included / max(included.sum(), 1)
    direction = np.random.default_rng(5).random(rows.shape[1] + 1)
    curvature = 1.0
    for _ in range(12):
        direction = sloped(direction, 0.25 * share * (rows.times(direction[:-1]) + direction[-1]))
        curvature = float(np.linalg.norm(direction)) + 1e-12
        direction /= curvature
    weights = ahead = np.zeros(rows.shape[1] + 1)
    for step in range(steps):
        errors = (1 / (1 + np.exp(-np.clip(rows.times(ahead[:-1]) + ahead[-1], -30, 30))) - labels) * share
        moved = ahead - sloped(ahead, errors) / (1.2 * curvature)
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    full = np.zeros(N_FEATURES)
    full[scale != 0] = weights[:-1] * scale[scale != 0]
    return full, float(weights[-1])


def train_toxicity_model(documents: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 6000,
                         steadiness: float = 1.0, decay: float = 1e-4, steps: int = 100, least_texts: int = 4, folds: int = 3):
    """A function from an Arrow text array to the probability of label 1 for each text.

    ``max_rows`` bounds the labelled texts used for fitting. If the sample
    lacks one of the labels, every text gets the smoothed share of label 1.
    """
    def both(texts: pa.Array) -> list[np.ndarray]:
        # The number of plain features leads each row, so that one pass over the texts gives both kinds.
        return [np.concatenate([[len(a)], a, b]) for a, b in
                zip(word_features(texts), swapped_features(texts), strict=True)]

    y, starts, packed = sample_features(labelled_sample(documents, labels, label, max_rows), both)
    if min(y.sum(), len(y) - y.sum()) < folds:
        share = float((y.sum() + 1) / (len(y) + 2))
        return lambda texts: np.full(len(texts), share)
    plain = packed[starts[:-1]].astype(np.int64)
    place = np.arange(len(packed)) - np.repeat(starts[:-1], np.diff(starts))
    is_plain = (place > 0) & (place <= np.repeat(plain, np.diff(starts)))
    is_swap = place > np.repeat(plain, np.diff(starts))
    row = np.repeat(np.arange(len(y)), np.diff(starts))
    rows = SparseRows(row[is_plain], packed[is_plain].astype(np.int64), np.ones(int(plain.sum())), (len(y), N_FEATURES))
    changed = packed[is_swap].astype(np.int64)
    swaps = SparseRows(np.unique(row[is_swap], return_inverse=True)[1], np.where(changed < 0, -1 - changed, changed),
                       np.where(changed < 0, -1.0, 1.0), (len(np.unique(row[is_swap])), N_FEATURES))
    fit = partial(fit_steady, rows, y, swaps, least_texts=least_texts, steadiness=steadiness, decay=decay, steps=steps)
    fold = np.random.default_rng(3).permutation(len(y)) % folds
    margins = np.zeros(len(y))
    for k in range(folds):
        weights, bias = fit(included=fold != k)
        margins[fold == k] = (rows.times(weights) + bias)[fold == k]
    slope, offset = fit_calibration(margins, y)
    weights, bias = fit(included=np.ones(len(y), dtype=bool))
    product = weights.astype(np.float32)

    def score(texts: pa.Array) -> np.ndarray:
        found = np.array([product[at].sum(dtype=np.float64) for at in word_features(texts)]) + bias
        return 1 / (1 + np.exp(-np.clip(slope * found + offset, -30, 30)))

    return score


def score_toxicity(documents: DataFrame, labels: DataFrame, threshold: float = 0.3, **training) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    Repeated rows get a row each, null and empty texts are scored as texts
    without features, and an empty table gives an empty result.
    """
    return score_texts(documents, train_toxicity_model(documents, labels, **training), threshold)


def score_toxicity_job(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    return score_toxicity(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
