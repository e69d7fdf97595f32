"""What the text classifiers share: labelled samples, hashed features, calibration and scoring.

Labels come from a bounded sample of labelled rows (``max_rows``); scores are
given to every row of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harrow.llm.text_arrays import text_slices

Featurizer = Callable[[pa.Array], list[np.ndarray]]


def is_held_out(doc_id: Column) -> Column:
    """One document in four, picked by the CRC-32 of its id as text, takes no part in training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Texts and labels of at most ``max_rows`` training rows, picked by a hash of their ids.

    A document labelled more than once takes the larger label; rows without an
    id or a label are left out.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .where(~is_held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    # At most max_rows pairs of numbers are broadcast, whatever the size of the tables.
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def sample_features(sample: DataFrame, featurize: Featurizer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Labels, row starts and feature numbers of a bounded sample, read to the session's process."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            rows = featurize(piece.column("text"))
            yield pa.RecordBatch.from_pydict({
                "label": piece.column("label").cast(pa.int32()),
                "features": pa.array([r.astype(np.int32).tobytes() for r in rows], pa.binary())})

    table = sample.mapInArrow(features, "label int, features binary").toArrow()
    rows = sorted(zip(table["label"].to_pylist(), table["features"].to_pylist(), strict=True))
    found = [np.frombuffer(r, dtype=np.int32) for _, r in rows]
    starts = np.concatenate([[0], np.cumsum([len(r) for r in found])]).astype(np.int64)
    return (np.array([y for y, _ in rows], dtype=np.float64), starts,
            np.concatenate(found) if found else np.zeros(0, dtype=np.int32))


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (Platt's method, by Newton steps)."""
    positive, negative = labels.sum(), (1 - labels).sum()
    target = np.where(labels > 0, (positive + 1) / (positive + 2), 1 / (negative + 2))
    slope, offset = 1.0, float(np.log((positive + 1) / (negative + 1)))
    design = np.column_stack([margins, np.ones_like(margins)])
    ridge = np.diag([1e-3, 1e-6])

    def loss(a: float, b: float) -> float:
        z = a * margins + b
        return float(np.sum(np.logaddexp(0, z) - target * z) + 0.5e-3 * a * a)

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
        gradient = design.T @ (p - target) + ridge @ [slope, offset]
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + ridge, gradient)
        size = 1.0
        while size > 1e-6 and loss(slope - size * step[0], offset - size * step[1]) > loss(slope, offset):
            size /= 2
        slope, offset = slope - size * step[0], offset - size * step[1]
        if np.abs(size * step).max() < 1e-8:
            break
    return float(slope), float(offset)


def score_texts(documents: DataFrame, score: Callable[[pa.Array], np.ndarray], threshold: float) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row; a null text scores as an empty one."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            values = np.clip(score(piece.column("text")), 0.0, 1.0)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("held_out"), pa.array(values, pa.float64()),
                 pa.array((values >= threshold).astype(np.int32))], names=["doc_id", "held_out", "score", "predicted"])

    rows = documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scored, f"doc_id {kind}, held_out boolean, score double, predicted int")
