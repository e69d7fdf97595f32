"""Nearest neighbours by inner product, with an adaptive scan of the dimensions inside probed lists.

Vectors are dealt to lists around centres fitted on a bounded sample. A random
rotation spreads every vector's length evenly over its dimensions, so the
product over the first block of columns already estimates the whole one. After
each block, a hypothesis test drops the candidates whose product can hardly
reach the best ones found so far. What is left is scored exactly. Each query
scans its most promising list first, then some more, then the rest; what it has
found by then bounds what later lists return, and rules out lists whose longest
vector and widest angle leave room for nothing better.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from harrow.llm.storage import written
from harrow.session import read_table

SEED = 11


def usable_vectors(table: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec_id, vector`` of the rows whose vector is neither null nor zero and has only finite components."""
    rows = table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col("vector").isNotNull() & ~odd & F.exists("vector", lambda x: x != 0))


def fit_centres(sample: np.ndarray, n_lists: int, rounds: int = 8) -> np.ndarray:
    """Unit centres that each collect the sample vectors of nearest direction."""
    random = np.random.default_rng(SEED)
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centres = unit[random.choice(len(unit), min(n_lists, len(unit)), replace=False)]
    for _ in range(rounds):
        nearest = np.argmax(unit @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def scan_block(queries: np.ndarray, query_ids: np.ndarray, known: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
               k: int, step: int, doubt: float) -> tuple[np.ndarray, np.ndarray]:
    """Query and row numbers of each query's candidates among ``rows`` that survive the scan (both sides rotated).

    ``known`` holds the score that a candidate of each query must reach, or
    minus infinity.
    """
    size = rows.shape[1]
    scale = np.linalg.norm(queries, axis=1)[:, None] * np.linalg.norm(rows, axis=1)[None, :]
    done = min(step, size)
    sums = queries[:, :done] @ rows[:, :done].T
    # A query without a bound gets one: the exact k-th best among the candidates that look best so far.
    bound = known.copy()
    new = np.flatnonzero(np.isinf(known))
    if len(rows) > k + 1 and len(new):
        look = np.argpartition(-sums[new], k, axis=1)[:, :k + 1]
        exact = np.einsum("qd,qkd->qk", queries[new], rows[look])
        exact = np.where(row_ids[look] == query_ids[new, None], -np.inf, exact)
        bound[new] = np.partition(exact, 1, axis=1)[:, 1]

    def reaches(sums: np.ndarray, scale: np.ndarray, bound: np.ndarray) -> np.ndarray:
        # Of a product that equals the bound, this is how far the share seen so far strays under a random rotation.
        spread = np.hypot(scale, np.where(np.isinf(bound), 0, bound)) * math.sqrt((size - done) / (done * (size + 2)))
        return sums * (size / done) + doubt * spread + 1e-9 * scale >= bound

    alive = reaches(sums, scale, bound[:, None])
    # While many candidates are left, whole blocks of columns are multiplied faster than single pairs.
    while done < size and alive.mean() > 0.05:
        upto = min(done + step, size)
        sums += queries[:, done:upto] @ rows[:, done:upto].T
        done = upto
        alive &= reaches(sums, scale, bound[:, None])
    q, r = np.nonzero(alive)
    sums = sums[q, r]
    while done < size and len(q):
        upto = min(done + step, size)
        sums = sums + np.einsum("ij,ij->i", queries[q, done:upto], rows[r, done:upto])
        done = upto
        keep = reaches(sums, scale[q, r], bound[q])
        q, r, sums = q[keep], r[keep], sums[keep]
    keep = row_ids[r] != query_ids[q]
    return q[keep], r[keep]


def nearest_neighbours(candidates: DataFrame, queries: DataFrame, k: int = 20, list_rows: int = 1000,
                       probed_share: float = 1.0, sample_rows: int = 20_000, block_rows: int = 2000,
                       query_rows: int = 20_000, step: int = 16, doubt: float = 3.0, widening: int = 4) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` largest inner products found for each query.

    Both tables come from ``usable_vectors``. Centres are fitted on at most
    ``sample_rows`` vectors; every vector is in a list and each list is scanned
    in blocks of about ``block_rows``, for about ``query_rows`` queries at a time, so neither equal vectors nor many
    queries fill one task. After each pass, ``widening`` times as many lists are scanned as before it.
    A row is no neighbour of the query with its own id. Ties go to the smaller id.
    By default every list that may hold a neighbour is scanned; a smaller ``probed_share`` leaves out the least promising.
    """
    total = candidates.count()
    sample = candidates.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toArrow()
    schema = "query_id long, rank int, vec_id long, score double"
    if not total:
        return candidates.sparkSession.createDataFrame([], schema)
    vectors = np.array(sample["vector"].to_pylist())
    size = vectors.shape[1]
    centres = fit_centres(vectors, min(1024, 1 + total // 250, max(16, total // list_rows)))
    rotation = np.linalg.qr(np.random.default_rng(SEED).standard_normal((size, size)))[0]
    probes = max(1, math.ceil(probed_share * len(centres)))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch.column("vector").flatten().to_numpy().reshape(-1, size)
                length, near = np.linalg.norm(rows, axis=1), rows @ centres.T
                which = np.argmax(near, axis=1)
                cosine = near[np.arange(len(rows)), which] / length
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("vector"), pa.array(which.astype(np.int32)), pa.array(length),
                     pa.array(cosine)], names=["vec_id", "vector", "list", "length", "cosine"])

    held = written(candidates.mapInArrow(listed, "vec_id long, vector array<double>, list int, length double, cosine double"),
                   "listed_vectors")
    facts = held.groupBy("list").agg(F.count("*"), F.max("length"), F.min("cosine")).collect()
    counts = {r[0]: r[1] for r in facts}
    longest, widest = np.zeros(len(centres)), np.zeros(len(centres))
    for number, _, length, cosine in facts:
        longest[number], widest[number] = length, math.acos(min(1.0, max(-1.0, cosine)))
    # Each query's lists, most promising first, with the largest product that one of its vectors can give.
    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch.column("vector").flatten().to_numpy().reshape(-1, size)
                length, near = np.linalg.norm(rows, axis=1)[:, None], rows @ centres.T
                angle = np.arccos(np.clip(near / (length * np.maximum(np.linalg.norm(centres, axis=1), 1e-9)), -1, 1))
                most = length * longest * np.maximum(np.cos(np.maximum(angle - widest, 0)) + 1e-6, 0)
                lists = np.argsort(-near * longest, axis=1, kind="stable")[:, :probes]
                flat = pa.StructArray.from_arrays(
                    [pa.array(lists.astype(np.int32).reshape(-1)), pa.array(np.take_along_axis(most, lists, 1).reshape(-1))],
                    names=["list", "most"])
                offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * probes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("vector"), pa.ListArray.from_arrays(offsets, flat)],
                    names=["query_id", "vector", "lists"])

    asked = written(queries.mapInArrow(
        promising, "query_id long, vector array<double>, lists array<struct<list:int,most:double>>"), "vector_queries")
    # Blocks of each list; there are at most as many lists as centres.
    n_blocks = F.element_at(F.array(*[F.lit(1 + counts.get(i, 0) // block_rows) for i in range(len(centres))]),
                            F.col("list") + 1)
    parts = 1 + asked.count() // query_rows
    held = held.select("vec_id", "vector", "list").withColumn("block", F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def scan(key: tuple, mine: pa.Table, theirs: pa.Table) -> pa.Table:
        found = {"query_id": [np.zeros(0, np.int64)], "vec_id": [np.zeros(0, np.int64)], "score": [np.zeros(0)]}
        if len(mine) and len(theirs):
            read = lambda t: t["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size)
            rows, ids = read(mine), mine["vec_id"].to_numpy()
            turned = rows @ rotation
            for start in range(0, len(theirs), 256):
                these = theirs.slice(start, 256)
                wanted, names, known = read(these), these["query_id"].to_numpy(), these["bound"].to_numpy()
                q, r = scan_block(wanted @ rotation, names, known, turned, ids, k, step, doubt)
                score = np.einsum("ij,ij->i", wanted[q], rows[r])
                reached = score >= known[q]
                q, r, score = q[reached], r[reached], score[reached]
                order = np.lexsort((ids[r], -score, q))
                q, r, score = q[order], r[order], score[order]
                best = np.arange(len(q)) - np.searchsorted(q, q) < k
                for name, values in (("query_id", names[q]), ("vec_id", ids[r]), ("score", score)):
                    found[name].append(values[best])
        return pa.table({name: np.concatenate(pieces) for name, pieces in found.items()})

    upto = [probes]
    while upto[0] > 1:
        upto.insert(0, upto[0] // widening or 1)
    place = ["list", "block", "part"]
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = candidates.sparkSession.createDataFrame([], schema)
    for begin, end in zip([0, *upto], upto, strict=False):
        bounds = best.where(F.col("rank") == k).select("query_id", F.col("score").alias("bound"))
        wishes = asked.join(bounds, "query_id", "left").select(
            "query_id", "vector", F.coalesce("bound", F.lit(float("-inf"))).alias("bound"),
            F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int").alias("part"),
            F.explode(F.slice("lists", begin + 1, end - begin)).alias("of")).where("of.most >= bound").select(
            "query_id", "vector", "bound", "part", "of.list").withColumn(
            "block", F.explode(F.sequence(F.lit(0), (n_blocks - 1).cast("int"))))
        scored = held.groupBy(*place).cogroup(wishes.groupBy(*place)).applyInArrow(
            scan, "query_id long, vec_id long, score double")
        best = written(scored.union(best.select("query_id", "vec_id", "score")).withColumn(
            "rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"), "nearest_vectors")
    return best


def nearest_neighbours_job(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = usable_vectors(read_table(spark, tables, "embeddings"), "vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
