"""Clustering of vectors around centroids, in whole numbers, with a vantage-point tree over the centroids.

Each round builds a tree over the current centroids and broadcasts it; its size
depends on the number of centroids only. A vector visits the parts of the tree
in order of their smallest possible distance and stops when no part left can
hold a centroid as near as the nearest one found. Tasks return one sum for each
centroid, so a round shuffles no vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.llm.storage import written
from harrow.session import read_table

LEAF_SIZE = 4
# Vectors that visit the tree side by side.
BLOCK_ROWS = 8192
# Larger components could give squared distances and sums that need more than 64 bits.
LARGEST = 1 << 27


class Node(NamedTuple):
    """A part of the tree: its centroids, or one of them and the two parts that hold the others.

    ``near`` and ``far`` have, for each part, its node and the smallest and
    largest distance of its centroids from the vantage point.
    """

    centroids: np.ndarray
    near: tuple[int, float, float] | None
    far: tuple[int, float, float] | None


def vantage_tree(centroids: np.ndarray) -> list[Node]:
    """A tree over the rows of ``centroids``; the first node is the root."""
    nodes: list[Node] = []

    def add(members: np.ndarray) -> int:
        place = len(nodes)
        nodes.append(Node(members, None, None))
        if len(members) > LEAF_SIZE:
            vantage, others = members[:1], members[1:]
            squares = ((centroids[others] - centroids[vantage]) ** 2).sum(axis=1)
            order = np.argsort(squares, kind="stable")
            distances, others = np.sqrt(squares[order].astype(float)), others[order]
            half = len(others) // 2
            nodes[place] = Node(vantage, (add(others[:half]), distances[0], distances[half - 1]),
                                (add(others[half:]), distances[half], distances[-1]))
        return place

    add(np.arange(len(centroids)))
    return nodes


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray, tree: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """For each vector, the number of its nearest centroid (the smallest of equals) and the squared distance."""
    number = np.full(len(vectors), len(centroids), dtype=np.int64)
    square = np.full(len(vectors), np.iinfo(np.int64).max, dtype=np.int64)
    # The smallest distance that a centroid of each node can have; infinite for nodes not yet reached or done.
    least = np.full((len(vectors), len(tree)), np.inf)
    least[:, 0] = 0
    active = np.arange(len(vectors))
    while len(active):
        node = np.argmin(least[active], axis=1)
        # A centroid exactly as near may have a smaller number. The slack covers rounding of the roots.
        reach = np.sqrt(square[active].astype(float)) * (1 + 1e-9) + 1e-6
        going = least[active, node] <= reach
        active, node = active[going], node[going]
        for place in np.unique(node):
            rows = active[node == place]
            bound = least[rows, place]
            least[rows, place] = np.inf
            for centroid in tree[place].centroids:
                found = ((vectors[rows] - centroids[centroid]) ** 2).sum(axis=1)
                better = (found < square[rows]) | ((found == square[rows]) & (centroid < number[rows]))
                square[rows[better]], number[rows[better]] = found[better], centroid
            if tree[place].near is not None:
                distance = np.sqrt(found.astype(float))
                for part, low, high in (tree[place].near, tree[place].far):
                    least[rows, part] = np.maximum(bound, np.maximum(distance - high, low - distance))
    return number, square


def whole_vectors(batch: pa.RecordBatch, size: int, scale: int) -> tuple[pa.Array, np.ndarray]:
    """Ids and whole-number vectors of the rows that take part."""
    vectors = batch.column("vector")
    fits = pc.equal(vectors.value_lengths(), size).fill_null(False)
    ids, flat = batch.column("vec_id").filter(fits), vectors.filter(fits).flatten()
    values = np.floor(flat.fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, size) * scale)
    usable = (np.abs(values) <= LARGEST).all(axis=1)
    return ids.filter(pa.array(usable)), values[usable].astype(np.int64)


def cluster_vectors(table: DataFrame, n_clusters: int, rounds: int, size: int, scale: int = 256, seed: int = 2,
                    vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every vector that takes part.

    These are the vectors of ``size`` components without a null or non-finite
    one. Components count as ``floor(scale * x)``; a vector with one beyond
    2**27 takes no part, as its distances may need more than 64 bits. The first
    centroids are the vectors whose ids, hashed with ``seed``, come first. With
    fewer vectors than clusters, each starts one. An empty table gives no rows,
    repeated rows each count, and other columns are ignored.
    """
    spark = table.sparkSession
    rows = table.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    id_type = rows.schema["vec_id"].dataType.simpleString()

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = whole_vectors(batch, size, scale)
            yield pa.RecordBatch.from_pydict({"vec_id": ids, "whole": pa.array(list(vectors), pa.list_(pa.int64()))})

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.mapInArrow(usable, f"vec_id {id_type}, whole array<long>").orderBy(
        draw.asc_nulls_last(), "whole").limit(n_clusters).collect()
    if not first:
        return spark.createDataFrame([], f"vec_id {id_type}, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    centroids = np.array([row["whole"] for row in first], dtype=np.int64)
    for _ in range(rounds):
        centroids = moved_centroids(rows, centroids, scale)

    def assigned(find: Callable) -> Callable:
        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, _, number, square in find(batches):
                yield pa.RecordBatch.from_pydict(
                    {"vec_id": ids, "cluster": pa.array(number.astype(np.int32)), "distance": pa.array(square)})
        return each

    tree = spark.sparkContext.broadcast((centroids, vantage_tree(centroids)))
    found = written(rows.mapInArrow(assigned(_finder(tree, size, scale)), f"vec_id {id_type}, cluster int, distance long"),
                    "clusters")
    tree.destroy()
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    inertia = sum(row["cluster_inertia"] for row in sums)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = spark.createDataFrame(
        [(row["cluster"], row["cluster_inertia"], inertia, names[row["cluster"]]) for row in sums],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each cluster.
    return found.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                                                            "centroid_sha256")


def moved_centroids(rows: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Each centroid as the mean, rounded down, of the vectors nearest to it; one without vectors stays."""
    size = centroids.shape[1]
    tree = rows.sparkSession.sparkContext.broadcast((centroids, vantage_tree(centroids)))
    find = _finder(tree, size, scale)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), dtype=np.int64), np.zeros(centroids.shape, dtype=np.int64)
        for _, vectors, number, _ in find(batches):
            counts += np.bincount(number, minlength=len(centroids))
            np.add.at(sums, number, vectors)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(filled.astype(np.int32)), "n": pa.array(counts[filled]),
                                          "sums": pa.array(list(sums[filled]), pa.list_(pa.int64()))})

    totals = rows.mapInArrow(summed, "cluster int, n long, sums array<long>").groupBy("cluster").agg(
        F.sum("n").alias("n"), *[F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"c{i}") for i in range(size)])
    moved = centroids.copy()
    for row in totals.collect():
        moved[row["cluster"]] = [int(row[f"c{i}"]) // row["n"] for i in range(size)]
    tree.destroy()
    return moved


def _finder(tree, size: int, scale: int) -> Callable:
    """A function that gives ids, vectors, nearest centroids and squared distances, block by block."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        centroids, nodes = tree.value
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                ids, vectors = whole_vectors(batch.slice(start, BLOCK_ROWS), size, scale)
                yield ids, vectors, *nearest_centroids(vectors, centroids, nodes)
    return find


def cluster_embeddings_job(spark: SparkSession, tables: str) -> DataFrame:
    """Forty clusters of the embeddings after five rounds."""
    return cluster_vectors(read_table(spark, tables, "embeddings"), n_clusters=40, rounds=5, size=64)
