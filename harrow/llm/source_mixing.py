"""Mixing sources to target weights, with exact quotas for every output shard.

The documents of each source are dealt into blocks by a hash. A source's target
says how many whole passes over its blocks the mix takes and how far the last,
partial pass goes. A splitting tree then shares the block quotas among the
output shards: each node draws, from a multivariate hypergeometric
distribution, which blocks go to its left half. Shards draw disjoint runs of
each source's permuted blocks, and each shard is put in random order by itself.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from harrow.llm.storage import written
from harrow.session import read_table

WORDS = r"[^\x20\x09-\x0D]+"
SEED = 20_260_101


def cyclic_weights(sources: list[str | None]) -> dict[str | None, float]:
    """Weights 1, 2, 3, repeating, for the sources by code point, a missing source last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {source: 1.0 + i % 3 for i, source in enumerate(ordered)}


def capped_targets(sizes: dict[str | None, int], weights: dict[str | None, float],
                   most_repeats: int) -> dict[str | None, float]:
    """Shares of all words by weight; what would exceed ``most_repeats`` times a source goes to the others."""
    targets: dict[str | None, float] = {}
    total, open_sources = float(sum(sizes.values())), set(sizes)
    while open_sources:
        level = (total - sum(targets.values())) / sum(weights[s] for s in open_sources)
        above = {s for s in open_sources if weights[s] * level > most_repeats * sizes[s]}
        if not above:
            targets |= {s: weights[s] * level for s in open_sources}
            break
        targets |= {s: float(most_repeats * sizes[s]) for s in above}
        open_sources -= above
    return targets


def split_quotas(quotas: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows); columns add up to ``quotas``, rows differ by at most one."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    total = int(quotas.sum())
    first = random.multivariate_hypergeometric(quotas, total * left // shards, method="marginals")
    return np.vstack([split_quotas(first, left, random), split_quotas(quotas - first, shards - left, random)])


def mix_sources(documents: DataFrame, weights: dict[str | None, float] | None = None, shards: int = 8,
                most_repeats: int = 3, block_words: int = 10_000_000, least_blocks: int = 64) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, and its ``copies`` in the mix.

    ``copies`` is an array of (shard, place); ``place`` orders a shard at
    random. Size counts words; a null text has none. Totals and quotas per
    source pass through the session's process, so it must hold a few numbers
    for each source. Up to two documents are added or dropped where that
    brings a source nearer to its target. Rows with the same id are dealt as separate documents.
    """
    spark = documents.sparkSession
    sized = written(documents.select(
        "doc_id", F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size")), "mix_sizes")
    sizes = {r["source"]: r["words"] for r in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    weights = weights or cyclic_weights(list(sizes))
    targets = capped_targets(sizes, weights, most_repeats)
    n_blocks = max(least_blocks, math.ceil(sum(sizes.values()) / block_words))

    passes = {s: min(most_repeats, int(targets[s] // sizes[s])) if sizes[s] else 0 for s in sizes}
    facts = spark.createDataFrame(
        [(s, sizes[s], targets[s], passes[s], targets[s] - passes[s] * sizes[s]) for s in sizes],
        "source string, source_size long, target double, passes int, rest double")
    dealt = sized.withColumns({
        "block": F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(n_blocks)).cast("int"),
        "order": F.xxhash64("doc_id", F.lit(SEED + 1))})
    by_place = Window.partitionBy("source").orderBy(F.xxhash64("block", F.lit(SEED + 2)), "block")
    blocks = dealt.groupBy("source", "block").agg(F.sum("size").alias("words")).withColumns({
        "before": F.sum("words").over(by_place) - F.col("words"),
        "position": F.row_number().over(by_place) - 1,
        "in_source": F.count("*").over(Window.partitionBy("source"))})
    same_source = blocks["source"].eqNullSafe(facts["source"])
    blocks = written(blocks.join(facts, same_source).drop(facts["source"]), "mix_blocks")

    # A block that the last pass reaches counts as a whole one in the quotas.
    drawn = {r["source"]: r["n"] for r in blocks.groupBy("source").agg(
        F.sum(F.col("passes") + (F.col("before") < F.col("rest")).cast("int")).alias("n")).collect()}
    names = sorted(drawn, key=lambda s: (s is None, s or ""))
    quotas = np.array([drawn[s] for s in names], dtype=np.int64)
    ends = np.cumsum(split_quotas(quotas, shards, np.random.default_rng(SEED)), axis=0) if names else []
    runs = spark.createDataFrame([(s, [int(e[i]) for e in ends]) for i, s in enumerate(names)],
                                 "source string, run_ends array<long>")
    blocks = blocks.join(runs, blocks["source"].eqNullSafe(runs["source"])).drop(runs["source"])

    within = (Window.partitionBy("block", "source").orderBy("order", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = dealt.withColumn("reached", F.sum("size").over(within)).alias("d").join(
        blocks.alias("b"), (F.col("d.block") == F.col("b.block")) & F.col("d.source").eqNullSafe(F.col("b.source")))
    # The last pass takes a document if more than half of it lies before the target.
    again = F.col("b.before") + F.col("d.reached") - F.col("d.size") / 2 < F.col("b.rest")
    rows = written(rows.select("d.*", "b.source_size", "b.target", "b.passes", "b.rest", "b.position", "b.in_source",
                               "b.run_ends", again.cast("int").alias("again")), "mix_rows")
    rows = close_gaps(written(close_gaps(rows), "mix_rows"))
    n_copies = F.col("passes") + F.col("again")
    copies = F.when(n_copies > 0, F.transform(F.sequence(F.lit(0), n_copies - 1), lambda turn: F.struct(
        F.least(F.size(F.filter("run_ends", lambda end: end <= turn * F.col("in_source") + F.col("position"))),
                F.lit(shards - 1)).alias("shard"),
        F.xxhash64("doc_id", turn, F.lit(SEED + 3)).alias("place")))).otherwise(
            F.array().cast("array<struct<shard:int,place:bigint>>"))
    return rows.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def close_gaps(rows: DataFrame) -> DataFrame:
    """Adds or drops one document of each source where that brings its last pass nearest to the target."""
    gaps = rows.where("rest > 0").groupBy("source").agg(
        (F.sum(F.col("size") * (F.col("passes") + F.col("again"))) - F.first("target")).alias("gap"))
    same_source = F.col("r.source").eqNullSafe(F.col("g.source"))
    after = F.abs(F.col("g.gap") + F.when(F.col("r.again") == 1, -F.col("r.size")).otherwise(F.col("r.size")))
    best = (rows.where("rest > 0").alias("r").join(F.broadcast(gaps).alias("g"), same_source)
            .groupBy("r.source").agg(F.first(F.abs("g.gap")).alias("gap"),
                                     F.min(F.struct(after.alias("after"), "r.order", "r.reached")).alias("best"))
            .where("best.after < gap"))
    # One row for each source, like the totals above.
    chosen = (F.col("r.order") == F.col("f.best.order")) & (F.col("r.reached") == F.col("f.best.reached"))
    fixed = rows.alias("r").join(F.broadcast(best).alias("f"), F.col("r.source").eqNullSafe(F.col("f.source")) & chosen,
                                 "left")
    return fixed.select(*[f"r.{c}" for c in rows.columns if c != "again"],
                        F.when(F.col("f.best").isNull(), F.col("r.again")).otherwise(1 - F.col("r.again")).alias("again"))


def mixed_documents(documents: DataFrame, shards: int = 8, **options) -> DataFrame:
    """The mix itself: every copy that it takes, with the columns of ``documents``, shard by shard in random order.

    Ids are taken to identify documents; rows that share an id share its copies.
    """
    copies = mix_sources(documents, shards=shards, **options).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    placed = documents.alias("d").join(copies.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")))
    placed = placed.select("d.*", F.explode("c.copies").alias("_mix_copy"))
    # Several partitions for each shard keep any of them small; "place" spreads a shard over them.
    return (placed.repartition("_mix_copy.shard", F.pmod("_mix_copy.place", F.lit(16)))
            .sortWithinPartitions("_mix_copy.shard", "_mix_copy.place").drop("_mix_copy"))


def mix_sources_job(spark: SparkSession, tables: str) -> DataFrame:
    """Words taken from every document when sources weigh 1, 2, 3, repeating, and none is repeated over three times."""
    mixed = mix_sources(read_table(spark, tables, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("copies")).alias("taken"),
                        F.col("copies.shard").alias("shards"))
