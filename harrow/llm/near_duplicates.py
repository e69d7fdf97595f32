"""Near-duplicate documents by order MinHash, with an alignment of every candidate pair.

A text is the sequence of its five-word shingles, each labelled with how often
it has occurred before. A sketch keeps the two shingles with the smallest hash
values in the order in which they stand in the text, so texts share a sketch
only if they have the same words in the same order. Texts that share one of
several sketches are aligned within a band, and those whose aligned shingles
make up at least 0.8 of all shingles are linked. Short outlines of the texts rule
out most pairs before that, and never a similar one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType
from pyspark.sql.window import Window

from harrow.llm.components import connected_components
from harrow.llm.storage import written
from harrow.llm.text_arrays import byte_view, distinct, mix, row_bounds, span_hashes, text_slices, word_spans
from harrow.session import read_table

SHINGLE_WORDS = 5
TABLES = 12
# Shingles are counted by ranges of their 32-bit hashes, to tell rare ones from common ones.
LOAD_RANGES = 1 << 20
LOAD_WIDTH = (1 << 32) // LOAD_RANGES
# An outline tells for this many ranges of shingles whether a text has an even or an odd number of them.
OUTLINE_BITS = 256
OUTLINE = "struct<size: long, " + ", ".join(f"odd{i}: long" for i in range(OUTLINE_BITS // 64)) + ">"


def labelled_shingles(texts: pa.Array, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of all texts, different for each occurrence in a text, and where each text's begin."""
    data, offsets = byte_view(texts)
    starts, ends = word_spans(data, offsets)
    words, bounds = span_hashes(data, starts, ends), row_bounds(starts, offsets)
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    edges = np.concatenate([[0], np.cumsum(counts)])
    first = np.arange(edges[-1]) + np.repeat(bounds[:-1] - edges[:-1], counts)
    shingles = np.zeros(len(first), dtype=np.uint64)
    for i in range(width):
        shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + words[first + i]
    row = mix(np.repeat(np.arange(len(counts), dtype=np.uint64), counts) + np.uint64(1))
    own = mix(shingles) ^ row
    order = np.argsort(own, kind="stable")
    ranked = own[order]
    begins = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(ranked) else ranked.astype(int)
    seen = np.empty(len(own), dtype=np.uint64)
    seen[order] = np.arange(len(own)) - np.repeat(begins, np.diff(np.append(begins, len(own))))
    return mix(shingles + seen * np.uint64(0xD6E8FEB86659FD93)), edges


def order_sketches(shingles: np.ndarray, edges: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """One sketch per table for each text with shingles: its two smallest shingles, hashed in text order."""
    filled = np.flatnonzero(np.diff(edges))
    begins, counts = edges[filled], np.diff(edges)[filled]
    found = np.zeros((len(filled), tables), dtype=np.uint64)
    if not len(filled):
        return found
    largest = np.uint64(0xFFFFFFFFFFFFFFFF)
    for table in range(tables):
        values = mix(np.array([table + 1], dtype=np.uint64)) | np.uint64(1)
        values = shingles * values
        places = []
        for _ in range(2):
            smallest = np.minimum.reduceat(values, begins)
            hits = np.flatnonzero(values == np.repeat(smallest, counts))
            places.append(hits[np.searchsorted(hits, begins)])
            values[places[-1]] = largest
        early, late = np.minimum(*places), np.maximum(*places)
        found[:, table] = mix(shingles[early] * np.uint64(3) + shingles[late]) ^ mix(np.array([table], dtype=np.uint64))
    return found


def aligned_share(one: np.ndarray, two: np.ndarray, least: float) -> float:
    """Shingles that both sequences have in the same order, over all their shingles.

    Pairs of places further apart than the band cannot belong to an alignment
    that reaches ``least``. Labelled shingles are unique within a text, so the
    best alignment is the longest rising run of places.
    """
    total = len(one) + len(two)
    band = total * (1 - least) / (1 + least)
    _, here, there = np.intersect1d(one, two, return_indices=True)
    near = np.abs(here - there) <= band
    there = there[near][np.argsort(here[near])]
    if len(there) / max(total - len(there), 1) < least:
        return 0.0
    matched = len(there)
    if matched and np.any(np.diff(there) < 0):
        tails: list[int] = []
        for place in there.tolist():
            at = bisect_left(tails, place)
            tails[at:at + 1] = [place]
        matched = len(tails)
    return matched / max(total - matched, 1)


def outlines(short: np.ndarray, edges: np.ndarray) -> pa.StructArray:
    """For each text the number of its shingles, and for each range of them whether it holds an odd number."""
    texts = len(edges) - 1
    rows = np.repeat(np.arange(texts), np.diff(edges))
    odd = np.bincount(rows * OUTLINE_BITS + short % OUTLINE_BITS, minlength=texts * OUTLINE_BITS) % 2
    words = np.packbits(odd.astype(bool)).view(np.int64).reshape(texts, -1)
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(edges)), *(pa.array(column) for column in words.T)],
        ["size", *(f"odd{i}" for i in range(words.shape[1]))])


def may_be_similar(one: str, two: str, least: float) -> Column:
    """Whether texts with these outlines can reach a similarity of ``least``; never false for a pair that does.

    Each range that holds an odd number of shingles in one text only has at
    least one shingle that the other text lacks.
    """
    sizes = F.col(f"{one}.size"), F.col(f"{two}.size")
    lacking = sum((F.bit_count(F.col(f"{one}.odd{i}").bitwiseXOR(F.col(f"{two}.odd{i}")))
                   for i in range(OUTLINE_BITS // 64)), F.lit(0))
    common = F.least(*sizes, (sizes[0] + sizes[1] - lacking) / 2)
    return common >= F.lit(least / (1 + least)) * (sizes[0] + sizes[1]) - 1e-6


def _sketch_lists(shingles: np.ndarray, edges: np.ndarray) -> pa.ListArray:
    sketches = order_sketches(shingles, edges).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(sketches) + 1, dtype=np.int32) * TABLES),
                                    pa.array(sketches.reshape(-1)))


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in text_slices(batches):
        shingles, edges = labelled_shingles(piece.column("text"))
        filled = pa.array(np.flatnonzero(np.diff(edges)))
        yield pa.RecordBatch.from_pydict({
            "doc_id": piece.column("doc_id").take(filled), "node": piece.column("node").take(filled),
            "sketches": _sketch_lists(shingles, edges)})


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in text_slices(batches):
        shingles, edges = labelled_shingles(piece.column("text"))
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        filled = np.flatnonzero(np.diff(edges))
        yield pa.RecordBatch.from_pydict({
            "node": piece.column("node").take(pa.array(filled)), "sketches": _sketch_lists(shingles, edges),
            "outline": outlines(short, edges).take(pa.array(filled)),
            "shingles": pa.array([short[edges[i]:edges[i + 1]].tobytes() for i in filled], pa.binary())})


def texts_with_partners(texts: DataFrame) -> DataFrame:
    """``node, sketches, outline, shingles`` of each text that shares a sketch with a different one.

    Most texts share none, so only sketches are made of all of them. The
    shingles, which take about as much room as the text, are made of the others.
    """
    kind = StructType([texts.schema["doc_id"], texts.schema["node"], StructField("sketches", ArrayType(LongType()))])
    entries = written(texts.select("doc_id", "node", "text").mapInArrow(_sketched, kind), "sketches").select(
        "doc_id", "node", F.explode("sketches").alias("sketch"))
    shared = entries.groupBy("sketch").agg(F.min("node").alias("low"), F.max("node").alias("high")).where(
        "low != high").select("sketch")
    # One row of each text is enough: the one with the smallest id.
    owners = entries.join(shared, "sketch", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    return written(texts.join(owners, ["node", "doc_id"]).select("node", "text").mapInArrow(
        _shingled, f"node long, sketches array<long>, outline {OUTLINE}, shingles binary"), "shingles")


def verified(pairs: DataFrame, sketched: DataFrame, least: float) -> DataFrame:
    """The pairs ``a, b`` whose texts align well enough."""
    sides = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("node"))
    whole = sides.join(sketched.select("node", "shingles"), "node").groupBy("a", "b").agg(
        F.max(F.when(F.col("node") == F.col("a"), F.col("shingles"))).alias("one"),
        F.max(F.when(F.col("node") == F.col("b"), F.col("shingles"))).alias("two"))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [aligned_share(np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32),
                                  least) >= least for x, y in zip(batch.column("one"), batch.column("two"), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return whole.mapInArrow(aligned, "a long, b long")


def shingle_loads(texts: DataFrame) -> np.ndarray:
    """How many shingles of the texts fall into each of ``LOAD_RANGES`` ranges of hash values."""
    blocks = 64

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loads = np.zeros(LOAD_RANGES, dtype=np.int64)
        for batch in batches:
            for one in batch.column("shingles"):
                np.add.at(loads, np.frombuffer(one.as_buffer(), np.uint32) // LOAD_WIDTH, 1)
        if loads.any():
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(range(blocks), pa.int32()),
                "loads": pa.array([part.tobytes() for part in np.split(loads, blocks)], pa.binary())})

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, loads in zip(batch.column("block").to_pylist(), batch.column("loads"), strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(loads.as_buffer(), np.int64)
        if sums:
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(list(sums), pa.int32()),
                "loads": pa.array([loads.tobytes() for loads in sums.values()], pa.binary())})

    kind = "block int, loads binary"
    found = texts.select("shingles").mapInArrow(counted, kind).repartition("block").mapInArrow(summed, kind).collect()
    loads = np.zeros((blocks, LOAD_RANGES // blocks), dtype=np.int64)
    for row in found:
        loads[row["block"]] = np.frombuffer(row["loads"], np.int64)
    return loads.reshape(-1)


def rarest_shingles(texts: DataFrame, least: float) -> DataFrame:
    """``node, root, weight, outline, shingle, place, size`` for the rarest shingles of each text.

    Two texts with a similarity of ``least`` have one of these in common, since
    a text has too few others. That holds for any order that all texts share;
    with the rarest first, pages of one template meet only if their own words
    agree too.
    """
    loads = shingle_loads(texts)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts, sizes = [], [], []
            for one in batch.column("shingles"):
                values = distinct(np.frombuffer(one.as_buffer(), np.uint32))
                first = len(values) - int(np.ceil(least * len(values) - 1e-6)) + 1
                found.append(values[np.argsort(loads[values // LOAD_WIDTH], kind="stable")[:first]])
                counts.append(len(found[-1]))
                sizes.append(len(values))
            rows = np.repeat(np.arange(batch.num_rows), counts)
            places = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
            yield pa.RecordBatch.from_pydict({
                **{name: batch.column(name).take(pa.array(rows)) for name in ("node", "root", "weight", "outline")},
                "shingle": pa.array(np.concatenate(found).astype(np.int64)), "place": pa.array(places.astype(np.int32)),
                "size": pa.array(np.array(sizes, dtype=np.int32)[rows])})

    return texts.select("node", "root", "weight", "outline", "shingles").mapInArrow(
        listed, f"node long, root long, weight long, outline {OUTLINE}, shingle long, place int, size int")


def pairs_between_groups(texts: DataFrame, least: float) -> DataFrame:
    """All pairs ``a, b`` of texts that may reach a similarity of ``least``, with their different roots ``one, two``."""
    rare = written(rarest_shingles(texts, least), "rare_shingles")
    # Texts of the largest group of a shingle need no comparison with each other, so only the others look for partners.
    shared = rare.groupBy("shingle").agg(
        F.max(F.struct("weight", "root")).alias("best"), F.min("root").alias("one"), F.max("root").alias("two")).where(
        "one != two").select("shingle", F.col("best.root").alias("best"))
    rare = written(rare.join(shared, "shingle").drop("weight"), "rare_shingles")
    others = rare.where("root != best").select(
        "shingle", *(F.col(name).alias(f"other_{name}") for name in ("node", "root", "outline", "place", "size")))
    # From the first common shingle on, the shorter rest bounds what the texts can have in common.
    enough = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place")) >= (
        F.lit(least / (1 + least)) * (F.col("size") + F.col("other_size")) - 1e-6)
    return rare.join(others, "shingle").where(
        (F.col("root") != F.col("other_root")) & enough & may_be_similar("outline", "other_outline", least)).select(
        F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"),
        F.least("root", "other_root").alias("one"), F.greatest("root", "other_root").alias("two")).distinct()


def links_between_groups(pairs: DataFrame, sketched: DataFrame, least: float) -> DataFrame:
    """Links ``a, b`` that join all groups (``one, two``) of which some pair is similar enough.

    One such pair joins two groups, so a few pairs are aligned first. Only
    groups that are still apart then go on to more of their pairs, in the end to all.
    """
    found = None
    for tries in (8, 64, None):
        place = F.row_number().over(Window.partitionBy("one", "two").orderBy(F.xxhash64("a", "b")))
        tested = pairs if tries is None else written(pairs.withColumn("place", place).where(F.col("place") <= tries), "tested")
        links = written(verified(tested, sketched, least), "similar")
        found = links if found is None else found.unionByName(links)
        if tries is None:
            break
        merged = connected_components(links.join(tested, ["a", "b"]).select(F.col("one").alias("a"), F.col("two").alias("b")))
        rest = pairs.join(tested, ["a", "b"], "left_anti")
        for side in ("one", "two"):
            rest = rest.join(merged.withColumnsRenamed({"node": side}), side, "left").withColumn(
                side, F.coalesce("root", side)).drop("root")
        pairs = written(rest.where("one != two").select(
            "a", "b", F.least("one", "two").alias("one"), F.greatest("one", "two").alias("two")), "candidates")
        if pairs.isEmpty():
            break
    return found


def text_groups(texts: DataFrame, least: float = 0.8) -> DataFrame:
    """``node, root`` for the texts (columns ``doc_id``, ``node``, ``text``) that are linked to another one, directly or not.

    Texts that share a sketch are compared with two of them. That links most
    of a group. Where a sketch still holds texts of
    several groups, texts of different groups that have a rare shingle in common
    are compared until the groups are joined, so no near copy is left out.
    """
    shingled = texts_with_partners(texts)
    entries = shingled.select("node", "outline", F.explode("sketches").alias("sketch"))
    # One order for all sketches, so that the same texts meet the same two everywhere and are aligned once.
    drawn = F.struct(F.xxhash64("node").alias("draw"), "node", "outline")
    centres = entries.groupBy("sketch").agg(F.min(drawn).alias("low"), F.max(drawn).alias("high")).where(
        "low.node != high.node").select("sketch", F.explode(F.array("low", "high")).alias("centre"))
    met = entries.join(centres, "sketch").where(
        (F.col("node") != F.col("centre.node")) & may_be_similar("outline", "centre.outline", least))
    tried = written(met.select(F.least("node", "centre.node").alias("a"),
                               F.greatest("node", "centre.node").alias("b")).distinct(), "candidates")
    links = written(verified(tried, shingled, least), "similar")
    groups = connected_components(links)
    entries = entries.select("node", "sketch").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = entries.groupBy("sketch").agg(F.min("root").alias("one"), F.max("root").alias("two")).where(
        "one != two").select("sketch")
    weights = groups.groupBy("root").agg(F.count("*").alias("weight"))
    rest = entries.join(mixed, "sketch").select("node", "root").distinct().join(weights, "root", "left").fillna(
        1, ["weight"]).join(shingled.select("node", "outline", "shingles"), "node")
    fresh = written(pairs_between_groups(written(rest, "mixed_texts"), least).join(tried, ["a", "b"], "left_anti"),
                    "candidates")
    return connected_components(links.union(links_between_groups(fresh, shingled, least)))


def duplicate_classes(documents: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id, class_id, class_size`` for every row; a class is named after its smallest doc_id.

    Equal texts are one class, whatever their length; texts of fewer than five
    words have no other duplicates. A text without words, or a null, is a class
    of its own. Texts are told apart by a 64-bit hash.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select("doc_id", F.when(text.rlike(r"[^\x20\x09-\x0D]"), F.xxhash64(text)).alias("node"))
    named = documents.where("doc_id is not null")
    roots = text_groups(named.select("doc_id", "text", F.xxhash64("text").alias("node")), least)
    grouped = written(rows.join(roots, "node", "left").select(
        "doc_id", F.coalesce("root", "node").alias("class")), "classes")
    names = grouped.where("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return grouped.join(names, "class", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"))


def without_near_duplicates(documents: DataFrame, least: float = 0.8) -> DataFrame:
    """The document with the smallest id of each class; rows that repeat it go as well."""
    kept = duplicate_classes(documents, least).where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select("doc_id")
    unique = documents.join(kept.distinct(), "doc_id", "left_semi")
    return unique.dropDuplicates(["doc_id"]).unionByName(documents.where("doc_id is null"))


def duplicate_classes_job(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are exact or near copies of each other."""
    return duplicate_classes(read_table(spark, tables, "documents"))
