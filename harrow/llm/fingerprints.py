"""Near-duplicate texts by 64-bit fingerprints, with a hierarchical index in Gray order.

Two fingerprints that differ in few bits agree in at least one of several
bands of bits, so fingerprints meet in buckets of equal bands. Within a bucket
they are sorted by Gray rank, which puts similar ones side by side. Every few
neighbours get an upper node with the bits that all of them share, these get
upper nodes of their own, and so on. A search goes down from the top, adds up
the differences from each node's bits and leaves a whole group once there are
too many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.llm.components import connected_components
from harrow.llm.storage import written
from harrow.llm.text_arrays import LOWER, WORD_BYTE, byte_view, text_slices
from harrow.session import read_table

SHINGLE_WORDS = 4
# Shingles whose bits are counted at once.
BLOCK_SHINGLES = 1 << 15
BITS = 64
EVERY_BIT = np.uint64(0xFFFFFFFFFFFFFFFF)
FAN_OUT = 8
# Larger buckets are split by further bands.
BUCKET_ROWS = 4096
# Codes that share one index, beside those of their last bucket, and searches that go down it side by side.
BLOCK_CODES = 1 << 15
BLOCK_SEARCHES = 1 << 10


def fingerprint(text: np.ndarray) -> int:
    """Bit i is set if over half of the shingles' hashes have it; 0 for a text (UTF-8 bytes) without words."""
    inside = WORD_BYTE[text]
    # One space before every word but the first, and nothing else between words.
    gap = ~inside[:-1] & inside[1:]
    keep = inside.copy()
    keep[:-1] |= gap
    words = np.where(inside, LOWER[text], 0x20)[keep]
    if len(words) and words[0] == 0x20:
        words = words[1:]
    if not len(words):
        return 0
    spaces = np.flatnonzero(words == 0x20)
    starts, ends = np.concatenate([[0], spaces + 1]), np.concatenate([spaces, [len(words)]])
    last = min(SHINGLE_WORDS, len(starts)) - 1
    starts, ends, line = starts[:len(starts) - last], ends[last:], words.tobytes()
    counts = np.zeros(BITS, dtype=np.int64)
    for first in range(0, len(starts), BLOCK_SHINGLES):
        part = slice(first, first + BLOCK_SHINGLES)
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], 42) for a, b in
                           zip(starts[part].tolist(), ends[part].tolist(), strict=True)], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def gray_ranks(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the Gray sequence, in which neighbours differ in one bit."""
    ranks = codes.copy()
    for step in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(step)
    return ranks


def index_levels(codes: np.ndarray, buckets: np.ndarray) -> list[tuple]:
    """The index over codes sorted by bucket and Gray rank, top level first: ``(first child, shared, pattern)``.

    ``shared`` marks the bits that all codes below a node have in common and
    ``pattern`` holds them. Nodes never hold codes of two buckets. In the top
    level each bucket has one node, in the lowest each code has one.
    """
    shared, pattern, owner = np.full(len(codes), EVERY_BIT), codes, buckets
    levels = [(np.arange(len(codes) + 1), shared, pattern)]
    while True:
        new = np.concatenate([[True], owner[1:] != owner[:-1]])
        begins = np.flatnonzero(new)
        if len(begins) == len(owner):
            return levels[::-1]
        place = np.arange(len(owner)) - np.repeat(begins, np.diff(np.append(begins, len(owner))))
        first = np.flatnonzero(place % FAN_OUT == 0)
        sizes = np.diff(np.append(first, len(owner)))
        differing = pattern ^ np.repeat(pattern[first], sizes)
        shared = np.bitwise_and.reduceat(shared & ~differing, first)
        pattern, owner = pattern[first] & shared, owner[first]
        levels.append((np.append(first, len(place)), shared, pattern))


def linked_codes(codes: np.ndarray, buckets: np.ndarray, most: int) -> np.ndarray:
    """For codes sorted by bucket and Gray rank, the first code of each one's group within its bucket.

    Groups are what links of ``most`` or fewer differing bits connect.
    """
    levels = index_levels(codes, buckets)
    roots = np.arange(len(codes))
    top = np.searchsorted(_owners(levels, buckets), buckets)
    for first in range(0, len(codes), BLOCK_SEARCHES):
        search = np.arange(first, min(first + BLOCK_SEARCHES, len(codes)))
        node, known = top[search], np.zeros(len(search), dtype=np.uint64)
        differences = np.zeros(len(search), dtype=np.uint8)
        for depth, (children, shared, pattern) in enumerate(levels):
            # The bits that the node's parent shares are counted already.
            added = shared[node] & ~known
            differences = differences + np.bitwise_count((codes[search] ^ pattern[node]) & added)
            near = differences <= most
            search, node, differences = search[near], node[near], differences[near]
            if depth == len(levels) - 1:
                roots = joined(roots, search, node)
                break
            known, sizes = shared[node], np.diff(children)[node]
            offsets = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            search, known, differences = (np.repeat(x, sizes) for x in (search, known, differences))
            node = np.repeat(children[node], sizes) + offsets
    return roots


def _owners(levels: list[tuple], buckets: np.ndarray) -> np.ndarray:
    """The bucket of each node of the top level."""
    place = np.arange(len(levels[0][0]) - 1)
    for children, _, _ in levels[:-1]:
        place = children[place]
    return buckets[place]


def joined(roots: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Groups (each member has its first member as root) after linking the members ``one`` with ``two``."""
    while True:
        a, b = roots[one], roots[two]
        apart = a != b
        if not apart.any():
            return roots
        one, two = one[apart], two[apart]
        np.minimum.at(roots, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (roots[roots] != roots).any():
            roots = roots[roots]


def banded(codes: DataFrame, most: int) -> DataFrame:
    """``code, mask, value``: each code once for each band; ``mask`` marks the band's bits, ``value`` has them."""
    masks = [sum(1 << bit for bit in range(BITS) if bit * (most + 1) // BITS == band) for band in range(most + 1)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    return codes.select("code", F.explode(F.array(*[F.lit(m).cast("long") for m in signed])).alias("mask")).withColumn(
        "value", F.col("code").bitwiseAND(F.col("mask")))


def split_large(buckets: DataFrame, most: int) -> DataFrame:
    """The same codes in buckets of at most ``BUCKET_ROWS``.

    Codes of a bucket that differ in few bits also agree in one of several
    bands of the bits that the bucket leaves open, so these part it further. A
    bucket that leaves no more than ``BITS // 8`` bits open stays as it is.
    """
    finished = None
    while True:
        sizes = buckets.groupBy("mask", "value").agg(F.count("*").alias("n")).where("n > 1")
        large = written(sizes.where((F.col("n") > BUCKET_ROWS) & (F.bit_count("mask") < BITS - BITS // 8)), "large_buckets")
        if large.isEmpty():
            return buckets if finished is None else finished.unionByName(buckets)
        rest = buckets.join(large, ["mask", "value"], "left_anti")
        finished = rest if finished is None else finished.unionByName(rest)

        def parted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes, masks = (batch.column(c).to_numpy().view(np.uint64) for c in ("code", "mask"))
                bits = (~masks[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
                band = (np.cumsum(bits, axis=1) - bits) * np.uint64(most + 1) // np.maximum(bits.sum(axis=1), 1)[:, None]
                for number in range(most + 1):
                    chosen = np.where(band == number, bits, 0).astype(np.uint64) << np.arange(BITS, dtype=np.uint64)
                    mask = masks | np.bitwise_or.reduce(chosen, axis=1)
                    yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (codes, mask, codes & mask)],
                                                     names=["code", "mask", "value"])

        buckets = written(buckets.join(large, ["mask", "value"], "left_semi").select("code", "mask").mapInArrow(
            parted, "code long, mask long, value long"), "buckets")


def near_codes(codes: DataFrame, most: int) -> DataFrame:
    """``a, b``: links that connect all codes (column ``code``, no value twice) with ``most`` or fewer differing bits."""
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), dtype=np.uint64)
        for batch in batches:
            new = np.stack([batch.column(c).to_numpy().view(np.uint64) for c in ("mask", "value", "code")])
            held = np.concatenate([held, new], axis=1)
            if held.shape[1] >= BLOCK_CODES:
                # The last bucket may go on in the next batch.
                end = np.flatnonzero((held[:2, 1:] != held[:2, :-1]).any(axis=0))
                cut = end[-1] + 1 if len(end) else 0
                yield from links(held[:, :cut])
                held = held[:, cut:]
        yield from links(held)

    def links(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if rows.shape[1] > 1:
            bucket = np.concatenate([[0], np.cumsum((rows[:2, 1:] != rows[:2, :-1]).any(axis=0))])
            order = np.lexsort((gray_ranks(rows[2]), bucket))
            found = rows[2][order]
            roots = linked_codes(found, bucket[order], most)
            linked = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.RecordBatch.from_arrays([pa.array(found[x].view(np.int64)) for x in (linked, roots[linked])],
                                             names=["a", "b"])

    buckets = split_large(banded(codes, most), most)
    return buckets.repartition("mask", "value").sortWithinPartitions("mask", "value").select(
        "mask", "value", "code").mapInArrow(searched, "a long, b long")


def fingerprint_groups(documents: DataFrame, most: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row.

    Fingerprints that differ in ``most`` or fewer bits are linked, and a
    component holds what links connect, under its smallest doc_id. Fingerprints
    are made of four-word shingles, repeats included; a shorter text is one
    shingle. Texts without words, and nulls, have fingerprint zero and are
    linked like any other. Repeated rows stay, an empty table gives no rows,
    and other columns are ignored.
    """
    id_type = documents.schema["doc_id"].dataType

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = byte_view(batch.column("text"))
            codes = [fingerprint(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.array(codes, np.uint64).view(np.int64))],
                                             names=["doc_id", "code"])

    rows = written(documents.select("doc_id", "text").mapInArrow(
        marked, f"doc_id {id_type.simpleString()}, code long"), "fingerprints")
    codes = written(rows.groupBy("code").agg(F.min("doc_id").alias("first_id")), "codes")
    roots = connected_components(near_codes(codes.select("code"), most)).withColumnsRenamed({"node": "code"})
    rooted = codes.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = written(rooted.join(names, "root").select("code", "component_id"), "components")
    return rows.join(named, "code").select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def fingerprint_groups_job(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents, and which of them are linked."""
    return fingerprint_groups(read_table(spark, tables, "documents"))
