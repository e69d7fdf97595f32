"""Phrases whose words occur together far more often than apart, mined shard by shard.

A phrase that reaches the support in all texts reaches its share of it in at
least one of a few shards. The first pass therefore counts short hashes of all
phrases within each shard and keeps those that reach that share; most phrases
of a corpus occur once or twice and end here. The second pass counts the
phrases that are left, by their words, over all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from harrow.llm.storage import written
from harrow.llm.text_arrays import LOWER, byte_view, mix, text_slices
from harrow.session import read_table

BLOCK_WORDS = 1 << 19
SLICE_BYTES = 4 << 20
# Bits of the map of candidates, for any input. Where it fills up, more phrases are counted by their words.
MAP_BITS = 28
SPREAD = np.uint64(0x9E3779B97F4A7C15)

# Kinds of bytes: part of a word, between words, between pieces of text that no phrase crosses.
KIND = np.zeros(256, dtype=np.uint8)
KIND[[0x20, 0x09]] = 1
KIND[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = 2


def word_blocks(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple]:
    """The words of all texts, in blocks: ``(words, word, group, room, groups, fresh)``.

    ``word`` numbers each word of the block within ``words``, ``group`` its
    text's ``lang`` within ``groups``. ``room`` has how many words of its piece
    follow it, up to ``longest - 1``. Phrases start at the first ``fresh``
    words; the few behind them begin the next block.
    """
    for batch in text_slices(batches, limit=SLICE_BYTES):
        groups = batch.column("lang").dictionary_encode()
        data, offsets = byte_view(batch.column("text"))
        data = LOWER[data]
        kind = KIND[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        inside = kind == 0
        starts = np.flatnonzero(inside & (np.concatenate([[True], ~inside[:-1]])[:len(data)] | edge[:-1]))
        ends = np.flatnonzero(inside & (np.concatenate([~inside[1:], [True]])[:len(data)] | edge[1:])) + 1
        # The end of the piece that holds a word: the next separator of pieces or the end of the text.
        stops = np.flatnonzero((kind == 2) | edge[:-1])
        piece = np.searchsorted(stops, starts, side="right")
        row = np.searchsorted(offsets, starts, side="right") - 1
        for first in range(0, len(starts), BLOCK_WORDS):
            part = slice(first, first + BLOCK_WORDS + longest - 1)
            begin, end, own = starts[part], ends[part], piece[part]
            places = np.concatenate([[0], np.cumsum(end - begin)]).astype(np.int32)
            window = data[begin[0]:end[-1]]
            depth = np.zeros(len(window) + 1, dtype=np.int8)
            depth[begin - begin[0]] += 1
            depth[end - begin[0]] -= 1
            words = pa.Array.from_buffers(pa.binary(), len(begin), [
                None, pa.py_buffer(places), pa.py_buffer(window[np.cumsum(depth[:-1], dtype=np.int8) > 0])]).dictionary_encode()
            room = np.zeros(len(begin), dtype=np.int8)
            for ahead in range(1, longest):
                room[:-ahead] += own[ahead:] == own[:-ahead]
            yield (words.dictionary, words.indices.to_numpy().astype(np.int64),
                   groups.indices.to_numpy()[row[part]].astype(np.int64), room, groups.dictionary,
                   min(BLOCK_WORDS, len(starts) - first))


def byte_hashes(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    return np.fromiter(map(xxhash.xxh64_intdigest, values.to_pylist()), np.uint64, len(values))


def phrase_hashes(block: tuple, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from two words: where phrases start in the block, and their hashes."""
    words, word, group, room, groups, fresh = block
    hashes = byte_hashes(words)[word]
    value = hashes[:fresh] + byte_hashes(groups)[group[:fresh]] * SPREAD
    start = np.arange(fresh)
    for ahead in range(1, longest):
        keep = room[start] >= ahead
        start, value = start[keep], value[keep] * SPREAD
        value += hashes[start + ahead]
        yield start, mix(value)


def candidate_map(texts: DataFrame, support: int, longest: int, n_shards: int) -> np.ndarray:
    """A bit for every phrase, by the first bits of its hash: whether it may reach the support in all texts.

    Shards are sets of the table's partitions. A phrase below its share in
    every shard is below the support in all of them.
    """
    share = -(-support // n_shards)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % n_shards
        for block in word_blocks(batches, longest):
            for _, found in phrase_hashes(block, longest):
                phrase, n = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_pydict({"shard": pa.array(np.full(len(n), shard, dtype=np.int8)),
                                                  "phrase": pa.array(phrase.view(np.int64)), "n": pa.array(n)})

    # Blocks are summed already, and most phrases of a task occur once in it, so they are dealt out as they are.
    frequent = texts.mapInArrow(counted, "shard byte, phrase long, n long").repartition("shard", "phrase").groupBy(
        "shard", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= share)
    place = F.shiftrightunsigned("phrase", 64 - MAP_BITS) + 1
    bits = np.zeros((1 << MAP_BITS) // 8, dtype=np.uint8)
    parts = frequent.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    for part in parts.toArrow().to_batches():
        for number, found in zip(part.column("part").to_pylist(), part.column("bits"), strict=True):
            own = np.frombuffer(found.as_buffer(), np.uint8)
            bits[(number - 1) * len(own):number * len(own)] = own
    return bits


def phrase_counts(texts: DataFrame, support: int, longest: int, n_shards: int) -> DataFrame:
    """``lang, size, phrase, n`` for words and phrases that reach the support; size 0 counts all words of a ``lang``."""
    shared = texts.sparkSession.sparkContext.broadcast(candidate_map(texts, support, longest, n_shards))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in word_blocks(batches, longest):
            words, word, group, _, groups, fresh = block

            def rows(size: int, start: np.ndarray, n: np.ndarray, phrase: pa.Array) -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays(
                    [groups.take(pa.array(group[start])), pa.array(np.full(len(start), size, dtype=np.int32)),
                     phrase.cast(pa.string()), pa.array(n)], names=["lang", "size", "phrase", "n"])

            _, first, n = np.unique(group[:fresh], return_index=True, return_counts=True)
            yield rows(0, first, n, pa.array([b""] * len(first)))
            # A phrase's number joins that of the phrase without its last word and that word's own.
            number = group[:fresh] * len(words) + word[:fresh]
            _, first, n = np.unique(number, return_index=True, return_counts=True)
            yield rows(1, first, n, words.take(pa.array(word[first])))
            known = np.ones(fresh, dtype=bool)
            for ahead, (start, value) in enumerate(phrase_hashes(block, longest), 1):
                place = value >> np.uint64(64 - MAP_BITS)
                marked = (shared.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
                # A phrase that reaches the support has a beginning that does so too.
                start = start[marked & known[start]]
                _, first, inverse, n = np.unique(number[start] * len(words) + word[start + ahead], return_index=True,
                                                 return_inverse=True, return_counts=True)
                number[start], known = inverse, np.zeros(fresh, dtype=bool)
                known[start] = True
                yield rows(ahead + 1, start[first], n, pc.binary_join_element_wise(
                    *[words.take(pa.array(word[start[first] + i])) for i in range(ahead + 1)], b" "))

    kind = "lang string, size int, phrase string, n long"
    found = written(texts.mapInArrow(counted, kind).groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where(
        (F.col("n") >= support) | (F.col("size") == 0)), "phrases")
    shared.destroy()
    return found


def scored_phrases(counts: DataFrame) -> DataFrame:
    """``lang, size, phrase, a, l, r, score`` for each phrase of the counts, by the cut with the lowest score."""
    whole = counts.where("size > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = whole.withColumnsRenamed({"n": "a"}).withColumns({
        "first": F.expr("substring_index(phrase, ' ', k)"),
        "rest": F.expr("substring_index(phrase, ' ', k - size)")})
    one = counts.where("size > 0").select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    two = counts.where("size > 0").select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    # Decimals of 38 digits hold the products exactly for counts up to 10**16.
    a, left, right = (F.col(c).cast("decimal(16,0)") for c in ("a", "l", "r"))
    scored = cuts.join(one, ["lang", "first"]).join(two, ["lang", "rest"]).withColumns(
        {"above": a * a * F.lit(1000000), "below": left * right}).withColumn("score", F.expr("above div below"))
    return scored.groupBy("lang", "size", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("lowest")).select("lang", "size", "phrase", "a", "lowest.*").drop("k")


def parts_of_longer(counts: DataFrame, percent: int) -> DataFrame:
    """``lang, phrase`` for the phrases that occur inside one longer phrase in ``percent`` of all cases or more."""
    inner = F.expr("""flatten(transform(sequence(2, size - 1), width -> transform(sequence(1, size - width + 1), start ->
        array_join(slice(split(phrase, ' ', -1), start, width), ' '))))""")
    holders = counts.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(
        F.max("n").alias("longer"))
    return counts.where("size > 1").join(holders, ["lang", "phrase"]).where(
        F.col("longer") * 100 >= F.col("n") * percent).select("lang", "phrase")


def collocations(documents: DataFrame, support: int = 10, longest: int = 3, inside_percent: int = 50, best: int = 2000,
                 n_shards: int = 4) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``best`` phrases of each language.

    Letters A to Z count as lower case. Punctuation and line breaks end a
    phrase, spaces and tabs part its words. ``a`` counts the phrase, ``l`` and
    ``r`` the two parts of the cut with the lowest score, ``n`` all words of the
    language; the score is a million times ``a * a / (l * r)``, rounded down.
    Phrases found mostly inside a longer one are left out. Equal scores go by
    ``a``, then by the phrase's bytes.

    A missing language is ``und``; a null or empty text has no words. Repeated
    rows each count, an empty table gives no rows, other columns are ignored.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = phrase_counts(texts, support, longest, n_shards)
    ranked = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    kept = scored_phrases(counts).join(parts_of_longer(counts, inside_percent), ["lang", "phrase"], "left_anti")
    top = kept.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= best)
    totals = counts.where("size = 0").select("lang", "n")
    return top.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest phrases of two and three words in each language of the documents."""
    return collocations(read_table(spark, tables, "documents"))
