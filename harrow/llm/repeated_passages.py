"""Removing passages that an earlier document already has, by suffix arrays over shards of the text.

Every 50-byte window has an anchor, the smallest hash among its shorter
strings, so equal windows have equal anchors. A first pass finds the anchors
that several documents have. The pieces of text around those go to shards by
anchor, and within a shard to parts by anchor. A part ranks its suffixes by
their first 4, 8, 16 and at last 50 bytes, which gives equal windows equal
ranks. Only where few anchors have so much text that a part is too large, it is
cut, and each cut's windows are looked up in the others by binary search. The
smallest document that holds a window keeps it; all others lose its bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from harrow.llm.storage import written
from harrow.llm.text_arrays import byte_view, gather, mix, span_hashes, text_slices
from harrow.session import read_table

WINDOW = 50
GRAM = 16
# Bits of the map of shared anchors. It has this size for any input; where it fills up, more text goes to the shards.
MAP_BITS = 28
# A shard has 2**5 parts, by anchor. The first bits of a piece's id name its part, the others come from its hash.
PART_BITS = 5
# Bytes that are ranked at once.
PART_BYTES = 1 << 20
# What a slice of the corpus sends to a shard: its different pieces of text, packed.
PACKED = pa.schema([("shard", pa.int64()), ("n", pa.int64()), ("size", pa.int64()), ("packed", pa.binary())])


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cuts all windows of a slice into runs that share an anchor: first window, number of windows, anchor.

    The anchor of a window is the smallest hash among its 16-byte strings, so
    equal windows have equal anchors in any document.
    """
    if len(data) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    raw = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data.tobytes(), strides=(1,))
    least = mix(raw[:-8] * np.uint64(0x9E3779B97F4A7C15) + raw[8:])
    width = WINDOW - GRAM + 1
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    room = np.repeat(offsets[1:], np.diff(offsets))[:len(least)] - np.arange(len(least))
    valid = room >= WINDOW
    new = np.ones(len(least) + 1, dtype=bool)
    new[1:-1] = (least[1:] != least[:-1]) | (valid[1:] != valid[:-1])
    new[offsets[offsets < len(new)]] = True
    starts = np.flatnonzero(new)
    lengths, starts = np.diff(starts), starts[:-1]
    keep = valid[starts]
    return starts[keep], lengths[keep], least[starts[keep]]


def shared_anchor_map(rows: DataFrame, n_buckets: int) -> np.ndarray:
    """A bit for every anchor, by its first ``MAP_BITS`` bits: whether at least two documents have it."""
    shift = n_buckets.bit_length() - 1

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            data, offsets = byte_view(piece.column("text"))
            starts, _, anchor = anchored_runs(data, offsets)
            row = np.searchsorted(offsets, starts, side="right")
            order = np.lexsort((row, anchor))
            anchor, row = anchor[order], row[order]
            again = np.concatenate([[False], (anchor[1:] == anchor[:-1]) & (row[1:] == row[:-1])])[:len(row)]
            anchor = anchor[~again]  # in order, once for each document
            bounds = np.searchsorted(anchor >> np.uint64(64 - shift), np.arange(n_buckets + 1, dtype=np.uint64))
            short = ((anchor << np.uint64(shift)) >> np.uint64(32)).astype(np.uint32)
            # Two entries say as much as many.
            third = np.concatenate([[False, False], short[2:] == short[:-2]])[:len(short)]
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array(np.arange(n_buckets, dtype=np.int32)),
                "anchors": pa.array([short[a:b][~third[a:b]].tobytes()
                                     for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())})

    def shared(bucket: pa.Table) -> pa.Table:
        every = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in bucket["anchors"]]))
        found = every[1:][every[1:] == every[:-1]] >> np.uint32(32 - (MAP_BITS - shift))
        bits = np.zeros(1 << (MAP_BITS - shift), dtype=bool)
        bits[found] = True
        return pa.table({"bucket": bucket["bucket"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    parts = rows.select("text").mapInArrow(anchors, "bucket int, anchors binary").groupBy("bucket").applyInArrow(
        shared, "bucket int, bits binary").toArrow()
    whole = np.zeros((n_buckets, 1 << (MAP_BITS - shift - 3)), dtype=np.uint8)
    for bucket, bits in zip(parts["bucket"].to_pylist(), parts["bits"], strict=True):
        whole[bucket] = np.frombuffer(bits.as_buffer(), np.uint8)
    return whole.reshape(-1)


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """For each key, how many different ones are smaller."""
    bits = len(keys).bit_length()
    if len(keys) and int(keys.max()) >> (63 - bits):
        return np.unique(keys, return_inverse=True)[1]
    # With its place in the lower bits, a key is sorted by value, which is many times faster than an indirect sort.
    packed = np.sort(keys << bits | np.arange(len(keys)))
    place = packed & ((1 << bits) - 1)
    packed >>= bits
    ranks = np.zeros(len(keys), dtype=np.int64)
    ranks[place[1:]] = np.cumsum(packed[1:] != packed[:-1])
    return ranks


def window_ranks(data: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Ranks of the suffixes at ``windows`` by their first 50 bytes.

    Ranks by 4 bytes are doubled to 8 and 16 for all suffixes, then extended to
    a window for those that start one.
    """
    padded = np.concatenate([data, np.zeros(4, dtype=np.uint8)])
    ranks = dense_ranks(np.ndarray((len(data),), dtype=">u4", buffer=padded.tobytes(), strides=(1,)).astype(np.int64))
    bits = len(data).bit_length()
    for step in (4, 8):
        keys = ranks << bits
        keys[:-step] |= ranks[step:]
        ranks = dense_ranks(keys)
    found = ranks[windows]
    for step in (GRAM, 2 * GRAM, WINDOW - GRAM):
        found = dense_ranks(found << bits | ranks[windows + step])
    return found


def window_owners(texts: list[np.ndarray], docs: np.ndarray) -> list[np.ndarray]:
    """For every window of each piece, the smallest document among all pieces that hold it."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    cut = (np.cumsum(sizes) - sizes) // PART_BYTES
    bounds = np.append(np.flatnonzero(np.diff(cut, prepend=-1)), len(texts))
    found, owned, strings = [], [], []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        data, counts = np.concatenate(texts[a:b]), sizes[a:b] - WINDOW + 1
        windows = gather(np.arange(len(data)), np.cumsum(sizes[a:b]) - sizes[a:b], counts)
        ranks = window_ranks(data, windows)
        owner = np.full(int(ranks.max()) + 1, np.iinfo(np.int64).max)
        np.minimum.at(owner, ranks, np.repeat(docs[a:b], counts))
        found.append((ranks, counts))
        owned.append(owner)
        if len(bounds) > 2:
            heads = np.zeros(len(owner), dtype=np.int64)
            heads[ranks] = windows
            strings.append(np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, WINDOW)[heads]).view(
                f"S{WINDOW}").reshape(-1))
    least = [owner.copy() for owner in owned]
    for i, mine in enumerate(strings):
        for j, others in enumerate(strings):
            if i != j:
                place = np.minimum(np.searchsorted(others, mine), len(others) - 1)
                same = others[place] == mine
                least[i][same] = np.minimum(least[i][same], owned[j][place[same]])
    result = []
    for (ranks, counts), owner in zip(found, least, strict=True):
        by_window, ends = owner[ranks], np.cumsum(counts)
        result += [by_window[a:b] for a, b in zip(ends - counts, ends, strict=True)]
    return result


def _resolve(shard: pa.Table) -> pa.Table:
    """Runs of windows with one owner, for the pieces that some later document holds."""
    facts, texts = [], []
    for n, size, packed in zip(*(shard[c].to_pylist() for c in ("n", "size", "packed")), strict=True):
        raw = pa.decompress(packed, decompressed_size=size, codec="zstd", asbytes=True)
        facts.append(np.frombuffer(raw, np.int64, 4 * n).reshape(4, n))
        texts.append(np.frombuffer(raw, np.uint8, offset=32 * n))
    piece, low, spread, sizes = np.concatenate(facts, axis=1)
    data, offsets = np.concatenate(texts), np.concatenate([[0], np.cumsum(sizes)])
    high = low + spread
    order = np.argsort(piece)
    first = np.flatnonzero(np.concatenate([[True], piece[order][1:] != piece[order][:-1]]))
    low, high = np.minimum.reduceat(low[order], first), np.maximum.reduceat(high[order], first)
    at = order[first]
    part = piece[at] >> (64 - PART_BITS)
    bounds = np.concatenate([[0], np.flatnonzero(part[1:] != part[:-1]) + 1, [len(at)]])
    runs = [_owned_runs([data[offsets[i]:offsets[i + 1]] for i in at[a:b]], piece[at[a:b]], low[a:b], high[a:b])
            for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return pa.concat_tables(runs)


def _owned_runs(texts: list[np.ndarray], piece: np.ndarray, low: np.ndarray, high: np.ndarray) -> pa.Table:
    owners = window_owners(texts, low)
    counts = np.array([len(o) for o in owners], dtype=np.int64)
    flat = np.concatenate(owners)
    starts = np.cumsum(counts) - counts
    new = np.concatenate([[True], flat[1:] != flat[:-1]])
    new[starts] = True
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(flat))
    which = np.searchsorted(starts, begin, side="right") - 1
    keep = flat[begin] < high[which]
    begin, end, which = begin[keep], end[keep], which[keep]
    return pa.table({"piece": piece[which], "owner": flat[begin], "first": (begin - starts[which]).astype(np.int32),
                     "last": (end - 1 - starts[which]).astype(np.int32)})


def repeated_spans(rows: DataFrame, total_bytes: int, shard_bytes: int = 6 << 20) -> DataFrame:
    """``row, spans`` for the rows (columns row, doc_id, text) that repeat windows of smaller ids.

    Spans are (first byte, byte after the last) and may overlap.
    """
    spark = rows.sparkSession
    n_buckets = 1 << min(16, max(4, (total_bytes // shard_bytes).bit_length()))
    shared = spark.sparkContext.broadcast(shared_anchor_map(rows, n_buckets))
    n_shards = 1 + total_bytes // shard_bytes

    def pieces(piece: pa.RecordBatch) -> tuple:
        data, offsets = byte_view(piece.column("text"))
        starts, counts, anchor = anchored_runs(data, offsets)
        address = anchor >> np.uint64(64 - MAP_BITS)
        keep = (shared.value[address >> np.uint64(3)] >> (np.uint8(7) - (address & np.uint64(7)).astype(np.uint8))) & 1 > 0
        starts, ends, anchor = starts[keep], (starts + counts + WINDOW - 1)[keep], anchor[keep]
        row = np.searchsorted(offsets, starts, side="right") - 1
        part = anchor // np.uint64(n_shards) << np.uint64(64 - PART_BITS)
        piece_id = (part | span_hashes(data, starts, ends) >> np.uint64(PART_BITS)).view(np.int64)
        return data, starts, ends, anchor, row, starts - offsets[row], piece_id

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, starts, ends, anchor, row, _, piece = pieces(batch)
            doc = batch.column("doc_id").to_numpy()[row]
            order = np.argsort(piece, kind="stable")
            first = np.flatnonzero(np.concatenate([[True], piece[order][1:] != piece[order][:-1]])) if len(order) else order
            at, sizes = order[first], (ends - starts)[order[first]]
            low, high = (f.reduceat(doc[order], first) if len(first) else doc[:0] for f in (np.minimum, np.maximum))
            shard = (anchor[at] % np.uint64(n_shards)).astype(np.int64)
            by_shard = np.argsort(shard, kind="stable")
            bounds = np.append(np.flatnonzero(np.diff(shard[by_shard], prepend=-1)), len(shard))
            packed = []
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                mine = by_shard[a:b]
                facts = np.concatenate([piece[at[mine]], low[mine], high[mine] - low[mine], sizes[mine]])
                raw = facts.tobytes() + gather(data, starts[at[mine]], sizes[mine]).tobytes()
                packed.append((int(shard[mine[0]]), len(mine), len(raw), pa.compress(raw, codec="zstd", asbytes=True)))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(PACKED.names, values, strict=True)) for values in packed], schema=PACKED)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            _, _, _, _, row, start, piece = pieces(batch)
            yield pa.RecordBatch.from_arrays(
                [pa.array(piece), batch.column("row").take(pa.array(row)), batch.column("doc_id").take(pa.array(row)),
                 pa.array(start.astype(np.int32))], names=["piece", "row", "doc_id", "start"])

    owned = written(rows.select("doc_id", "text").mapInArrow(
        texts, "shard long, n long, size long, packed binary").groupBy("shard").applyInArrow(
        _resolve, "piece long, owner long, first int, last int"), "passage_owners")
    held = rows.mapInArrow(places, "piece long, row long, doc_id long, start int")
    spans = written(held.join(owned, "piece").where("owner < doc_id").groupBy("row").agg(F.collect_list(F.struct(
        (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last") + WINDOW).alias("end"))
    ).alias("spans")), "passage_spans")
    shared.destroy()
    return spans


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        data, offsets = byte_view(batch.column("text"))
        spans = batch.column("spans")
        row = np.repeat(np.arange(batch.num_rows), spans.value_lengths().fill_null(0).to_numpy())
        flat = spans.flatten()
        depth = np.zeros(len(data) + 1, dtype=np.int32)
        np.add.at(depth, offsets[row] + flat.field("first").to_numpy(), 1)
        np.add.at(depth, offsets[row] + flat.field("end").to_numpy(), -1)
        gone = np.cumsum(depth[:-1]) > 0
        results = []
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            lost = gone[a:b]
            kept = data[a:b][~lost].tobytes()
            runs = int(lost[:1].sum() + (lost[1:] & ~lost[:-1]).sum())
            results.append((int(b - a), int(lost.sum()), runs, hashlib.sha256(kept).hexdigest(),
                            kept.decode("utf-8", errors="ignore")))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        columns = [pa.array(c, kind) for c, kind in zip(zip(*results, strict=True), kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("document"), *columns], names=[
            "document", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``document, n_bytes, n_removed, n_spans, kept_sha256, kept_text`` for every row.

    ``document`` holds the columns of the row other than the text. A byte goes
    if a 50-byte string that covers it also starts in a document with a smaller
    id. A null text has no bytes. A row without an id neither loses nor takes
    anything, and rows that share an id leave each other alone. ``kept_text``
    leaves out characters that were cut in half.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"]).alias("document")
    rows = documents.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                            "text", others)
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    named = rows.where("doc_id is not null and text is not null").select("row", "doc_id", "text")
    cut = rows.join(repeated_spans(named, total), "row", "left").select("document", "text", "spans")
    kind = StructType([cut.schema["document"]])
    for name in ("n_bytes", "n_removed", "n_spans"):
        kind = kind.add(name, "long")
    return cut.mapInArrow(_cut, kind.add("kept_sha256", "string").add("kept_text", "string"))


def keep_new_passages(documents: DataFrame) -> DataFrame:
    """The documents without the passages that earlier ones have; rows of which nothing is left go."""
    kept = remove_repeated_passages(documents).where("kept_text != ''")
    changed = {"text": F.col("kept_text")}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.length("kept_text").cast(documents.schema["n_chars"].dataType)
    return kept.select(*[changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in documents.columns])


def remove_repeated_passages_job(spark: SparkSession, tables: str) -> DataFrame:
    """What every document keeps once passages of earlier documents are removed."""
    cut = remove_repeated_passages(read_table(spark, tables, "documents").select("doc_id", "text"))
    return cut.select("document.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
