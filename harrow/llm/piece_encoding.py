"""Encoding texts into SentencePiece ids and back, with work shared between words that begin alike.

A text is cut into marked words, each led by its spaces. The distinct words of
a slice are sorted, which lays them out as a trie in depth-first order, and one
forward pass keeps, for every prefix, the last piece of its segmentation. The
next word starts from the deepest prefix that it shares with the one before.

The vocabulary is a byte-pair one, whose segmentation is not the one with the
best sum of scores. Instead of adding scores, the pass extends a prefix by the
piece that byte-pair merging leaves beside the piece before; there is exactly
one. The ids are those of the SentencePiece library.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from harrow.llm.text_arrays import byte_view, gather, span_hashes, text_slices
from harrow.session import read_table

MARK = "▁"
# Encoded words that a Python worker remembers between slices and tasks; beyond that it starts afresh.
REMEMBERED_WORDS = 800_000


class PieceTable:
    """The pieces of a byte-pair model with byte fallback, and the segmentation of words by them."""

    def __init__(self, model: bytes):
        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        numbers = range(reader.get_piece_size())
        self.byte_ids = [reader.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = [reader.is_control(i) or reader.is_unknown(i) or reader.is_byte(i) or reader.is_unused(i)
                   for i in numbers]
        self.pieces = ["" if special[i] else reader.id_to_piece(i) for i in numbers]
        self.ids = {piece: i for i, piece in enumerate(self.pieces) if piece}
        self.scores = [reader.get_score(i) for i in numbers]
        # Lengths of the pieces that end with the same two characters, the longest first.
        endings: dict[str, set[int]] = {}
        for piece in self.ids:
            endings.setdefault(piece[-2:], set()).add(len(piece))
        self.lengths_by_ending = {ending: sorted(lengths, reverse=True) for ending, lengths in endings.items()}
        self.side_by_side: dict[tuple[int, int], bool] = {}
        raw = [piece.replace(MARK, " ").encode() for piece in self.pieces]
        for byte, number in enumerate(self.byte_ids):
            raw[number] = bytes([byte])
        self.raw = np.frombuffer(b"".join(raw), dtype=np.uint8)
        self.raw_lengths = np.array([len(r) for r in raw], dtype=np.int64)
        self.raw_starts = np.cumsum(self.raw_lengths) - self.raw_lengths

    def merged(self, text: str) -> list[str]:
        """Byte-pair merging of a short text: the best-scored neighbours join first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self.ids.get(a + b) for a, b in zip(parts, parts[1:], strict=False)]
            best = max((i for i, x in enumerate(joined) if x is not None), default=None,
                       key=lambda i: (self.scores[joined[i]], -i))
            if best is None:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def stays(self, left: int, right: int) -> bool:
        """Whether merging leaves the two pieces as they are when they stand side by side."""
        if left < 0 or right < 0:
            return True
        known = self.side_by_side.get((left, right))
        if known is None:
            a, b = self.pieces[left], self.pieces[right]
            known = self.side_by_side[left, right] = self.merged(a + b) == [a, b]
        return known

    def encode_sorted(self, words: list[str]) -> Iterator[list[int]]:
        """Ids of each of the sorted, marked words; ``last`` holds the last piece of every prefix of the current one."""
        before, last = "", []
        for word in words:
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del last[shared:]
            for end in range(shared + 1, len(word) + 1):
                found = -1
                ending = word[end - 2:end] if end > 1 else word[:1]
                for length in (*self.lengths_by_ending.get(ending, ()), 1):
                    begin = end - length
                    if begin < 0:
                        continue
                    piece = self.ids.get(word[begin:end])
                    if piece is not None and (begin == 0 or self.stays(last[begin - 1], piece)):
                        found = piece
                        break
                last.append(found)
            before, at, reverse = word, len(word), []
            while at:
                piece = last[at - 1]
                if piece < 0:  # a character outside the vocabulary becomes its bytes
                    reverse.extend(self.byte_ids[b] for b in reversed(word[at - 1].encode()))
                    at -= 1
                else:
                    reverse.append(piece)
                    at -= len(self.pieces[piece])
            yield reverse[::-1]


class TextEncoder:
    """Encodes slices of texts; remembers the ids of words between slices."""

    def __init__(self, table: PieceTable):
        self.table = table
        self.forget()

    def forget(self) -> None:
        self.table.side_by_side.clear()
        self.known: dict[int, int] = {}
        self.ids, self.lengths = np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's begin; a null or empty text has none."""
        texts = pc.replace_substring(texts.fill_null(""), MARK, " ")
        marked = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        data, offsets = byte_view(marked)
        space = data == 0x20
        start = space.copy()
        start[1:] &= ~space[:-1]
        start[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(start)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        hashes, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        new = [i for i, h in enumerate(hashes.tolist()) if h not in self.known]
        raw = data.tobytes()
        words = sorted((raw[starts[first[i]]:ends[first[i]]].decode().replace(" ", MARK), int(hashes[i])) for i in new)
        encoded = list(self.table.encode_sorted([word for word, _ in words]))
        self.known.update((h, i) for i, (_, h) in enumerate(words, len(self.lengths)))
        self.ids = np.concatenate([self.ids, np.array([x for ids in encoded for x in ids], dtype=np.int32)])
        self.lengths = np.concatenate([self.lengths, np.array([len(ids) for ids in encoded], dtype=np.int64)])
        places = np.cumsum(self.lengths) - self.lengths
        number = np.array([self.known[h] for h in hashes.tolist()], dtype=np.int64)[which]
        ids = gather(self.ids, places[number], self.lengths[number])
        edges = np.concatenate([[0], np.cumsum(self.lengths[number])])
        return ids, edges[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, edges: np.ndarray) -> pa.Array:
        """The texts of runs of ids, as bytes, without the mark that encoding puts in front."""
        table = self.table
        data = gather(table.raw, table.raw_starts[ids], table.raw_lengths[ids])
        places = np.concatenate([[0], np.cumsum(table.raw_lengths[ids])])[edges]
        filled = np.diff(places) > 0
        data = np.delete(data, places[:-1][filled])
        places = (places - np.concatenate([[0], np.cumsum(filled)])).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(places), pa.py_buffer(data)])


@lru_cache(maxsize=1)
def encoder_of(model: bytes) -> TextEncoder:
    """The worker's encoder for a model, with the words that earlier tasks met."""
    return TextEncoder(PieceTable(model))


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``, by default the public one in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


def encode_documents(documents: DataFrame, model: bytes) -> DataFrame:
    """All columns of ``documents``, then ``piece_ids`` and ``restored``.

    ``restored`` says whether the ids decode to exactly the text; only texts
    that hold the mark character itself do not. A null text counts as empty and
    has no ids. Columns that already have one of the two names are replaced.
    """
    kept = documents.drop("piece_ids", "restored")
    kind = StructType([*kept.schema, StructField("piece_ids", ArrayType(IntegerType())),
                       StructField("restored", BooleanType())])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model)
        for piece in text_slices(batches):
            texts = piece.column("text")
            ids, edges = encoder.encode(texts)
            same = pc.equal(encoder.decode(ids, edges), texts.fill_null("").cast(pa.binary()))
            yield pa.RecordBatch.from_arrays(
                [*piece.columns, pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids)), same],
                names=[*piece.schema.names, "piece_ids", "restored"])

    return kept.mapInArrow(encoded, kind)


def encode_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """Piece ids of every document's whole text, and whether they decode to it."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    return encode_documents(documents, read_model()).select(
        "doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "restored")
