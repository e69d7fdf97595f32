"""Token counts that follow edits without encoding the whole text again.

A text is split into the pieces that its tokenizer encodes one by one. Runs of
pieces are the leaves of a segment tree that sums characters and tokens. An
edit walks down to the leaves it touches, encodes them again with the context
that can shift a boundary, and updates the sums above them.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from harrow.llm.text_arrays import text_slices
from harrow.session import read_table

# The split pattern published with the byte-level vocabularies.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_PIECES = 500_000
LEAF_PIECES = 64

# Contact details and what replaces them.
REDACTIONS = {
    "[email]": r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "[phone]": r"(?<!\w)(?:\+\d{1,3} ?)?\(\d{3}\) ?\d{3}-\d{4}",
}


class PieceCounts(dict):
    """Tokens of each piece, encoded when first asked for."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding("pieces", pat_str=PIECES, mergeable_ranks=table, special_tokens={})
        self.split = regex.compile(PIECES).findall

    def __missing__(self, piece: str) -> int:
        if len(self) > REMEMBERED_PIECES:
            self.clear()
        self[piece] = found = len(self.encoding.encode_ordinary(piece))
        return found


class CountTree:
    """Token count of one text under edits."""

    def __init__(self, text: str, counts: PieceCounts):
        self.counts, self.recounted = counts, 0
        pieces = counts.split(text)
        begins = np.arange(0, max(len(pieces), 1), LEAF_PIECES)
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces)) if pieces else np.zeros(1, int)
        tokens = np.array(list(map(counts.__getitem__, pieces)) or [0], dtype=np.int64)
        self.width = 1 << int(len(begins) - 1).bit_length()
        self.sums = np.zeros((2 * self.width, 2), dtype=np.int64)  # characters and tokens below each node
        self.sums[self.width:self.width + len(begins), 0] = np.add.reduceat(lengths, begins)
        self.sums[self.width:self.width + len(begins), 1] = np.add.reduceat(tokens, begins)
        level = self.width
        while level > 1:
            self.sums[level // 2:level] = self.sums[level:2 * level:2] + self.sums[level + 1:2 * level:2]
            level //= 2
        ends = np.cumsum(self.sums[self.width:, 0])
        self.texts = [text[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf begins."""
        node, before = 1, 0
        while node < self.width:
            node *= 2
            if place >= before + self.sums[node, 0]:
                before += int(self.sums[node, 0])
                node += 1
        return node - self.width, before

    def put(self, leaf: int, text: str, tokens: int) -> None:
        self.texts[leaf] = text
        node = leaf + self.width
        change = np.array([len(text), tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def replace(self, start: int, end: int, text: str) -> None:
        """Puts ``text`` in place of the characters from ``start`` to ``end``."""
        total = int(self.sums[1, 0])
        # The piece before an edit can grow into it, so the character before counts as touched; so does the one after.
        # How a run of spaces is cut depends on what follows it, so the edit reaches back to where the run begins.
        first, before = self.leaf_at(max(start - 1, 0))
        while before and self.texts[first][:start - before].isspace():
            first, before = self.leaf_at(before - 1)
        last = self.leaf_at(min(end, max(total - 1, 0)))[0]
        old = "".join(self.texts[first:last + 1])
        new = old[:start - before] + text + old[end - before:]
        while True:
            follower = next((i for i in range(last + 1, self.width) if self.texts[i]), None)
            ahead = self.texts[follower] if follower is not None else ""
            pieces, at, n = self.counts.split(new + ahead), 0, 0
            while at < len(new):
                at += len(pieces[n])
                n += 1
            if at == len(new):
                break
            new, last = new + ahead, follower  # a piece now runs over the boundary
        self.recounted += len(new)
        for leaf in range(first + 1, last + 1):
            self.put(leaf, "", 0)
        self.put(first, new, sum(map(self.counts.__getitem__, pieces[:n])))


def read_ranks(path: str | None = None) -> bytes:
    """The rank file at ``path``, by default the public one in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).read_bytes()


def count_redacted(documents: DataFrame, ranks: bytes, redactions: dict[str, str] | None = None) -> DataFrame:
    """Token counts of every text before and after its contact details are replaced.

    Returns doc_id, n_tokens, n_edits, n_tokens_after and n_recounted, the
    characters that the edits made the counter encode again. A null or empty
    text has no tokens; repeated rows get a row each.
    """
    rules = redactions or REDACTIONS
    found = "|".join(f"({rule})" for rule in rules.values())
    names = list(rules)
    rows = documents.select("doc_id", "text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, search = PieceCounts(ranks), regex.compile(found).finditer
        for piece in text_slices(batches):
            results = []
            for text in piece.column("text").to_pylist():
                tree = CountTree(text or "", counts)
                whole, edits = tree.tokens, list(search(text or ""))
                for match in reversed(edits):
                    tree.replace(*match.span(), names[match.lastindex - 1])
                results.append((whole, len(edits), tree.tokens, tree.recounted))
            columns = [pa.array(column, pa.int64()) for column in zip(*results, strict=True)]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *columns],
                                             names=["doc_id", "n_tokens", "n_edits", "n_tokens_after", "n_recounted"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        counted, f"doc_id {kind}, n_tokens long, n_edits long, n_tokens_after long, n_recounted long")


def count_redacted_job(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document, and what is left of them once contact details are masked."""
    return count_redacted(read_table(spark, tables, "documents"), read_ranks())
