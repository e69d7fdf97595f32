"""Phrases against a plain count, on texts made up for the test."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from harrow.llm import phrases


def expected(rows, support, longest, best):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    found = {}
    for (lang, *words), a in counts.items():
        if len(words) > 1 and a >= support:
            cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
            score, k = min((1000000 * a * a // (l * r), k) for k, (l, r) in enumerate(cuts))
            holders = [n for (other, *longer), n in counts.items() if other == lang and len(longer) > len(words)
                       and n >= support and any(longer[i:i + len(words)] == words for i in range(len(longer)))]
            if not any(100 * n >= 50 * a for n in holders):
                found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), *cuts[k]))
    return {(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
            for lang, every in found.items()
            for rank, (score, a, phrase, l, r) in enumerate(sorted(every)[:best], 1)}


def made_up_rows():
    draw = random.Random(5)
    words = ["der", "Und", "é", "New", "york", "CITY", "\x85", "\xa0x", "a", "ÄB", "\x00", "end"]
    joins = [" ", " ", " ", " ", "\t", "  ", ". ", ",", "\n", "\x0b", "!", "\x1c"]
    rows = [("".join(w for _ in range(draw.randint(0, 60)) for w in (draw.choice(words), draw.choice(joins))),
             draw.choice(["de", "en", None, "und", ""])) for _ in range(150)]
    return [*rows, (None, "de"), ("", None), (" ", "xx"), ("new york city " * 40, "en"), ("lone", "one")]


@pytest.mark.parametrize("support, longest, best, map_bits", [(10, 3, 2000, 28), (10, 4, 20, 28), (10, 2, 5, 28), (3, 4, 2000, 15)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, support, longest, best, map_bits):
    # In a small map many rare phrases pass for candidates.
    monkeypatch.setattr(phrases, "MAP_BITS", map_bits)
    rows = made_up_rows()
    table = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, phrase int").repartition(7)
    found = phrases.collocations(table, support=support, longest=longest, best=best)
    assert {tuple(r) for r in found.collect()} == expected(rows, support, longest, best)


def test_blocks_do_not_change_counts(spark, monkeypatch):
    rows = made_up_rows()
    monkeypatch.setattr(phrases, "BLOCK_WORDS", 7)
    batch = pa.RecordBatch.from_pydict({"text": [t for t, _ in rows], "lang": [x or "und" for _, x in rows]})
    found = Counter()
    for block in phrases.word_blocks(iter([batch]), 3):
        words, word, group, _, groups, _ = block
        for ahead, (start, _) in enumerate(phrases.phrase_hashes(block, 3), 1):
            found.update((groups[int(group[s])].as_py(), *(words[int(word[s + i])].as_py() for i in range(ahead + 1)))
                         for s in start)
    plain = Counter()
    for text, lang in rows:
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", piece)
            plain.update((lang or "und", *words[i:i + size]) for size in (2, 3) for i in range(len(words) - size + 1))
    assert found == plain


def test_products_beyond_64_bits(spark):
    big = 3 * 10**12
    counts = spark.createDataFrame([("en", 1, "a", big + 7), ("en", 1, "b", big + 1), ("en", 2, "a b", big)],
                                   "lang string, size int, phrase string, n long")
    assert phrases.scored_phrases(counts).first()["score"] == 1000000 * big * big // ((big + 7) * (big + 1))


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
