"""Fingerprints and their links against plain versions, on texts and codes made up for the test."""

import random
import re

import numpy as np
import pytest
import xxhash

from harrow.llm import fingerprints


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(codes, most):
    """The smallest place of each code's group."""
    group = list(range(len(codes)))
    for i, one in enumerate(codes):
        for j in range(i):
            if (one ^ codes[j]).bit_count() <= most and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def scattered_codes(n, seed):
    """Chains of codes a few bits apart, and others far from all."""
    draw = random.Random(seed)
    codes = [0]
    for _ in range(n):
        code = draw.choice(codes) if draw.random() < 0.7 else draw.getrandbits(64)
        for bit in draw.sample(range(64), draw.randint(0, 6)):
            code ^= 1 << bit
        codes.append(code)
    return codes


def test_documents(spark):
    draw = random.Random(8)
    words = [f"{c}{i}" for c in ("Ab", "é", "z", "\x1c") for i in range(50)]
    long = " ".join(draw.choices(words, k=900)).split(" ")
    texts = [None, "", " \n", "one", "One", "two words", "a b c d", "a b c d e", "a  b\tc\nd E ", " ".join(long), "x " * 70000]
    for i in range(40):
        copy = long.copy()
        copy[draw.randrange(900)] = f"new{i}"
        texts.append("\n".join(copy))
        texts.append(" ".join(draw.choices(words, k=draw.randint(1, 60))))
    table = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)] + [(3, "one", "b")],
                                  "doc_id long, text string, code string")
    codes = [plain_fingerprint(t) for t in texts]
    want = [(i, f"{c:016x}", g) for i, (c, g) in enumerate(zip(codes, plain_groups(codes, 4), strict=True))]
    found = sorted(map(tuple, fingerprints.fingerprint_groups(table).collect()))
    assert found == sorted([*want, want[3]])
    assert fingerprints.fingerprint_groups(table.limit(0)).count() == 0


@pytest.mark.parametrize("bucket_rows", [4096, 5])
def test_no_link_is_lost(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(fingerprints, "BUCKET_ROWS", bucket_rows)
    codes = sorted(set(scattered_codes(700, bucket_rows)))
    table = spark.createDataFrame([(c - (c >> 63 << 64),) for c in codes], "code long")
    place = {c: i for i, c in enumerate(codes)}
    found = np.arange(len(codes))
    for a, b in fingerprints.near_codes(table, 4).collect():
        found = fingerprints.joined(found, np.array([place[a % 2**64]]), np.array([place[b % 2**64]]))
    assert found.tolist() == plain_groups(codes, 4)


@pytest.mark.parametrize("most", [0, 3, 6])
def test_index_search(most):
    codes = np.array(sorted(set(scattered_codes(500, most))), dtype=np.uint64)
    codes = codes[np.argsort(fingerprints.gray_ranks(codes))]
    half = np.repeat([0, 1], [len(codes) // 3, len(codes) - len(codes) // 3])
    for bucket in (np.zeros(len(codes), dtype=int), half, np.arange(len(codes))):
        found = fingerprints.linked_codes(codes, bucket, most)
        for number in np.unique(bucket):
            own = np.flatnonzero(bucket == number)
            assert (found[own] - own[0]).tolist() == plain_groups(codes[own].tolist(), most)
