"""Each corpus operation against a direct version or an exact round trip, on small rows made up for the test."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece

import corpus_pipeline
from harrow.llm import (
    line_cleaning, near_duplicates, piece_encoding, quality_model, repeated_passages, sharding, source_mixing,
    text_arrays, token_counts, toxicity, vector_search,
)

RANDOM = random.Random(4)
VOCABULARY = ["".join(RANDOM.choices("abcdefghilmnoprstu", k=RANDOM.randint(2, 8))) for _ in range(3000)]


def prose(words):
    return " ".join(RANDOM.choices(VOCABULARY, k=words))


BASE = prose(300)
CHANGED = " ".join(w if i % 90 else "changed" for i, w in enumerate(BASE.split()))
PASSAGE = prose(20)
ROWS = [
    (1, BASE, "a"), (2, BASE, "b"), (3, CHANGED, None), (4, None, "a"), (5, "", "b"), (6, " \n\t", "b"),
    (7, "é" * 60 + " " + PASSAGE, "c"), (8, prose(80) + " " + PASSAGE, "c"), (9, prose(80) + PASSAGE + "\n" + PASSAGE, "d"),
    (10, "ab " * 400, "d"), (11, prose(4000), "d"), (12, "one two", "a"), (13, "one two", "a"), (14, BASE, "a"),
    (15, prose(60) + "\nHome | News | Sport | About\n" + prose(10), "a"),
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, source string")


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_repeated_passages(documents, no_documents):
    owner, found = {}, by_id(repeated_passages.remove_repeated_passages(documents).select("document.doc_id", "*"))
    for doc_id, text, _ in ROWS:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            owner.setdefault(data[i:i + 50], doc_id)
        gone = set()
        for i in range(len(data) - 49):
            if owner[data[i:i + 50]] < doc_id:
                gone.update(range(i, i + 50))
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        row = found[doc_id]
        assert (row["n_bytes"], row["n_removed"]) == (len(data), len(gone)), doc_id
        assert row["n_spans"] == sum(i - 1 not in gone for i in gone)
        assert row["kept_sha256"] == hashlib.sha256(kept).hexdigest()
    assert repeated_passages.remove_repeated_passages(no_documents).count() == 0


def test_passages_found_across_parts(monkeypatch):
    monkeypatch.setattr(repeated_passages, "PART_BYTES", 100)
    texts = [np.frombuffer(t.encode(), np.uint8) for t in (BASE[:90], BASE[20:130], BASE[60:200], prose(12)[:60])]
    docs, least = np.array([9, 5, 7, 1]), {}
    for text, doc in zip(texts, docs, strict=True):
        for i in range(len(text) - 49):
            key = text[i:i + 50].tobytes()
            least[key] = min(doc, least.get(key, doc))
    for text, owners in zip(texts, repeated_passages.window_owners(texts, docs), strict=True):
        assert owners.tolist() == [least[text[i:i + 50].tobytes()] for i in range(len(text) - 49)]


def test_windows_rank_by_their_bytes():
    # Made-up bytes of two letters with a long repeat, so that many windows are equal or differ late.
    letters = np.random.default_rng(3).integers(97, 99, 700, dtype=np.uint8)
    data = np.concatenate([letters, letters[:300], np.full(200, 97, np.uint8)])
    windows = np.arange(0, len(data) - 49, 3)
    order = {w: i for i, w in enumerate(sorted({data[i:i + 50].tobytes() for i in windows}))}
    assert repeated_passages.window_ranks(data, windows).tolist() == [order[data[i:i + 50].tobytes()] for i in windows]


def test_near_duplicates(documents, no_documents):
    found = {i: r["class_id"] for i, r in by_id(near_duplicates.duplicate_classes(documents)).items()}
    assert found == {i: {2: 1, 3: 1, 14: 1, 13: 12}.get(i, i) for i in found}
    assert near_duplicates.duplicate_classes(no_documents).count() == 0
    kept = near_duplicates.without_near_duplicates(documents.union(documents))
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4, 5, 6, 7, 8, 9, 10, 11, 12, 15]


def test_near_duplicates_among_pages_of_one_template(spark):
    # Made-up pages: a long common part, then own words; each page has one copy with another last word.
    template, rows = prose(52), []
    for i in range(600):
        own = " ".join(f"own{i}x{j}" for j in range(7))
        rows += [(2 * i, f"{template} {own} first"), (2 * i + 1, f"{template} {own} second")]
    found = by_id(near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [i for i, row in found.items() if row["class_id"] != i - i % 2] == []


def test_quality_rules(documents, no_documents):
    found = by_id(line_cleaning.line_quality(documents).select("doc_id", "line_quality.*"))
    for doc_id, text, _ in ROWS:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        again = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        row = found[doc_id]
        assert (row["n_words"], row["n_repeat_words"]) == (len(words), len(again))
        assert row["word_chars"] == sum(map(len, words))
        assert row["base_failed"] == (len(words) < 50 or 100 * len(again) > 50 * len(words))
    assert found[1]["kept"] and found[15]["kept"] and not found[10]["kept"]
    assert "Home" not in found[15]["clean_text"]
    assert line_cleaning.clean_documents(documents).columns == documents.columns
    assert line_cleaning.clean_documents(no_documents).count() == 0


def test_shards_are_even_and_keep_copies_together(documents, no_documents):
    many = documents.unionByName(documents.selectExpr("doc_id + 100 doc_id", "concat(text, doc_id) text", "source"))
    rows = sharding.shard_documents(many, shards=4).collect()
    places = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(4)}
    assert all(slots == list(range(len(slots))) for slots in places.values())
    assert max(map(len, places.values())) - min(map(len, places.values())) <= 1
    assert len({r["shard"] for r in rows if r["doc_id"] in (1, 2, 14)}) == 1
    assert sharding.shard_documents(no_documents).count() == 0


def test_quotations_and_bars_in_long_lines_are_no_navigation(spark):
    part = prose(30)
    texts = [f"{part} « un » {part} « deux » {part} « trois » {part}", f"{part} »eins« {part} »zwei« {part} »drei« {part}",
             " | ".join([part] * 2 + [prose(30), prose(30)]), f"{prose(90)}\nHome » News » Sport » About us"]
    found = by_id(line_cleaning.line_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
                  .select("doc_id", "line_quality.clean_text"))
    assert [found[i]["clean_text"] for i in range(4)] == [*texts[:3], texts[3].split("\n")[0]]


def test_sentences_with_page_phrases_stay(spark):
    kept = ["The library lists each catalog in its own room.", "Those who sign up early get the better seats in the hall."]
    cut = ["Read more »", "© 2024 Acme. All rights reserved.", "Log in / Sign up"]
    documents = spark.createDataFrame([(1, "\n".join(kept + cut))], "doc_id long, text string")
    assert line_cleaning.line_quality(documents).first()["line_quality"]["clean_text"] == "\n".join(kept)


@pytest.mark.parametrize("fineness", [64, 1])
def test_shards_cut_only_groups_larger_than_a_shard(spark, fineness):
    texts = ["hot"] * 1000 + [f"pair {i // 2}" for i in range(1600)] + [f"single {i}" for i in range(400)]
    rows = sharding.shard_documents(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), fineness=fineness).collect()
    places = {}
    for row in rows:
        places.setdefault(texts[row["doc_id"]], set()).add(row["shard"])
    assert len(places.pop("hot")) == 3
    assert [text for text, shards in places.items() if len(shards) > 1] == []
    assert sorted(sum(r["shard"] == s for r in rows) for s in range(8)) == [375] * 8


def test_mix_meets_its_targets(documents, no_documents):
    rows = source_mixing.mix_sources(documents).collect()
    assert len(rows) == len(ROWS)
    assert all(len(r["copies"]) <= 3 for r in rows)
    sizes = {r["source"]: r["source_size"] for r in rows}
    targets = {r["source"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(targets[s] <= 3 * sizes[s] + 1e-6 for s in sizes)
    assert source_mixing.mix_sources(no_documents).count() == 0


def test_split_quotas_add_up():
    quotas = np.array([5, 0, 17, 40])
    parts = source_mixing.split_quotas(quotas, 8, np.random.default_rng(1))
    assert parts.sum(axis=0).tolist() == quotas.tolist()
    assert np.ptp(parts.sum(axis=1)) <= 1


def test_piece_ids_are_the_librarys(spark, documents):
    model = piece_encoding.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    extra = spark.createDataFrame([(90, "  a  b\nc\td 日本語 \U0001f600 ", "x")], documents.schema)
    for row in piece_encoding.encode_documents(documents.union(extra), model).collect():
        assert row["piece_ids"] == library.encode(row["text"] or "")
        assert row["restored"]


def test_token_counts_follow_edits():
    counts = token_counts.PieceCounts(token_counts.read_ranks())
    parts = ["a", " ", "  ", "\n", "'s", "1", "é", "!", "word ", " the", "\t"]
    for size in (0, 3, 40, 900):
        text = "".join(RANDOM.choices(parts, k=size))
        tree = token_counts.CountTree(text, counts)
        for _ in range(10):
            start = RANDOM.randint(0, len(text))
            end, new = min(len(text), start + RANDOM.choice([0, 1, 200])), "".join(RANDOM.choices(parts, k=2))
            tree.replace(start, end, new)
            text = text[:start] + new + text[end:]
            assert tree.tokens == len(counts.encoding.encode_ordinary(text))


def test_edits_behind_a_run_of_spaces():
    # How the run is cut depends on the word behind it, wherever the tree's leaves end.
    counts = token_counts.PieceCounts(token_counts.read_ranks())
    for run in ("\n\n\n\n", "   ", " \n \n\n ", "\n" * 200):
        for pieces in range(55, 70):
            text = "a" + " a" * (pieces - 1) + run
            tree = token_counts.CountTree(text + "word", counts)
            tree.replace(len(text), len(text) + 4, "")
            assert tree.tokens == len(counts.encoding.encode_ordinary(text))


def test_hashes_do_not_depend_on_blocks(monkeypatch):
    data = np.frombuffer(prose(500).encode(), np.uint8)
    starts, ends = np.arange(0, 2000, 7), np.arange(0, 2000, 7) + np.arange(286) % 40
    whole = text_arrays.span_hashes(data, starts, ends)
    monkeypatch.setattr(text_arrays, "HASH_BYTES", 16)
    text_arrays._kept_powers.cache_clear()
    assert (text_arrays.span_hashes(data, starts, ends) == whole).all()
    text_arrays._kept_powers.cache_clear()


def test_pipeline(spark, tmp_path):
    texts = ["\n".join(prose(12).capitalize() + "." for _ in range(20)) for _ in range(4)]
    shared = prose(60)
    rows = [(1, texts[0]), (2, texts[0]), (3, texts[0].replace(texts[0].split()[100], "changed")),
            (4, f"{texts[1]}\n{shared}."), (5, f"{texts[2]}\n{shared}."), (6, texts[3]), (7, None), (8, "too short"),
            (9, "again and " * 200)]
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows],
                          "doc_id long, text string, lang string, source string, n_chars int").write.parquet(
        str(tmp_path / "documents.parquet"))
    found = by_id(corpus_pipeline.run(spark, str(tmp_path)))
    assert set(found) == {1, 4, 5, 6}
    assert shared in found[4]["text"] and shared not in found[5]["text"]
    assert all(row["restored"] and row["piece_ids"] for row in found.values())


@pytest.mark.parametrize("sizes", [{}, {"block_rows": 50, "query_rows": 6, "widening": 2}])
def test_vector_search_finds_the_nearest(spark, sizes):
    draw = np.random.default_rng(2)
    vectors = draw.standard_normal((1200, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16)]
    table = vector_search.usable_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v")
    found = vector_search.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=5, **sizes).collect()
    scores, hits = vectors @ vectors.T, 0
    np.fill_diagonal(scores, -np.inf)
    for row in found:
        assert row["score"] == pytest.approx(scores[row["query_id"], row["vec_id"]])
        hits += row["vec_id"] in np.argsort(-scores[row["query_id"]])[:5]
    assert len(found) == 300 and hits >= 270
    assert vector_search.nearest_neighbours(table.limit(0), table).count() == 0


@pytest.mark.parametrize("kind", ["uneven lengths", "one direction", "large", "near copies"])
def test_vector_search_on_uneven_vectors(spark, kind):
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((3000, 32))
    if kind == "uneven lengths":
        vectors *= np.exp(1.5 * draw.standard_normal((3000, 1)))
    elif kind == "one direction":
        vectors = (0.3 * vectors + 1) * draw.uniform(0.2, 3, (3000, 1))
    elif kind == "large":
        vectors *= 1e6
    else:
        vectors = vectors[draw.integers(0, 40, 3000)] + 0.05 * vectors
    table = vector_search.usable_vectors(
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, v array<double>"), "id", "v")
    found = vector_search.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=20).collect()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    hits = sum(row["vec_id"] in np.argsort(-scores[row["query_id"]])[:20] for row in found)
    assert len(found) == 3000 and hits >= 2940


@pytest.mark.parametrize(("job", "label"), [(quality_model.score_quality_job, "quality"),
                                            (toxicity.score_toxicity_job, "toxic")])
def test_classifiers_on_held_out_texts(spark, data_dir, job, label):
    tables = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", label)
    held = job(spark, tables).where("held_out").join(labels, "doc_id").collect()
    assert sum(r["predicted"] == r[label] for r in held) >= 0.95 * len(held)


def test_classifiers_without_labels(spark, documents, no_documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality_model.score_quality(documents, labels).count() == len(ROWS)
    assert toxicity.score_toxicity(no_documents, labels).count() == 0


def test_no_similar_pair_ends_in_two_classes(spark):
    # Families of a common template: many texts share sketches, and some are similar through others only.
    base = prose(60).split()
    texts = set()
    for family in range(4):
        start = base[:40] + prose(20).split()
        for _ in range(40):
            text = start.copy()
            for place in RANDOM.sample(range(60), RANDOM.randint(0, 3)):
                text[place] = RANDOM.choice(VOCABULARY)
            texts.add(" ".join(text))
    texts = sorted(texts)
    rows = near_duplicates.duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {r["doc_id"]: r["class_id"] for r in rows.collect()}
    sequences = [near_duplicates.labelled_shingles(near_duplicates.pa.array([t]))[0] for t in texts]
    for i, one in enumerate(sequences):
        for j in range(i):
            if near_duplicates.aligned_share(one, sequences[j], 0.8) >= 0.8:
                assert found[i] == found[j], (i, j)


def test_texts_with_one_common_passage_are_not_aligned(spark, monkeypatch):
    # Made-up words: 60 texts that have a passage in common and nothing else, and a near copy of the first.
    draw = random.Random(5)
    passage = " ".join(f"common{i}" for i in range(40))
    texts = [passage + " " + " ".join(f"w{draw.randrange(10**6)}" for _ in range(60)) for _ in range(60)]
    texts.append(texts[0] + " end")
    compared = []

    def counted(pairs, *rest, verified=near_duplicates.verified):
        compared.append(pairs.count())
        return verified(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "verified", counted)
    found = by_id(near_duplicates.duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [i for i, row in found.items() if row["class_id"] != i] == [60]
    assert sum(compared) == 1
