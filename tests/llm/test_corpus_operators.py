"""Corpus operators against brute force, exact round trips and held-out rows.

All texts, vectors and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import io
import itertools
import os
import random
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from zonewatch.llm import balltree, language, mixing, neardup, packing, permutation, repeats, sharding, toxicity, warc
from zonewatch.llm.components import components

DOCS = "doc_id long, text string, source string, shard string, size string, n_words string"


def words(rng: random.Random, n: int, prefix: str = "w") -> list[str]:
    return [f"{prefix}{rng.randrange(5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None, str | None]]:
    """(doc_id, text, source) with copies, near copies, shared passages, odd and long texts."""
    rng = random.Random(5)
    base, passage = words(rng, 200), words(rng, 60)
    rows = [" ".join(words(rng, rng.randrange(1, 90))) for _ in range(60)]
    for _ in range(25):
        copy = list(base)
        for at in rng.sample(range(200), 4):
            copy[at] = "changed" + str(rng.randrange(9999))
        rows.append(" ".join(copy))
    rows += [" ".join(words(rng, 10) + passage + words(rng, 10)) for _ in range(8)]
    rows += ["the same few words"] * 12 + ["", None, "  \n\t ", "one", "ONE", "a b " * 300, "x " * 500, "é ü  ß\r\nq"]
    rows += [" ".join(words(rng, 9000))]
    return [(i * 3 + 1, t, [None, "b", "a", "a", "ä"][i % 5]) for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, s, "x", "y", "z") for i, t, s in texts], DOCS).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.integers(-50, 50, 8)]) for i in range(700)]
    rows[20:30] = [(i, rows[5][1]) for i in range(20, 30)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (903, [float("inf")] * 8)]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")


def best(rows: list, query: int, k: int) -> list[tuple[int, float]]:
    own = dict(rows)[query]
    scored = [(-float(np.dot(own, v)), i) for i, v in rows if i != query]
    return [(i, -s) for s, i in sorted(scored)[:k]]


def test_exact_search_equals_brute_force_over_several_shards(vectors):
    rows, table = vectors
    found = defaultdict(list)
    result = balltree.top_inner_products(table.where("vec_id % 50 = 0"), table, 5, shard_rows=200)
    for r in result.orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], float(r["score"])))
    assert found == {q: best(rows, q, 5) for q in range(0, 700, 50)}


def test_exact_search_with_few_or_no_candidates(spark):
    two = spark.createDataFrame([(1, [1.0]), (2, [2.0, 3.0])], "vec_id long, vector array<double>")
    assert [tuple(r) for r in balltree.top_inner_products(two, two, 5).orderBy("query_id").collect()] == [(1, 1, 2, 2), (2, 1, 1, 2)]
    assert balltree.top_inner_products(two.limit(0), two.limit(0), 5).count() == 0


def test_permutation_search_finds_nine_in_ten(vectors):
    rows, table = vectors
    result = permutation.nearest_by_permutation(table.where("vec_id % 20 = 0"), table, 10, shard_rows=300).collect()
    want = {(q, i) for q in range(0, 700, 20) for i, _ in best(rows, q, 10)}
    assert len(want & {(r["query_id"], r["vec_id"]) for r in result}) >= 0.9 * len(want)
    assert all(r["score"] == np.dot(dict(rows)[r["query_id"]], dict(rows)[r["vec_id"]]) for r in result)
    assert permutation.nearest_by_permutation(table.limit(0), table.limit(0), 10).count() == 0


def test_packing_places_every_token_once(docs, texts, nothing):
    vocabulary = packing.default_vocabulary()
    rows = packing.pack_documents(docs, vocabulary).collect()
    tokenizer, pieces = Tokenizer.from_file(vocabulary), defaultdict(dict)
    for r in rows:
        pieces[r["doc_id"]][r["start"]] = bytes(r["ids"])
        assert zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"]
    for i, text, _ in texts:
        ids = np.frombuffer(b"".join(pieces[i][s] for s in sorted(pieces[i])), np.uint32).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for placed in sequences.values():
        ends = list(itertools.accumulate(n for _, n in sorted(placed)))
        assert [at for at, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 4096
    assert packing.pack_documents(nothing, vocabulary).count() == 0


def test_packs_leave_little_room():
    rng = random.Random(1)
    histogram = defaultdict(int)
    for _ in range(5000):
        histogram[rng.randrange(1, 1500)] += 1
    plan = packing.plan_packs(histogram, 4096)
    tokens = sum(n * length for length, n in histogram.items())
    placed = sorted(plan, reverse=True)
    last = max(first for _, _, first, _ in placed)
    assert tokens / 4096 <= last + 5 and tokens / 4096 > 0.97 * last


@pytest.mark.parametrize(("histogram", "sequences"), [
    ({100: 1000}, 25),
    ({1: 100_000}, 25),
    ({4000: 10, 90: 10, 7: 100_000}, 181),
    ({2000: 3, 1000: 1, 30: 50_000}, 370),
])
def test_many_pieces_of_one_length_share_sequences(histogram, sequences):
    filled = defaultdict(int)
    plan = sorted(packing.plan_packs(histogram, 4096))
    for (length, rank, first, offset), after in zip(plan, [*plan[1:], (0, 0, 0, 0)]):
        end = after[1] if after[0] == length else histogram[length]
        for sequence in range(first, first + end - rank):
            filled[sequence, offset] = length
    assert sorted(filled.values()) == sorted(length for length, n in histogram.items() for _ in range(n))
    ends = defaultdict(int)
    for (sequence, offset), length in sorted(filled.items()):
        assert offset == ends[sequence]
        ends[sequence] += length
    assert max(ends.values()) <= 4096 and len(ends) == sequences


def brute_force_repeats(texts: list) -> dict[int, tuple[int, int, str]]:
    seen, out = set(), {}
    for i, text, *_ in sorted(texts, key=lambda r: r[0]):
        own = (text or "").encode().split()
        covered = set()
        for p in range(len(own) - 19):
            window = tuple(own[p:p + 20])
            if window in seen:
                covered.update(range(p, p + 20))
            seen.add(window)
        kept = b" ".join(w for p, w in enumerate(own) if p not in covered)
        out[i] = (len(own), len(covered), hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_passages_equal_brute_force(docs, texts, nothing, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 9_000)
    monkeypatch.setattr(repeats, "BLOCKS_PER_GROUP", 3)
    rows = repeats.remove_repeats(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in rows} == brute_force_repeats(texts)
    before = {i: t for i, t, _ in texts}
    assert all(r["text"] == before[r["doc_id"]] for r in rows if not r["n_removed"])
    assert repeats.remove_repeats(nothing).count() == 0


def test_shards_hold_equal_numbers_and_equal_texts_together(docs, texts, nothing):
    rows = sharding.shard_documents(docs, 7).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(s) for s in slots.values()]
    assert sum(counts) == len(texts) and max(counts) - min(counts) <= 1 and len(counts) == 7
    same = {r["shard"] for r in rows if r["size"] == len("the same few words") + 8}
    assert len(same) <= 2
    assert sharding.shard_documents(nothing, 7).count() == 0


def test_one_more_shard_moves_few_keys():
    counts = {c: 10 for c in range(sharding.CELLS)}
    owner = lambda shards: {c: s for c, start, _, s, _ in sharding.fill_ring(counts, shards) if start == 0}
    before, after = owner(24), owner(25)
    assert sum(before[c] != after[c] for c in counts) < 0.35 * len(counts)


def test_mix_meets_its_targets(docs, texts, nothing):
    rows = mixing.mix_sources(docs).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
    assert sum(sizes.values()) == sum(len((t or "").encode().split()) for _, t, _ in texts)
    # Sources in order: a, b, ä, null; weights 5, 2, 1, 5.
    weights, budget, targets, free = {"a": 5, "b": 2, "ä": 1, None: 5}, 1.5 * sum(sizes.values()), {}, set(sizes)
    while True:
        level = (budget - sum(targets.values())) / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * level > 2 * sizes[s]}
        if not full:
            break
        targets |= {s: 2 * sizes[s] for s in full}
        free -= full
    targets |= {s: weights[s] * level for s in free}
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert all(r["target"] == pytest.approx(targets[r["source"]]) for r in rows)
    again = mixing.mix_sources(docs.repartition(3))
    assert {(r["doc_id"], r["taken"]) for r in again.collect()} == {(r["doc_id"], r["taken"]) for r in rows}
    assert mixing.mix_sources(nothing).count() == 0


def test_mixed_documents_hold_the_words_taken(docs):
    taken = mixing.mix_sources(docs).agg(F.sum("taken")).first()[0]
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == taken


def test_rows_without_or_with_a_shared_id_are_mixed_one_by_one(spark):
    texts = ["", None, *[f"text{i} " + "word " * (3 * i) for i in range(1, 30)]]
    rows = [(None if i % 3 else 7, t, "ab"[i % 2], "x", "y", "z") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, DOCS)
    taken = mixing.mix_sources(table).agg(F.sum("taken")).first()[0]
    mixed = mixing.mixed_documents(table)
    assert taken > 0 and mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == taken


def shingles(text: str | None) -> set:
    own = (text or "").encode().lower().split()
    return {tuple(own[i:i + 5]) for i in range(len(own) - 4)} or ({tuple(own)} if own else set())


def brute_force_groups(sets: dict[int, set]) -> dict[int, int]:
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_near_duplicate_groups_equal_brute_force(docs, texts, nothing):
    sets = {i: shingles(t) for i, t, _ in texts}
    group = brute_force_groups(sets)
    rows = neardup.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)
    kept = neardup.without_near_duplicates(docs.union(docs))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))
    assert neardup.near_duplicates(nothing).count() == 0


def test_copies_around_the_threshold_are_grouped_as_by_brute_force(spark):
    rng = random.Random(8)
    base, rows = words(rng, 150), []
    for i in range(300):
        copy = list(base)
        # One to twelve changes: about half of the copies are too far from the original.
        for _ in range(i % 12 + 1):
            copy[rng.randrange(150)] = "changed" + str(rng.randrange(40))
        # Some are changed copies of the copy before, too.
        if i % 7 == 0 and rows:
            copy = rows[-1][1].split()
            copy[rng.randrange(150)] = "again"
        rows.append((i, " ".join(copy[:150 - i % 5])))
    group = brute_force_groups({i: shingles(t) for i, t in rows})
    assert 20 < len(set(group.values())) < 280
    found = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == group


def test_texts_to_compare_are_found_without_python(spark):
    table = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    asked = table.where("doc_id % 7 = 0").select("doc_id")
    found = neardup._asked_for(table, asked.union(asked))
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    texts = {r["doc_id"]: r["text"] for r in found.collect()}
    assert all(texts.get(i) == f"text {i}" for i in range(0, 20_000, 7))
    assert len(texts) == found.count() < 2_900
    assert neardup._asked_for(table, asked.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    order = random.Random(2).sample(range(200), 200)
    edges = spark.createDataFrame([*zip(order, order[1:], strict=False), (300, 301), (7, 7)], "a long, b long")
    found = {r["id"]: r["component"] for r in components(edges).collect()}
    assert found == {i: 0 for i in range(200)} | {300: 300, 301: 300}


def test_languages_of_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = language.document_languages(spark, data_dir)
    held = found.join(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id").where("held_out and lang is not null")
    right = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.97


def test_language_of_odd_texts(spark, docs, nothing):
    learned = docs.withColumn("lang", F.lit("xx"))
    model = language.train_language_model(learned)
    odd = spark.createDataFrame([(None,), ("",), ("12 34 !?",), ("word",)], "text string")
    rows = [r[0] for r in odd.select(language.predict_language(F.col("text"), model, spark)).collect()]
    assert [r["lang"] for r in rows] == ["und", "und", "und", "xx"] and all(0 <= r["score"] <= 1 for r in rows)
    empty = language.train_language_model(nothing.withColumn("lang", F.lit("xx")))
    assert odd.select(language.predict_language(F.col("text"), empty, spark)["lang"]).distinct().collect()[0][0] == "und"


@pytest.fixture(scope="module")
def insults(spark):
    """Documents and labels in which the made-up insult "blorpig" marks toxic texts."""
    rng, rows = random.Random(9), []
    common = ["people", "walk", "home", "over", "green", "hills", "while", "singing", "songs", "about", "rivers"]
    for i in range(900):
        own = [rng.choice(common) for _ in range(rng.randrange(5, 60))]
        if i % 5 == 0:
            own[rng.randrange(len(own))] = "blorpig"
        rows.append((i, " ".join(own), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return toxicity.train_toxicity_model(table.select("doc_id", "text"), table.select("doc_id", "toxic"))


def test_disguised_insults_score_as_toxic(spark, insults):
    disguised = ["blorpig", "BLORPIG!", "bl0rp1g", "b l o r p i g", "b.l.o.r.p.i.g", "bloooorpig", "bl0rp!g"]
    scores = insults.scores([f"people walk {w} home" for w in disguised])
    assert (scores >= toxicity.THRESHOLD).all()
    clean = insults.scores(["people walk home", "songs about 1000 hills", "", None, "a b c d", "x" * 3000])
    assert (clean < toxicity.THRESHOLD).all()


def test_insults_set_apart_beside_other_words(insults):
    # Made-up disguises: the blanks leave open where a word begins.
    texts = ["people are a b l o r p i g", "I b l o r p i g", "y o u b l o r p i g", "h o m e b.l.0.r.p.i.g", "b l o r p i g a b l o r p i g"]
    assert (insults.scores(texts) >= toxicity.THRESHOLD).all()
    assert (insults.scores(["a h o m e", "w a l k h o m e", "a g r e e n h i l l s"]) < toxicity.THRESHOLD).all()
    assert insults.restorer("such a b l o r p i g") == "such ablorpig a blorpig"


def test_doubled_letters_do_not_hide_an_insult(insults):
    doubled = ["you are a blorpiig", "what a bloorpig you are", "BBLORPIG !"]
    assert (insults.scores(doubled) >= toxicity.THRESHOLD).all()


def test_long_tokens_are_scored_in_linear_time(insults):
    rng = random.Random(6)
    signs = "abcdefghijklmnopqrstuvwxyz0123456789+"
    long = ["7" * 400_000, "".join(rng.choices("0123456789", k=400_000)), "".join(rng.choices(signs, k=50_000)), "a b " * 10_000]
    started = time.monotonic()
    assert (insults.scores(long) < toxicity.THRESHOLD).all()
    assert insults.scores([long[0] + " blorpig " + long[2]])[0] >= toxicity.THRESHOLD
    assert time.monotonic() - started < 60


def test_toxicity_of_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    found = toxicity.toxic_documents(spark, data_dir).where("held_out").join(labels, "doc_id")
    caught = {r["toxic"]: r["caught"] for r in found.groupBy("toxic").agg(F.avg("predicted").alias("caught")).collect()}
    assert caught[1] > 0.85
    assert caught[0] < 0.01


def test_toxicity_without_labels(spark, docs, nothing):
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(nothing, labels)
    rows = docs.select(toxicity.toxicity_score(F.col("text"), model, spark).alias("s")).collect()
    assert all(0 <= r["s"] < 0.5 for r in rows)


def test_archives_round_trip(spark, tmp_path):
    pages = [(5, "u", "same"), (3, None, "same"), (9, "u\r\nX: y", "same"), (1, "u", None), (2, "u", ""), (4, "u", "é" * 200_000)]
    table = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, payload_bytes int")
    rows = {r["page_id"]: r for r in warc.read_archives(warc.write_archives(table.repartition(3), f"file://{tmp_path}/a")).collect()}
    first = {"same": "3", "": "1"}
    for page_id, _, html in pages:
        row, payload = rows[str(page_id)], (html or "").encode()
        refers = first.get(html or "")
        assert row["payload_bytes"] == len(payload) and row["payload_digest"] == warc.payload_digest(payload)
        if refers in (None, str(page_id)):
            assert (row["record_type"], row["refers_to"], bytes(row["payload"])) == ("response", None, payload)
        else:
            assert (row["record_type"], row["refers_to"], row["payload"]) == ("revisit", refers, None)


def test_damaged_archives_are_noticed():
    good = warc.record("1", "u", b"payload", None, "2026-01-01T00:00:00Z")
    assert [r["page_id"] for r in warc.read_archive(io.BytesIO(good + good))] == ["1", "1"]
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.read_archive(io.BytesIO(good[:-9])))
    plain = zlib.decompress(good, 31).replace(b"payload\r\n", b"PAYLOAD\r\n")
    packer = zlib.compressobj(wbits=31)
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_archive(io.BytesIO(packer.compress(plain) + packer.flush())))
