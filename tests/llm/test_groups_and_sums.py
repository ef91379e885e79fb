"""Near-duplicate groups, fingerprints, shards and the source mix, against brute force."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import xxhash
from corpus_rows import rows_by_id, table
from pyspark.sql import functions as F

from cargoscope.llm import components, fingerprints, mixing, sharding, simhash


def plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    runs = [words[i : i + 3] for i in range(len(words) - 2)] or [words]
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs] if words else [0]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark, texts):
    base = "one two three four five six seven eight nine ten " * 40
    some = [*texts, base, base + "eleven", base + "eleven twelve", base.upper()]
    got = rows_by_id(simhash.near_duplicates(table(spark, [(i + 5, t, "a") for i, t in enumerate(some)])))
    prints = {i + 5: plain_simhash(t) for i, t in enumerate(some)}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    assert {i: r["fingerprint"] for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r["component_id"] for i, r in got.items()} == group
    assert len(set(group.values())) < len(some)


def test_tree_search_finds_all_fingerprints_in_the_radius():
    import numpy as np

    draw = np.random.default_rng(1)
    prints = np.unique(np.bitwise_or.reduce([np.uint64(1) << draw.integers(0, 12, 400).astype(np.uint64) for _ in range(4)]))
    shard = np.arange(len(prints)) // 50 * 50
    a, b = simhash.bk_search(prints, np.arange(len(prints)), simhash.bk_forest(prints, shard), 2)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 2
    assert set(zip(a.tolist(), b.tolist(), strict=True)) == set(zip(*map(np.ndarray.tolist, np.nonzero(near & (shard[:, None] == shard))), strict=True))


def test_one_document_of_each_group_stays(spark, odd_documents):
    kept = simhash.without_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = Counter(r["doc_id"] for r in kept.select("doc_id").collect())
    assert ids.pop(None) == 1 and set(ids.values()) == {1}  # the empty text without an id has copies with one
    groups = simhash.near_duplicates(odd_documents).where("component_id is not null").select("component_id").distinct().count()
    assert len(ids) == groups


def test_copies_without_an_id_are_dropped(spark):
    alone, shared = "words that only rows without an id have " * 5, "a text which also comes with an id " * 5
    docs = table(spark, [(None, alone, "a"), (None, alone, "a"), (None, alone, "b"), (None, shared, "a"), (7, shared, "a"), (9, shared, "b")])
    kept = simhash.without_near_duplicates(docs).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == [(7, shared), (None, alone)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 90), (90, 95), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 95: 90, 100: 90}


def plain_likeness(*texts):
    """Cosine of the balances of one-bits in the hashes of all word pairs, 1 for the same paragraphs in any order."""
    paragraphs = [sorted(t.split("\n")) for t in texts]
    if paragraphs[0] == paragraphs[1]:
        return 1.0
    balances = []
    for lines in paragraphs:
        words = [re.split("[\x20\x09-\x0D]+", line) for line in lines]
        first = lambda ws: [xxhash.xxh64_intdigest(ws[0].encode(), 42)]
        hashes = [h for ws in words for h in first(ws) + [xxhash.xxh64_intdigest(b.encode(), xxhash.xxh64_intdigest(a.encode(), 42)) for a, b in zip(ws, ws[1:])]]
        balances.append([2 * sum(h >> bit & 1 for h in hashes) - len(hashes) for bit in range(64)])
    size = math.prod(math.hypot(*b) for b in balances)
    return min(1.0, max(0.0, sum(x * y for x, y in zip(*balances, strict=True)) / size)) if size else 0.0


def test_fingerprints_of_edited_texts(spark, texts, documents):
    got = rows_by_id(fingerprints.edited_fingerprints(documents))
    assert len(got) == len(texts)
    for i, text in enumerate(t or "" for t in texts):
        quarter = len(text) // 4
        following = texts[(i + 1) % len(texts)] or ""
        edited = text[: len(text) - quarter] + following[:quarter]
        assert got[i * 3]["n_chars"] == len(text)
        assert got[i * 3]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert math.isclose(got[i * 3]["near_edited"], plain_likeness(text, edited), abs_tol=1e-9)
        assert math.isclose(got[i * 3]["near_next"], plain_likeness(text, following), abs_tol=1e-9)
    same = defaultdict(set)
    for i, text in enumerate(texts):
        same[got[i * 3]["fingerprint"]].add(text or "")
    assert all(len(s) == 1 for s in same.values())


def test_fingerprints_ignore_order_and_follow_edits(spark):
    rows = [("all", "a b\nc d e\nf"), ("moved", "f\na b\nc d e"), ("less", "f\na b"), ("cut", "c d e"), ("other", "f\na b\nc d f")]
    sums = fingerprints.paragraph_sums(spark.createDataFrame(rows, "k string, text string"), ["k"])
    one = sums.groupBy().pivot("k", [k for k, _ in rows]).agg(F.first("lanes"))
    got = one.select(
        (F.col("all") == F.col("moved")).alias("moved"),
        (F.col("all") == F.col("other")).alias("other"),
        (fingerprints.inserted(F.col("less"), F.col("cut")) == F.col("all")).alias("inserted"),
        (fingerprints.deleted(F.col("all"), F.col("cut")) == F.col("less")).alias("deleted"),
    ).first()
    assert got.asDict() == {"moved": True, "other": False, "inserted": True, "deleted": True}


def plain_shard(key, shards):
    """The last stop below `shards` of a key that jumps ahead by its own random numbers."""
    at, following, step = -1, 0, 0
    seed = xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), 42)
    while following < shards:
        at = following
        draw = ((xxhash.xxh64_intdigest(step.to_bytes(4, "little"), seed) >> 33) + 1) / 2**31
        following, step = math.floor((at + 1) / draw), step + 1
    return at


def test_shards_match_plain_jumps(spark, odd_documents):
    rows = sharding.document_shards(odd_documents, 7).collect()
    texts = Counter((r["doc_id"], len((r["text"] or "").encode()) + 16, zlib.crc32((r["text"] or "").encode())) for r in odd_documents.collect())
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == texts
    for r in rows:
        if r["doc_id"] is not None:
            assert (r["shard"], r["grown_shard"]) == (plain_shard(r["doc_id"], 7), plain_shard(r["doc_id"], 8))
    placed = sharding.sharded_documents(odd_documents)
    assert set(placed.columns) == {*odd_documents.columns, "shard"} and placed.count() == odd_documents.count()
    assert {(r["doc_id"], r["shard"]) for r in placed.where("doc_id > 0").collect()} == {(r["doc_id"], plain_shard(r["doc_id"], 40)) for r in rows if r["doc_id"]}


def test_shards_are_even_and_grow_by_moving_few_rows(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    rows = sharding.document_shards(docs).toPandas()
    assert set(rows["size"]) == {18}
    counts = rows["shard"].value_counts()
    assert len(counts) == 40 and counts.min() > 400 and counts.max() < 600
    moved = rows[rows["shard"] != rows["grown_shard"]]
    assert set(moved["grown_shard"]) == {40} and 400 < len(moved) < 600
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))


def test_mix_meets_targets_and_repeats_no_document_often(spark):
    sizes = {None: 900, "a": 4000, "b": 300, "c": 20_000}
    rows = [(i * 4 + k, "w " * (n // 100), s) for k, (s, n) in enumerate(sizes.items()) for i in range(100)] + [(999, None, "a"), (998, "", "d")]
    docs = table(spark, rows)
    mix = mixing.mix_documents(docs, block_words=16).toPandas()
    total, weights = sum(sizes.values()), {"a": 3, "b": 1, "c": 2, None: 1}  # "d" has no words, and the fifth source weighs 1
    weights[None] = (3, 1, 2)[4 % 3]
    want, full = {}, set()
    while True:  # sources that would exceed twice their size get just that
        rest = total * 1.5 - sum(2 * sizes[s] for s in full)
        want = {s: 2 * sizes[s] if s in full else rest * w / sum(v for k, v in weights.items() if k not in full) for s, w in weights.items()}
        over = {s for s in want if s not in full and want[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    for source, target in want.items():
        mine = mix[mix["doc_id"].isin([i for i, t, s in rows if s == source])]
        assert abs(mine["target"] - target).max() < 1e-6 * target
        assert abs(mine["taken"].sum() - target) <= 16 + 0.02 * target
    assert (mix["taken"] <= 2 * mix["size"]).all() and len(mix) == len(rows)
    again = mixing.mix_documents(docs.repartition(5), block_words=16).toPandas()
    assert dict(zip(mix["doc_id"], mix["taken"], strict=True)) == dict(zip(again["doc_id"], again["taken"], strict=True))


def test_mixed_blocks_hold_the_words_taken(spark):
    rows = [(i, " ".join(f"d{i}w{k}" for k in range(i % 50)), "abc"[i % 3]) for i in range(300)]
    docs = table(spark, rows)
    blocks = mixing.mixed_blocks(docs, block_words=16, shards=8).collect()
    assert {r["shard"] for r in blocks} == set(range(8)) and len({(r["source"], r["slot"]) for r in blocks}) == len(blocks)
    words = Counter(w.split("w")[0] for r in blocks for w in r["text"].split(" "))
    taken = {f"d{r['doc_id']}": r["taken"] for r in mixing.mix_documents(docs, block_words=16).collect() if r["taken"]}
    assert taken == words
    for source in "abc":  # this little fits into one bin for each source
        packed = " ".join(t for _, t, s in rows if s == source and t).split(" ")
        want = {" ".join(packed[i : i + 16]) for i in range(0, len(packed), 16)}
        assert {r["text"] for r in blocks if r["source"] == source} <= want


def test_mix_of_several_bins_keeps_every_word_in_its_place(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_BIN_WORDS", 500)
    sizes = [40 + i % 90 for i in range(300)]
    docs = table(spark, [(i, " ".join(f"d{i}w{k}" for k in range(n)), "ab"[i % 2]) for i, n in enumerate(sizes)])
    blocks = mixing.mixed_blocks(docs, block_words=16).collect()
    full = sum(len(r["text"].split(" ")) == 16 for r in blocks)
    assert full > 0.9 * len(blocks)
    for r in blocks:
        words = [tuple(map(int, w[1:].split("w"))) for w in r["text"].split(" ")]
        for (doc, place), (following, next_place) in zip(words, words[1:]):
            assert next_place == place + 1 if following == doc else (place, next_place) == (sizes[doc] - 1, 0)
    words = Counter(int(w[1:].split("w")[0]) for r in blocks for w in r["text"].split(" "))
    assert words == {r["doc_id"]: r["taken"] for r in mixing.mix_documents(docs, block_words=16).collect() if r["taken"]}


def test_rows_without_an_id_are_mixed_to_the_target(spark):
    docs = table(spark, [(None, "some words that all rows share", "a")] * 150 + [(None, f"words of row {i} alone", "a") for i in range(150)])
    got = mixing.mixed_documents(docs)
    assert got.columns == docs.columns and 400 < got.count() < 500
