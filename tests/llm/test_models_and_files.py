"""Quality scores, language model scores, token files and the whole pipeline."""

import math
import os
import zlib
from collections import Counter

import corpus_pipeline
import numpy as np
import pytest
from corpus_rows import rows_by_id, table
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from cargoscope.llm import decontamination, fingerprints, licenses, mixing, quality, secrets, sharding, simhash, suffix_tree, token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_quality_is_learnt_for_documents_held_out(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scores = quality.document_quality(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    held = scores.where("held_out").join(labels.where("quality is not null"), "doc_id").select("score", "predicted", "quality").toPandas()
    ranks, good = held["score"].rank(), held["quality"] == 1
    auc = (ranks[good].mean() - (good.sum() + 1) / 2) / (~good).sum()
    print("held out", len(held), "auc", auc, "good kept", held["predicted"][good].mean(), "bad kept", held["predicted"][~good].mean())
    assert auc > 0.9 and held["predicted"][good].mean() > 0.95


def test_quality_matches_plain_densities(spark, texts, documents):
    marks = {i * 3: int(len(t or "") > 100) for i, t in enumerate(texts)}
    labels = spark.createDataFrame([(i, m) for i, m in marks.items()], "doc_id long, quality int")
    got = rows_by_id(quality.document_quality(documents, labels))
    values = {i * 3: np.array(quality.statistics(t)) for i, t in enumerate(texts)}
    learnt = {k: np.array([v for i, v in values.items() if marks[i] == k and zlib.crc32(str(i).encode()) % 4 != 2]) for k in (0, 1)}
    everything = np.concatenate([learnt[0], learnt[1]])
    common, logs = np.diag(everything.var(axis=0) + quality.FLOOR**2), {}
    for k, rows in learnt.items():
        spread = (1 - quality.SHRINKAGE) * np.cov(rows.T, ddof=0) + quality.SHRINKAGE * common
        logs[k] = lambda v, m=rows.mean(axis=0), s=spread: -0.5 * (v - m) @ np.linalg.solve(s, v - m) - 0.5 * np.linalg.slogdet(s)[1]
    prior = math.log((len(learnt[1]) + 1) / (len(learnt[0]) + 1))
    for i, v in values.items():
        odds = (logs[1](v) - logs[0](v)) / math.sqrt(len(quality.FEATURES)) + prior
        assert got[i]["score"] == pytest.approx(1 / (1 + math.exp(-max(-30, min(30, odds)))), abs=1e-6)
        assert got[i]["predicted"] == (got[i]["score"] >= 0.7)


def test_a_vocabulary_that_keeps_case_is_refused():
    tokenizer = Tokenizer(models.WordLevel({"ab": 0, "cd": 1, ".": 2, "[UNK]": 3}, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    with pytest.raises(ValueError, match="case"):
        token_files.WordEncoder(tokenizer.to_str())


def test_quality_without_labels_is_undecided(spark, odd_documents):
    labels = spark.createDataFrame([(3, None)], "doc_id long, quality int")
    rows = quality.document_quality(odd_documents, labels).collect()
    assert len(rows) == odd_documents.count() and {r["score"] for r in rows} == {0.5}


def test_base_scores_match_a_plain_count(spark, texts, documents, monkeypatch):
    monkeypatch.setattr(suffix_tree, "COMMON_TOKENS", 20)  # so that other tokens are joined
    got = rows_by_id(suffix_tree.document_scores(documents))
    split = {i * 3: [*(t or "").encode().lower().split(), None] for i, t in enumerate(texts)}
    learnt = Counter(t for i, ts in split.items() if zlib.crc32(str(i).encode()) % 10 for t in ts)
    n = learnt.total()
    for i, ts in split.items():
        base = sum(math.log10((learnt[t] + 0.1) / (n + 0.1 * (len(learnt) + 1))) for t in ts)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(ts), sum(t in learnt for t in ts), n)
        assert math.isclose(got[i]["base_score"], base, rel_tol=1e-9) and got[i]["score"] < 0
        assert got[i]["held_out"] == (zlib.crc32(str(i).encode()) % 10 == 0)


def test_suffix_tree_gives_probabilities_and_learns(spark, documents):
    other = spark.createDataFrame([("karlosta kasta", False), ("atsak atsolrak", False)], "text string, learn boolean")
    counts = suffix_tree.count_letters(documents.select("text", F.lit(True).alias("learn")).unionByName(other))
    tree = suffix_tree.run_scores(counts).toPandas().sort_values("run")
    assert (10.0 ** tree["run_score"]).groupby(tree["run"] // 256).sum().max() < 1.001  # the rest is for letters never seen
    runs, scores = tree["run"].to_numpy(), tree["run_score"].to_numpy()
    (seen, turned), rest = suffix_tree.sum_scores([b"karlosta kasta\n", b"atsak atsolrak\n"], runs, scores)
    assert seen > turned and not len(rest)
    one, two = b"karlosta " * 300 + b"\n", b"mi9\n"
    alone = [suffix_tree.sum_scores([t], runs, scores)[0][0] for t in (one, two)]
    assert np.allclose(suffix_tree.sum_scores([one, two], runs, scores)[0], alone, rtol=1e-5)


def test_contexts_stay_however_large_the_corpus_is(spark):
    u, e, q = b"ueq"
    for total in (10**4, 10**10):
        counts = [(0, u, total // 100, 0), (0, e, total, 0), (0, q, 50, 0), (1, q << 8 | u, 50, 50)]
        scores = suffix_tree.run_scores(spark.createDataFrame(counts, "length int, letters long, count long, times long")).collect()
        assert [r["run"] for r in scores] == [q << 8 | u] and scores[0]["run_score"] > math.log10(0.9)


def test_scores_match_a_plain_suffix_tree(spark, texts, documents, monkeypatch):
    follow = {}
    split = {i * 3: b"\n" + b" ".join((t or "").encode().lower().split()) + b"\n" for i, t in enumerate(texts)}
    for i, text in split.items():
        for at in range(1, len(text)) if zlib.crc32(str(i).encode()) % 10 else ():
            for n in range(min(at, 5) + 1):
                follow.setdefault(text[at - n : at], Counter())[text[at]] += 1
    known = {}

    def likely(context, letter):
        if (context, letter) not in known:
            shorter = (lambda x: likely(context[1:], x)) if context else (lambda x: 1 / 256)
            after = follow.get(context, Counter())
            seen, kinds = after.total(), len(after)
            own = seen >= 10 and sum(c * math.log(c / seen / shorter(x)) for x, c in after.items()) >= kinds
            known[context, letter] = (after[letter] + kinds * shorter(letter)) / (seen + kinds) if own else shorter(letter)
        return known[context, letter]

    for common in (suffix_tree.COMMON_RUNS, 50, 0):  # all runs at hand, then most or all of them joined
        monkeypatch.setattr(suffix_tree, "COMMON_RUNS", common)
        got = rows_by_id(suffix_tree.document_scores(documents))
        for i, text in split.items():
            want = sum(math.log10(likely(text[max(0, at - 5) : at], text[at])) for at in range(1, len(text)))
            assert math.isclose(got[i]["score"], want, rel_tol=1e-6)


def test_token_files_round_trip(spark, texts, documents, scratch):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    got = rows_by_id(token_files.document_tokens(documents, TOKENIZER))
    start = 0
    for i, ids in enumerate(want):
        assert tuple(got[i * 3])[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    token_files.write_payload(documents, TOKENIZER, 2, scratch)
    token_files.write_index(spark, scratch)
    asked = spark.createDataFrame([(6,), (9,), (6,), (7,), (None,)], "doc_id long")
    assert {i: list(r["ids"]) for i, r in rows_by_id(token_files.read_tokens(asked, scratch)).items()} == {6: want[2], 9: want[3]}


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.random.default_rng(2).choice(2**40, 5000, replace=False) - 2**39
    levels = token_files.perfect_hash(keys)
    assert sorted(token_files.hash_slots(levels, keys)) == list(range(len(keys)))


def operators(spark):
    labels = spark.createDataFrame([(0, 1), (3, 0), (6, 1), (9, 0), (3, 1)], "doc_id long, quality int")
    benchmark = spark.createDataFrame([("b", "A b c"), (None, "x"), ("b", None)], "item_id string, text string")
    return {
        "secrets": secrets.document_secrets,
        "groups": simhash.near_duplicates,
        "passages": lambda d: decontamination.contamination(d, benchmark),
        "quality": lambda d: quality.document_quality(d, labels),
        "shards": sharding.document_shards,
        "mix": mixing.mix_documents,
        "scores": suffix_tree.document_scores,
        "fingerprints": fingerprints.edited_fingerprints,
        "licenses": licenses.document_licenses,
        "tokens": lambda d: token_files.document_tokens(d, TOKENIZER),
    }


@pytest.mark.parametrize("name", ["secrets", "groups", "passages", "quality", "shards", "mix", "scores", "fingerprints", "licenses", "tokens"])
def test_odd_and_empty_tables(spark, odd_documents, name):
    run = operators(spark)[name]
    assert run(odd_documents.limit(0)).collect() == []
    rows = run(odd_documents).collect()
    ids = Counter(r["doc_id"] for r in rows)
    if name in ("fingerprints", "tokens"):  # by key: one row for each id
        assert set(ids.values()) == {1}
        wanted = {r["doc_id"] for r in odd_documents.select("doc_id").collect()}
        assert set(ids) == (wanted if name == "fingerprints" else wanted & set(ids))
    elif name != "licenses":
        assert ids == Counter(r["doc_id"] for r in odd_documents.select("doc_id").collect())


def test_pipeline_keeps_columns_and_applies_every_stage(spark, odd_documents, scratch):
    passage = " ".join(f"q{i}" for i in range(30))
    docs = odd_documents.unionByName(table(spark, [(500, passage, "a"), (501, "plain words of another kind " * 9, "b")]))
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("b", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    labelled = docs.where("doc_id is not null").select("doc_id", F.lit(1).alias("quality")).distinct()
    labelled.write.parquet(f"{scratch}/labels.parquet")
    out = corpus_pipeline.run(spark, scratch)
    assert set(out.columns) == {*docs.columns, "shard"}
    ids = {r["doc_id"] for r in out.select("doc_id").collect()}
    assert 500 not in ids and ids <= {r["doc_id"] for r in docs.select("doc_id").collect()} and len(ids) > 15
