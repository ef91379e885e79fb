"""Centroid clusters, web archives and periodic runs, against plain versions."""

import hashlib
import io
import random
import zipfile
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from corpus_rows import rows_by_id, table

from cargoscope.llm import centroids, periodic_runs, web_archives
from cargoscope.session import scratch_path

VECTORS = "vec_id long, embedding array<float>, cluster string, distance string"


def plain_clusters(vectors, k, rounds):
    points = {i: [int(np.floor(64.0 * float(np.float32(x)))) for x in v] for i, v in vectors}
    first = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    middles = [points[i] for i in first]
    apart = lambda p, q: sum((a - b) ** 2 for a, b in zip(p, q, strict=True))
    for last in [False] * rounds + [True]:
        nearest = {i: min(range(len(middles)), key=lambda c: (apart(p, middles[c]), c)) for i, p in points.items()}
        if last:
            return {i: (c, apart(points[i], middles[c])) for i, c in nearest.items()}, middles
        for c in set(nearest.values()):
            mine = [points[i] for i in points if nearest[i] == c]
            middles[c] = [sum(column) // len(mine) for column in zip(*mine, strict=True)]


def test_clusters_match_plain_ones(spark):
    draw = random.Random(3)
    vectors = [(i, [draw.choice([-1.5, -0.5, 0.0, 0.25, 1.0]) for _ in range(4)]) for i in range(300)]  # few values, so many ties
    odd = [(900, None), (901, [1.0] * 3), (902, [1.0, None, 0.0, 0.0]), (903, [float("nan")] * 4), (904, [float("inf")] + [0.0] * 3), (905, [])]
    rows = spark.createDataFrame([(i, v, "x", "y") for i, v in vectors + odd], VECTORS).repartition(5)
    got = centroids.cluster_vectors(rows, k=7, dimensions=4).collect()
    want, middles = plain_clusters(vectors, 7, 3)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in got} == want and len(got) == len(vectors)
    for r in got:
        assert r["cluster_inertia"] == sum(d for c, d in want.values() if c == r["cluster"])
        assert r["inertia"] == sum(d for _, d in want.values())
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, middles[r["cluster"]])).encode()).hexdigest()


def test_clusters_of_few_and_of_no_vectors(spark):
    rows = [(1, [0.5, 1.0], "", ""), (1, [0.5, 1.0], "", ""), (None, [3.0, 3.0], "", "")]
    some = centroids.cluster_vectors(spark.createDataFrame(rows, VECTORS), dimensions=2).collect()
    assert Counter((r["vec_id"], r["distance"]) for r in some) == {(1, 0): 2, (None, 0): 1}
    assert centroids.cluster_vectors(spark.createDataFrame([], VECTORS)).collect() == []


def pages(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, payload string, digest int")


def test_pages_come_back_from_archives(spark):
    page = "<p>é 😀</p>\r\n\r\n" * 100
    rows = [(i, f"https://example.org/{i} ü%20\r\n", page) for i in (5, 2**60 + 1, 9)]
    rows += [(1, None, "short"), (2, "u", "short"), (3, "u", ""), (4, "u", None), (None, "u", page), (None, None, page + "!"), (None, None, page + "!"), (7, "u", "z" * 999), (8, "u", "z" * 999)]
    got = Counter(map(tuple, web_archives.archived_pages(pages(spark, rows).repartition(4)).collect()))
    newest = defaultdict(int)
    for i, _, html in rows:
        newest[html] = max(newest[html], i or 0)
    want = Counter()
    for i, _, html in rows:
        data = (html or "").encode()
        refers_to = newest[html] if len(data) >= 1000 and newest[html] and newest[html] != i else None
        want[i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if refers_to else "response", refers_to] += 1
    assert got == want
    assert web_archives.archived_pages(pages(spark, [])).collect() == []


def test_payloads_are_read_in_ranges_and_other_readers_open_the_archives(spark, monkeypatch):
    monkeypatch.setattr(web_archives, "READ_BYTES", 500)
    rows = [(i, f"https://example.org/{i}", f"page {i} " * (i * 7 % 50)) for i in range(60)]
    archives = web_archives.write_archives(pages(spark, rows), scratch_path(spark, "test"))
    places = web_archives.record_places(web_archives.archive_members(archives))
    read = web_archives.read_records(places).collect()
    assert {(r["page_id"], r["url"], r["payload"].decode()) for r in read} == set(rows) and len(read) == len(rows)
    for path in [r["path"] for r in archives.collect()]:
        with zipfile.ZipFile(path.removeprefix("file:")) as archive:
            assert archive.testzip() is None and len(archive.namelist()) == 2


@pytest.mark.parametrize("front", [b"", b"bytes in front of the archive"])
@pytest.mark.parametrize("wide", [False, True])
def test_directory_matches_another_writer(front, wide, monkeypatch):
    if wide:  # as if every size and offset needed more than 32 bits
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 3)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr("a.txt", "some text " * 9, zipfile.ZIP_STORED)
        archive.writestr("földer/b", "more text " * 99, zipfile.ZIP_DEFLATED)
        archive.comment = b"a comment with PK\5\6 inside it, and more than 22 bytes after"
    want = [(i.filename, i.compress_type, len(front) + i.header_offset, i.compress_size) for i in archive.infolist()]
    assert web_archives.read_directory(pa.BufferReader(front + out.getvalue())) == want
    with pytest.raises(ValueError, match="cut off"):
        web_archives.read_directory(pa.BufferReader(out.getvalue()[:-1]))


def plain_runs(words):
    """All maximal stretches for each period, of each the smallest."""
    least = {}
    for period in range(len(words) // 3, 0, -1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end - at + period >= max(24, 3 * period):
                least[at, end - at + period] = period
            at = max(end, at + 1)
    return sorted((s, n, p) for (s, n), p in least.items())


def repetitive(draw):
    """Texts that repeat in nested, overlapping and near-periodic ways."""
    letters = "abcd"[: draw.choice([1, 2, 2, 3, 4])]
    some = lambda n: draw.choices(letters, k=n)
    short, long = ["a"], ["a", "b"]
    while len(long) < 150:  # each factor of this word comes back soon, at several distances
        short, long = long, long + short
    blocks = [w for _ in range(draw.randrange(1, 5)) for w in some(draw.randrange(1, 30)) * draw.randrange(1, 8)]
    unit = draw.choice([some(draw.randrange(1, 150)), long[: draw.randrange(20, 150)], blocks])
    return some(draw.randrange(30)) + (unit * 8)[: int(len(unit) * draw.uniform(1, 6))] + some(draw.randrange(30))


def test_runs_match_plain_ones():
    draw = random.Random(11)
    texts = [repetitive(draw) for _ in range(150)] + [[], ["a"], ["a"] * 24, ["a"] * 23]
    found = periodic_runs.periodic_runs([[w.encode() for w in t] for t in texts])
    assert [list(map(tuple, runs.tolist())) for runs in found] == [plain_runs(t) for t in texts]
    assert {p for runs in found for _, _, p in runs.tolist() if p > 96}


def test_runs_of_documents(spark, odd_documents):
    repeated = "one two three\tfour \n" * 20
    docs = odd_documents.unionByName(table(spark, [(1000, f"start {repeated} end" + " x" * 80, None), (1001, "a b c d " * 6 + "e " * 24, None)]))
    rows = periodic_runs.document_runs(docs).collect()
    texts = Counter()
    for doc_id, text in docs.select("doc_id", "text").collect():
        words = (text or "").encode().split()
        runs = sorted(plain_runs(words), key=lambda r: (r[0], r[2])) if len(words) < 5000 else []
        top = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2])) if runs else None
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
        digests = [hashlib.sha256(x).hexdigest() for x in (lines.encode(), b" ".join(kept))]
        texts[doc_id, len(runs), *(top or [None] * 3), top and 1000 * top[1] // top[2], *digests] += 1
    assert Counter(map(tuple, rows)) == texts
    assert rows_by_id(periodic_runs.with_runs(docs.where("doc_id >= 1000")))[1001]["collapsed"] == "a b c d e"
