"""Token ids of documents as binary files, with an index by document.

A folder of token files has two tables:

- `payload`: blocks of ids as raw little-endian unsigned integers (two bytes
  each if the vocabulary allows, else four), in ascending order of doc_id, with
  the number of ids of each document in the block.
- `index`: where each document's ids are. Keys are spread over buckets; each
  bucket has a minimal perfect hash function that gives every key a slot of its
  own, and for each slot a fingerprint of its key and the place of its ids. A
  lookup hashes the key, reads one slot, and compares the fingerprint, however
  many documents there are.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cargoscope.llm.common import in_order, one_row_per_key
from cargoscope.session import scratch_path

#: Ids in a block, about; keys in a bucket of the index, about.
BLOCK_IDS, BUCKET_KEYS = 1_000_000, 2_000
#: Encoded words that a Python worker remembers.
_WORDS = 1_000_000


class WordEncoder:
    """Encodes texts word by word and remembers the words' ids.

    This is exact for tokenizers that drop white space and never join words
    across it, and take upper case for lower case; others are refused. A word of Latin letters is one piece for
    such a tokenizer, so its model is asked directly, without the slower
    normalising and splitting.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = "<u2" if self.tokenizer.get_vocab_size() <= 2**16 else "<u4"
        self.words: dict[bytes, bytes] = {b"": b""}
        if self._full("ab  \ncd.") != self._full("ab") + self._full("cd") + self._full("."):
            raise ValueError("the tokenizer doesn't drop white space")
        if self._full("Ab cD") != self._full("ab cd"):
            raise ValueError("the tokenizer tells upper from lower case")
        # bytes as this kind of vocabulary writes them: printable ones as themselves, the others from 256 on
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.byte_letters = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in printable)}
        letters = "".join(c for c in map(chr, range(0x180)) if c.isalpha() and c.lower() == c)
        splitter, normalizer = self.tokenizer.pre_tokenizer, self.tokenizer.normalizer
        pieces = splitter.pre_tokenize_str(normalizer.normalize_str(letters)) if splitter and normalizer else []
        self.by_letters = [p for p, _ in pieces] == [self._piece(letters)]

    def _piece(self, word: str) -> str:
        return word.encode().decode("latin-1").translate(self.byte_letters)

    def _full(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _word(self, word: bytes) -> bytes:
        if ids := self.words.get(word):
            return ids
        head = word.rstrip(b".,;:!?|")
        text = head.decode()
        if not (self.by_letters and text.isalpha() and (text := text.lower()).isalpha() and max(text) < "ƀ"):
            ids = self._full(word.decode())
        else:
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(self._piece(text))], self.dtype).tobytes()
            if len(head) < len(word):
                tail = word[len(head) :]
                if tail not in self.words:
                    self.words[tail] = self._full(tail.decode())
                ids += self.words[tail]
        if len(self.words) >= _WORDS:
            self.words.clear()
        self.words[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids as bytes. Texts that may name special tokens are encoded whole."""
        if "<|" in text or not unicodedata.is_normalized("NFC", text):
            return self._full(text)
        known = self.words.get
        return b"".join([known(w) or self._word(w) for w in text.encode().lower().split()])


@cache
def encoder(definition: str) -> WordEncoder:
    """One encoder for each worker, so that words stay known from task to task."""
    return WordEncoder(definition)


def write_payload(documents: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Encode all texts and write them in ascending order of doc_id, each followed by the end id."""
    shared = documents.sparkSession.sparkContext.broadcast(Tokenizer.from_file(tokenizer_file).to_str())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = encoder(shared.value)
        size = np.dtype(words.dtype).itemsize
        end = np.array([end_id], words.dtype).tobytes()
        keys: list[int] = []
        ids: list[bytes] = []
        held = block = shard = 0

        def out() -> pd.DataFrame:
            return pd.DataFrame({"shard": [shard], "block": [block], "width": [size], "doc_ids": [keys], "counts": [[len(x) // size for x in ids]], "ids": [b"".join(ids)]})

        for batch in batches:
            for shard, key, text in zip(batch["shard"], batch["doc_id"], batch["text"], strict=True):
                keys.append(key)
                ids.append(words.encode(text or "") + end)
                held += len(ids[-1]) // size
                if held >= BLOCK_IDS:
                    yield out()
                    keys, ids, held, block = [], [], 0, block + 1
        if ids:
            yield out()

    ordered = documents.repartitionByRange("doc_id").sortWithinPartitions("doc_id").select(F.spark_partition_id().alias("shard"), "doc_id", "text")
    blocks = ordered.mapInPandas(encode, "shard int, block int, width int, doc_ids array<long>, counts array<long>, ids binary")
    blocks.write.option("compression", "zstd").parquet(f"{path}/payload")


def _hashes(keys: np.ndarray, seed: int) -> np.ndarray:
    """64 mixed bits for each key (the finaliser of SplitMix64)."""
    h = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    h = (h ^ h >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ h >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return h ^ h >> np.uint64(31)


def _marks(keys: np.ndarray) -> np.ndarray:
    """Fingerprints of 32 bits, from a seed that no level uses."""
    return (_hashes(keys, 1_000_000) >> np.uint64(32)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> list[np.ndarray]:
    """A minimal perfect hash function of distinct keys, as levels of bits.

    On each level the keys that are alone at their hash value set its bit and
    are done; the others go on to the next level.
    """
    levels = []
    while len(keys):
        at = (_hashes(keys, len(levels)) % np.uint64(2 * len(keys))).astype(np.int64)
        levels.append(np.bincount(at, minlength=2 * len(keys)) == 1)
        keys = keys[~levels[-1][at]]
    return levels


def hash_slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Each key's slot: the number of bits set before its own; -1 if it has none."""
    slots, left, before = np.full(len(keys), -1), np.arange(len(keys)), 0
    for n, bits in enumerate(levels):
        at = (_hashes(keys[left], n) % np.uint64(len(bits))).astype(np.int64)
        hit = bits[at]
        slots[left[hit]] = before + np.cumsum(bits)[at[hit]] - 1
        left, before = left[~hit], before + int(bits.sum())
    return slots


_PLACE = ("shard", "block", "at", "n_tokens")
_PLACES = "doc_id long, shard int, block int, at long, n_tokens long"


def write_index(spark: SparkSession, path: str) -> None:
    """Index the payload in `path` by doc_id. Ids must be unique."""

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, block, keys, counts in zip(batch["shard"], batch["block"], batch["doc_ids"], batch["counts"], strict=True):
                yield pd.DataFrame({"doc_id": keys, "shard": shard, "block": block, "at": np.cumsum(counts) - counts, "n_tokens": counts})

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows["doc_id"].to_numpy(np.int64)
        levels = perfect_hash(keys)
        rows = rows.iloc[np.argsort(hash_slots(levels, keys))]
        bucket = {"bucket": [rows["bucket"].iloc[0]], "sizes": [[len(x) for x in levels]], "bits": [np.packbits(np.concatenate(levels)).tobytes()]}
        return pd.DataFrame({**bucket, "marks": [_marks(rows["doc_id"].to_numpy(np.int64)).tolist()], **{c: [rows[c].tolist()] for c in _PLACE}})

    blocks = spark.read.parquet(f"{path}/payload").select("shard", "block", "doc_ids", "counts")
    buckets = 1 + (blocks.agg(F.sum(F.size("counts"))).first()[0] or 0) // BUCKET_KEYS
    placed = blocks.mapInPandas(places, _PLACES).withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    schema = "bucket long, sizes array<int>, bits binary, marks array<long>, shard array<int>, block array<int>, at array<long>, n_tokens array<long>"
    index = placed.groupBy("bucket").applyInPandas(build, schema)
    index.withColumn("buckets", F.lit(buckets)).write.parquet(f"{path}/index")


def locate(keys: DataFrame, path: str) -> DataFrame:
    """Places of documents by the index: doc_id, shard, block, at, n_tokens. Unknown ids have no row; repeated ones have one."""
    index = keys.sparkSession.read.parquet(f"{path}/index")
    buckets = index.agg(F.coalesce(F.max("buckets"), F.lit(1))).first()[0]

    def look_up(asked: pd.DataFrame, bucket: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or bucket.empty:
            return pd.DataFrame(columns=["doc_id", *_PLACE])
        row, ids = bucket.iloc[0], asked["doc_id"].to_numpy(np.int64)
        sizes = np.asarray(row["sizes"], np.int64)
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=int(sizes.sum())).astype(bool)
        slots = hash_slots(np.split(bits, np.cumsum(sizes)[:-1]), ids)
        found = (slots >= 0) & (np.asarray(row["marks"])[slots] == _marks(ids))
        return pd.DataFrame({"doc_id": ids[found], **{c: np.asarray(row[c])[slots[found]] for c in _PLACE}})

    asked = keys.select("doc_id").where("doc_id is not null").distinct().withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    return asked.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInPandas(look_up, _PLACES)


def read_tokens(keys: DataFrame, path: str) -> DataFrame:
    """Ids of the given documents, read through the index: doc_id, ids (with the end id)."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, data, places in zip(batch["width"], batch["ids"], batch["places"], strict=True):
                ids = np.frombuffer(data, f"<u{width}").astype(np.int64)
                yield pd.DataFrame({"doc_id": [p["doc_id"] for p in places], "ids": [ids[p["at"] : p["at"] + p["n_tokens"]] for p in places]})

    wanted = locate(keys, path).groupBy("shard", "block").agg(F.collect_list(F.struct("doc_id", "at", "n_tokens")).alias("places"))  # a block's documents at most
    blocks = keys.sparkSession.read.parquet(f"{path}/payload").select("shard", "block", "width", "ids")
    return blocks.join(wanted, ["shard", "block"]).select("width", "ids", "places").mapInPandas(cut, "doc_id long, ids array<long>")


def checksums(spark: SparkSession, path: str) -> DataFrame:
    """CRC-32 of each document's ids as four-byte integers, read from the payload where it lies: shard, block, at, ids_crc32."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, block, width, counts, data in zip(batch["shard"], batch["block"], batch["width"], batch["counts"], batch["ids"], strict=True):
                ids, ends = np.frombuffer(data, f"<u{width}").astype("<u4"), np.cumsum(counts)
                sums = [zlib.crc32(ids[end - n : end]) for end, n in zip(ends, counts, strict=True)]
                yield pd.DataFrame({"shard": shard, "block": block, "at": ends - counts, "ids_crc32": sums})

    blocks = spark.read.parquet(f"{path}/payload").select("shard", "block", "width", "counts", "ids")
    return blocks.mapInPandas(check, "shard int, block int, at long, ids_crc32 long")


def document_tokens(documents: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Write all documents as token files, then read back where each one is and what its ids are.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the
    end id) and ids_crc32. Null and empty texts have the end id alone. Of rows
    that repeat a doc_id the one with the smallest text is written; rows without
    a doc_id can't be looked up and are left out.
    """
    spark, path = documents.sparkSession, scratch_path(documents.sparkSession, "token_files")
    write_payload(one_row_per_key(documents.select("doc_id", "text").where("doc_id is not null"), "doc_id"), tokenizer_file, end_id, path)
    write_index(spark, path)
    sizes = F.aggregate("counts", F.lit(0).cast("long"), lambda done, n: done + n)
    starts = in_order(spark.read.parquet(f"{path}/payload").select("shard", "block", sizes.alias("size")), ["shard", "block"], "size")
    places = locate(documents, path).join(starts.select("shard", "block", "before"), ["shard", "block"])
    read = places.join(checksums(spark, path), ["shard", "block", "at"])
    return read.select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
