"""Substring deduplication: passages of many words that an earlier document already has.

A word goes if it lies in a window of 50 consecutive words that also occurs in a document with a
smaller doc_id. The repeats are found by compressed full-text indexes, one per shard of text:

1. Every window names a seed, the smallest hash among its runs of eight words. Equal windows name
   equal seeds, so only text around seeds that several documents share can repeat.
2. That text is dealt to shards by its seed. Each shard builds an FM-index of its stretches and
   streams them backwards through it. A stretch's matches are an interval of the index, and the
   windows whose interval holds a smaller document are reported.

The work grows with the input, as every stretch visits one shard. Whole copies of a text are set
aside first and need no search. A seed with more stretches than a shard should hold, such as a
passage in a third of all documents, is not indexed: its windows are compared by a 128-bit hash,
counted in each task before the shuffle.

Defined results: words are runs without ASCII white space; a NULL or empty text has no words;
texts under 50 words stay whole; an empty table gives no rows; doc_id must be unique and not NULL
(rows without one are passed over); other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.fm_index import FMIndex
from candlewick.llm.stored import stored
from candlewick.storage import table_path

WINDOW = 50
SEED_WORDS = 8
#: Stretches of text (of about 75 words) in one shard's index.
SHARD_STRETCHES = 4_000
ROWS_AT_ONCE = 500
REMEMBERED = 1 << 19
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, remembered until too many are held."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _runs(hashes: np.ndarray, count: int, mix: np.uint64 = MIX) -> np.ndarray:
    """A hash of every run of ``count`` numbers."""
    out, power = np.zeros(len(hashes) - count + 1, dtype=np.uint64), np.uint64(1)
    for k in range(count):
        out = out * mix + hashes[k : k + len(out)]
    out ^= out >> np.uint64(32)
    out *= MIX
    return out ^ (out >> np.uint64(29))


def _seeds(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window, the hash that is its seed."""
    runs = _runs(hashes, SEED_WORDS)
    return sliding_window_view(runs, window - SEED_WORDS + 1).min(axis=1).view(np.int64)


def _hashes(words: list[bytes], known: WordHashes) -> np.ndarray:
    return np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split()


def _profiles(rows: DataFrame, window: int) -> DataFrame:
    """Per document: number of words, a digest of them and the distinct seeds of its windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            digests, sizes, seeds = [], [], []
            for text in batch.column("text"):
                words = _words(text.as_py())
                long = len(words) >= window
                sizes.append(len(words))
                digests.append(hashlib.sha256(b" ".join(words)).digest() if long else None)
                seeds.append(np.unique(_seeds(_hashes(words, known), window)) if long else [])
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(seeds, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, names=["doc_id", "n_words", "digest", "seeds"])

    return rows.mapInArrow(run, "doc_id long, n_words long, digest binary, seeds array<long>")


def _stretches(rows: DataFrame, window: int) -> DataFrame:
    """Cut the text around shared seeds out of each document.

    A stretch holds all windows that name one seed. Windows of crowded seeds come out one by one
    with their hash instead.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        names = ["doc_id", "seed", "start", "words", "hash"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
        for batch in batches:
            for doc_id, text, shared in zip(*(batch.column(c) for c in ("doc_id", "text", "shared")), strict=True):
                doc_id, crowded = doc_id.as_py(), {x["seed"]: x["crowded"] for x in shared.as_py()}
                hashes = _hashes(_words(text.as_py()), known)
                seed = _seeds(hashes, window)
                # Windows over a repeated word name one seed at many places; they stay together.
                first = np.flatnonzero(np.append(True, seed[1:] != seed[:-1]))
                last = np.append(first[1:], len(seed))
                cut = [(int(seed[a]), a, hashes[a : b + window - 1].view(np.int64)) for a, b in zip(first, last, strict=True) if crowded.get(int(seed[a])) is False]
                if cut:
                    columns = [[doc_id] * len(cut), *zip(*cut, strict=True), [None] * len(cut)]
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)
                alone = np.flatnonzero(np.isin(seed, [name for name, many in crowded.items() if many]))
                if len(alone):
                    both = np.stack([_runs(hashes, window), _runs(hashes, window, MIX ^ np.uint64(0xABCDEF0))], axis=1)[alone]
                    packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(alone), [None, pa.py_buffer(both.tobytes())])
                    columns = [pa.array(np.full(len(alone), doc_id)), pa.array(seed[alone]), pa.array(alone), pa.nulls(len(alone), kinds[3]), packed.cast(pa.binary())]
                    yield pa.record_batch(columns, names=names)

    return rows.mapInArrow(run, "doc_id long, seed long, start long, words array<long>, hash binary")


def _search(window: int):
    """Within one shard: the windows that a smaller document also has, as stretches of words."""

    def run(table: pa.Table) -> pa.Table:
        words = table["words"].combine_chunks()
        sizes = words.value_lengths().to_numpy().astype(np.int64)
        docs, starts = table["doc_id"].to_numpy(), table["start"].to_numpy()
        index = FMIndex(words.flatten().to_numpy(), sizes, window)
        sequence, place, low, high = index.match(sizes)
        owner = np.repeat(docs, sizes + 1)[index.order]
        intervals, which = np.unique(np.stack([low, high], axis=1), axis=0, return_inverse=True)
        # The intervals are in order and apart, so every other cut is the minimum of one of them.
        smallest = np.minimum.reduceat(np.append(owner, owner.max()), intervals.ravel())[::2][which.ravel()]
        repeated = smallest < docs[sequence]
        doc, start = docs[sequence[repeated]], (starts[sequence] + place)[repeated]
        order = np.lexsort([start, doc])
        doc, start = doc[order], start[order]
        first = np.flatnonzero(np.append(True, (np.diff(doc) != 0) | (np.diff(start) > 1))[: len(doc)])
        last = np.append(first[1:], len(doc))[: len(first)] - 1
        return pa.table([doc[first], start[first], start[last] + window], names=["doc_id", "start", "stop"])

    return run


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id`` and ``spans``, the (start, stop) word ranges that a smaller document repeats.

    Only documents with repeats are listed; spans may overlap.
    """
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = stored(_profiles(rows, window), "word-profiles").where("digest is not null")
    first = profiles.groupBy("digest").agg(F.min("doc_id").alias("first"))
    known = profiles.join(first, "digest")
    copies = known.where("doc_id != first").select("doc_id", F.lit(0).cast("long").alias("start"), F.col("n_words").alias("stop"))

    seeds = known.where("doc_id = first").select("doc_id", F.explode("seeds").alias("seed"))
    shared = seeds.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1")
    shared = seeds.join(shared.select("seed", (F.col("n") > SHARD_STRETCHES).alias("crowded")), "seed")
    shared = shared.groupBy("doc_id").agg(F.collect_list(F.struct("seed", "crowded")).alias("shared"))
    stretches = stored(_stretches(rows.join(shared, "doc_id"), window), "stretches")

    indexed = stretches.where("words is not null")
    shards = indexed.count() // SHARD_STRETCHES + 1
    indexed = indexed.select("doc_id", "start", "words", F.pmod(F.xxhash64("seed"), F.lit(shards)).alias("shard"))
    found = indexed.groupBy("shard").applyInArrow(_search(window), "doc_id long, start long, stop long")
    hashed = stretches.where("hash is not null").select("doc_id", "start", "hash")
    smallest = hashed.groupBy("hash").agg(F.min("doc_id").alias("first"))
    hashed = hashed.join(smallest, "hash").where("doc_id > first").select("doc_id", "start", (F.col("start") + window).alias("stop"))
    spans = copies.unionAll(found).unionAll(hashed)
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by spaces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                sizes, removed, kept = [], [], []
                for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist(), strict=True):
                    words = _words(text)
                    sizes.append(len(words))
                    if spans:
                        stay = np.ones(len(words), dtype=bool)
                        for span in spans:
                            stay[span["start"] : span["stop"]] = False
                        words = [words[k] for k in np.flatnonzero(stay)]
                    removed.append(sizes[-1] - len(words))
                    kept.append(b" ".join(words).decode())
                columns = [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
                yield pa.record_batch(columns, names=["doc_id", "n_words", "n_removed", "kept"])

    spans = stored(repeated_spans(docs, window), "repeated-spans")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.join(spans, "doc_id", "left").mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")


def drop_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with repeated passages taken out of their texts.

    Texts without repeats stay as they are, white space included; documents of which nothing is
    left go.
    """
    changed = without_repeats(docs, window).where("n_removed > 0").select("doc_id", F.col("kept").alias("__kept"))
    joined = docs.join(changed, "doc_id", "left").where("__kept is null or __kept != ''")
    return joined.withColumn("text", F.coalesce("__kept", "text")).select(docs.columns)


def unrepeated_texts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words, how many an earlier document repeats, and a digest of the rest."""
    kept = without_repeats(spark.read.parquet(table_path(tables_dir, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
