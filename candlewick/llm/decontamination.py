"""Benchmark decontamination: training documents that hold passages of a test set.

Documents are read where they lie, some million words at a time. Each such shard gets a suffix array,
in which every suffix of the test set is searched by bisection. That gives its longest verbatim
match and where it lies. A match of ten words counts; an item of fewer words counts as a whole.

Words are numbered by the test set's vocabulary, and a table of hashed windows leaves out places of
a shard where no test passage can start, so the sorted part stays small. Documents are not shuffled.
The test set goes to every task in blocks of bounded size. One block holds about three million
words; a larger test set takes one pass over the texts for each.

Defined results: words are runs of letters and digits, with all characters beyond ASCII counted as
letters; A-Z are lower-cased. A NULL or empty text has no words and is never hit; items without words match
nothing; hits of an item without an id count but name nothing; items with the same id count once; an
empty table gives no rows and an empty test set no hits; columns other than the id and the text are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.stored import stored
from candlewick.llm.suffix_array import SuffixArray
from candlewick.storage import table_path

WINDOW = 10
SHARD_WORDS = 1 << 21
#: Characters of test items sent to every task at once.
BLOCK_CHARACTERS = 1 << 24
PIECE = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Every byte as it counts in words: lower-cased, or a space where it parts them.
WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
FOUND = "n_words long, spans array<struct<start: long, stop: long>>, items array<string>, longest long"
SPAN = pa.struct([("start", pa.int64()), ("stop", pa.int64())])


def split_words(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text, some at a time so that a very long one is never split at once."""
    plain, at = (text or "").encode("utf-8", "replace").translate(WORD_BYTES), 0
    while at < len(plain):
        stop = plain.find(b" ", at + PIECE)
        stop = len(plain) if stop < 0 else stop
        yield plain[at:stop].split()
        at = stop


class SearchedItems:
    """A block of test items with numbered words, ready to be searched in shards of documents."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        words, starts, sizes, owners = [0], [], [], []
        self.ids: list[str | None] = []
        for item_id, text in items:
            own = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for part in split_words(text) for w in part]
            if own:
                size = min(window, len(own))
                begins = range(len(words), len(words) + len(own) - size + 1)
                starts += begins
                sizes += [size] * len(begins)
                owners += [len(self.ids)] * len(begins)
                self.ids.append(item_id)
                words += [*own, 0]
        self.words, self.starts = np.array(words, np.int32), np.array(starts, np.int64)
        self.sizes, self.owners = np.array(sizes, np.int64), np.array(owners, np.int64)
        self.depth = int(np.diff(np.flatnonzero(self.words == 0)).max(initial=1)) - 1
        self.bits = max(16, (16 * len(starts)).bit_length())
        self.begun = {int(size): np.zeros(1 << self.bits, bool) for size in np.unique(self.sizes)}
        for size, slots in self._slots(self.words):
            self.begun[size][slots[self.starts[self.sizes == size]]] = True

    def _slots(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each length of window, the slot that every run of so many words hashes to."""
        value = np.zeros(len(words), np.uint64)
        for k in range(max(self.begun, default=0)):
            value *= MIX
            value[: len(words) - k] += words[k:].astype(np.uint64)
            if k + 1 in self.begun:
                yield k + 1, (value * MIX) >> np.uint64(64 - self.bits)

    def numbers(self, text: str | None) -> np.ndarray:
        """The text's words by number, 0 for those that no item has."""
        parts = [np.fromiter(map(self.vocabulary.get, part, repeat(0)), np.int32, len(part)) for part in split_words(text)]
        return np.concatenate([np.zeros(0, np.int32), *parts])

    def search(self, texts: list[np.ndarray], hit: np.ndarray, items: list[set], longest: np.ndarray) -> None:
        """Search a shard and add what is found to its documents.

        ``hit`` has one flag for each word of the texts, which lie in it one after the other with
        one place between them.
        """
        words = np.concatenate([part for text in texts for part in (text, np.zeros(1, np.int32))])
        begun = np.zeros(len(words), bool)
        for size, slots in self._slots(words):
            begun |= self.begun[size][slots]
        ends = np.cumsum([len(text) + 1 for text in texts])
        shard = SuffixArray(words, np.flatnonzero(begun & (words > 0)), self.depth)
        low, high, length, far_low, far_high = shard.match(self.words, self.starts, self.sizes)

        found = np.flatnonzero(low < high)
        shared, which = np.unique(np.stack([low, high, self.sizes])[:, found], axis=1, return_inverse=True)
        place, interval = shard.places(*shared[:2])
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, place, 1)
        np.add.at(change, place + shared[2][interval], -1)
        hit |= np.cumsum(change[:-1]) > 0

        # Passages of the same items are one kind, so that a document meets each set of items once.
        owners: list[set] = [set() for _ in range(shared.shape[1])]
        for k, owner in zip(which.ravel().tolist(), self.owners[found].tolist(), strict=True):
            owners[k].add(self.ids[owner])
        kinds: dict[frozenset, int] = {}
        kind = np.array([kinds.setdefault(frozenset(o - {None}), len(kinds)) for o in owners], np.int64)
        sets = list(kinds)
        met = np.unique(np.stack([np.searchsorted(ends, place, side="right"), kind[interval]]), axis=1)
        for doc, k in met.T.tolist():
            items[doc] |= sets[k]

        far = np.unique(np.stack([far_low, far_high, length])[:, found], axis=1)
        place, interval = shard.places(*far[:2])
        np.maximum.at(longest, np.searchsorted(ends, place, side="right"), far[2][interval])


def _spans(hit: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    return [{"start": a, "stop": b} for a, b in edges.reshape(-1, 2).tolist()]


def _search_shards(passages, last: bool):
    """Add the hits of one block of test items to each document, a shard at a time."""

    def found(rows: list[dict], texts: list[np.ndarray]) -> pa.RecordBatch:
        ends = np.cumsum([len(text) + 1 for text in texts])
        hit, items = np.zeros(ends[-1], bool), [set(row["items"]) for row in rows]
        longest = np.array([row["longest"] for row in rows], np.int64)
        for row, end, text in zip(rows, ends, texts, strict=True):
            for span in row["spans"]:
                hit[end - len(text) - 1 + span["start"] : end - len(text) - 1 + span["stop"]] = True
        passages.value.search(texts, hit, items, longest)
        any_hit = np.logical_or.reduceat(hit, ends - [len(text) + 1 for text in texts]).tolist()
        spans = [_spans(hit[end - len(text) - 1 : end - 1]) if h else [] for h, end, text in zip(any_hit, ends, texts, strict=True)]
        columns = {
            "doc_id": pa.array([row["doc_id"] for row in rows], pa.int64()),
            "text": pa.array([None if last else row["text"] for row in rows], pa.string()),
            "n_words": pa.array([len(text) for text in texts], pa.int64()),
            "spans": pa.array(spans, pa.list_(SPAN)),
            "items": pa.array([sorted(i) for i in items], pa.list_(pa.string())),
            "longest": pa.array(longest),
        }
        return pa.record_batch(list(columns.values()), names=list(columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, texts, size = [], [], 0
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at].as_py() for name in batch.schema.names}
                texts.append(passages.value.numbers(row["text"]))
                if last:
                    row["text"] = None
                rows.append(row)
                size += len(texts[-1]) + 1
                if size >= SHARD_WORDS:
                    yield found(rows, texts)
                    rows, texts, size = [], [], 0
        if rows:
            yield found(rows, texts)

    return run


def benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """What each document has in common with a test set (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, the ``spans`` of words (start, stop) that lie in a matching
    window, the ids of the ``items`` matched and the number of words of the ``longest`` match.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARACTERS + 1
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    nothing = {"spans": F.array().cast("array<struct<start: long, stop: long>>"), "items": F.array().cast("array<string>")}
    rows = rows.withColumns({**nothing, "longest": F.lit(0).cast("long")})
    for block in range(blocks):
        here = [(row.item_id, row.text) for row in items.where(F.col("block") == block).collect()]
        passages = spark.sparkContext.broadcast(SearchedItems(here, window))
        last = block == blocks - 1
        rows = rows.mapInArrow(_search_shards(passages, last), f"doc_id long, text string, {FOUND}")
        if not last:
            rows = stored(rows, "searched-documents")
    return rows.drop("text")


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without any passage of the test set.

    Rows that share an id go together, and so do rows without one.
    """
    affected = benchmark_passages(docs, items, window).where("longest > 0").select(F.col("doc_id").alias("__hit")).distinct()
    return docs.join(affected, F.col("doc_id").cast("long").eqNullSafe(F.col("__hit")), "left_anti")


def contaminated_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words shared with the benchmark and a digest of the items they come from."""
    docs, items = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark"))
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span.stop - span.start)
    return benchmark_passages(docs, items).select(
        "doc_id",
        "n_words",
        hits.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "longest",
    )
