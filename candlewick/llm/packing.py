"""Packing tokenised documents into training sequences of several context lengths.

A document's ids, closed by an end id, are first cut into full windows of the longest context.
What is left over is routed to the shortest context length that holds it. Every tier is packed
in turn, longest first: each left-over opens a window, the gap is filled with the longest pieces
waiting in shorter tiers, and the last piece is cut where the window ends. All windows are thus
exactly full; only the last one of each partition may need padding. Windows of one length are
numbered across all partitions and dealt into step groups of equally many tokens, so that training
steps carry equal work.

Every partition packs its own documents in one pass, with at most a few hundred left-overs in
memory, so no text is shuffled and a lost task is simply run again.

Defined results: a NULL text counts as empty and yields its end id alone; the vocabulary's own mark
for the end of a text keeps its special id where a text holds it; texts of any length are packed whole; repeated rows are packed each on its own; an empty table gives no rows; columns
other than doc_id and text are ignored.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from candlewick.llm.stored import stored
from candlewick.storage import table_path

TIERS = (1024, 512, 256, 128)
END_ID = 0
STEP_TOKENS = 1 << 19
#: Words remembered by one Python worker; the memory is emptied when full.
REMEMBERED = 1 << 19
LONGEST_REMEMBERED = 64
ROWS_AT_ONCE = 512
#: How byte-level BPE vocabularies of this family split a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_RUN = re.compile(r" \s")
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{500,}")
#: The special token of this vocabulary family; its id follows those of all others.
END_OF_TEXT = "<|endoftext|>"
#: A sequence's id holds its partition above this bit.
PARTITION_BIT = 40
PACKED = (
    "doc_id long, start long, doc_tokens long, ids binary, sequence_id long, offset long, "
    "context_length int, window long"
)


class WordTokenizer(dict):
    """A byte-level BPE tokenizer that remembers, for each word after a space, its packed ids.

    Texts are cut before a single space that a character other than white space follows. The
    tokenizer's own word pattern always starts a new word there, so the ids are the same.
    """

    def __init__(self, ranks: bytes):
        super().__init__()
        pairs = (line.split() for line in ranks.splitlines())
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.library = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=vocabulary, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=vocabulary, special_tokens={})
        self.end_of_text = np.array([len(vocabulary)], dtype="<u4").tobytes()

    def _packed(self, text: str) -> bytes:
        """Ids of a text; long runs of white space, too deep for the word pattern, go apart."""
        ids, done = [], 0
        for run in LONG_SPACE.finditer(text):
            stop = run.end() if run.end() == len(text) else run.end() - 1
            ids += self.library.encode_ordinary(text[done : run.start()])
            ids += self.whole.encode_ordinary(text[run.start() : stop])
            done = stop
        ids += self.library.encode_ordinary(text[done:])
        return np.array(ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self._packed(f" {word}")
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if END_OF_TEXT in text:
            return self.end_of_text.join(map(self.encode, text.split(END_OF_TEXT)))
        words = text.split(" ")
        if words[-1] == "" or SPACE_RUN.search(text):
            cut = [words[0]]
            for word in words[1:]:
                if word and not word[0].isspace():
                    cut.append(word)
                else:
                    cut[-1] += f" {word}"
            words = cut
        return self._packed(words[0]) + b"".join(map(self.__getitem__, words[1:]))


@lru_cache(maxsize=1)
def tokenizer_for(ranks: bytes) -> WordTokenizer:
    """The worker's tokenizer, kept from task to task together with the words it remembers."""
    return WordTokenizer(ranks)


Piece = tuple[int, int, int, np.ndarray]


class Packer:
    """Fills windows from (doc_id, start, doc_tokens, ids) pieces and hands out finished ones."""

    def __init__(self, tiers: tuple[int, ...], first_id: int):
        self.tiers = tiers
        self.waiting: dict[int, deque[Piece]] = {t: deque() for t in tiers}
        self.next_id = first_id
        self.windows: dict[int, int] = defaultdict(int)
        self.rows: list[tuple] = []

    def _close(self, pieces: list[Piece], length: int) -> None:
        offset, window = 0, self.windows[length]
        self.windows[length] += 1
        for doc_id, start, total, ids in pieces:
            self.rows.append((doc_id, start, total, ids.tobytes(), self.next_id, offset, length, window))
            offset += len(ids)
        self.next_id += 1

    def _wait(self, piece: Piece) -> None:
        self.waiting[min(t for t in self.tiers if t >= len(piece[3]))].append(piece)

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        """Cut full windows of the longest context off a document and let the rest wait."""
        longest, total = self.tiers[0], len(ids)
        full = total - total % longest
        for start in range(0, full, longest):
            self._close([(doc_id, start, total, ids[start : start + longest])], longest)
        if full < total:
            self._wait((doc_id, full, total, ids[full:]))

    def _filler(self, tier: int, gap: int) -> Piece | None:
        """The next piece for a gap: from the longest shorter tier that fits, else the shortest at hand."""
        shorter = [t for t in self.tiers if t < tier and self.waiting[t]]
        source = next((t for t in shorter if t <= gap), shorter[-1] if shorter else None)
        if source is None and self.waiting[tier]:
            source = tier
        return self.waiting[source].popleft() if source else None

    def pack(self) -> None:
        """Fill windows tier by tier; what cannot fill one goes on waiting."""
        left: list[Piece] = []
        for tier in self.tiers:
            while self.waiting[tier]:
                window, gap = [self.waiting[tier].popleft()], tier
                gap -= len(window[0][3])
                while gap and (piece := self._filler(tier, gap)):
                    doc_id, start, total, ids = piece
                    window.append((doc_id, start, total, ids[:gap]))
                    if len(ids) > gap:
                        self._wait((doc_id, start + gap, total, ids[gap:]))
                    gap -= len(window[-1][3])
                if gap:
                    left += window
                else:
                    self._close(window, tier)
        for piece in left:
            self._wait(piece)

    def finish(self) -> None:
        """Close the rest: it holds less than one window of each tier, so join it in long windows."""
        rest = [p for t in self.tiers for p in self.waiting[t]]
        window, gap = [], self.tiers[0]
        for doc_id, start, total, ids in rest:
            while len(ids):
                window.append((doc_id, start, total, ids[:gap]))
                taken = len(window[-1][3])
                start, ids, gap = start + taken, ids[taken:], gap - taken
                if not gap:
                    self._close(window, self.tiers[0])
                    window, gap = [], self.tiers[0]
        if window:
            self._close(window, self.tiers[0])

    def take(self) -> pa.RecordBatch:
        """The rows of the windows closed since the last call."""
        names = [field.split()[0] for field in PACKED.split(", ")]
        kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 2 + [pa.int32(), pa.int64()]
        columns = zip(*self.rows, strict=True) if self.rows else [[]] * len(names)
        batch = pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)
        self.rows = []
        return batch


def _step_groups(packed: DataFrame, tiers: tuple[int, ...], step_tokens: int) -> DataFrame:
    """Number each length's windows across partitions and deal them into groups of equal size."""
    packed = packed.withColumn("part", F.shiftright("sequence_id", PARTITION_BIT))
    counts = packed.groupBy("part", "context_length").agg((F.max("window") + 1).alias("windows"))
    before = F.sum("windows").over(W.partitionBy("context_length").orderBy("part")) - F.col("windows")
    # One small row for each partition and length, however large the partitions are.
    offsets = F.broadcast(counts.select("part", "context_length", before.alias("before")))
    numbered = packed.join(offsets, ["part", "context_length"])
    step = F.floor((F.col("before") + F.col("window")) * F.col("context_length") / step_tokens)
    group = step * len(tiers) + F.array_position(F.lit(list(tiers)), F.col("context_length")) - 1
    return numbered.withColumn("step_group", group).select(*(c for c in packed.columns if c not in ("part", "window")), "step_group")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    tiers: tuple[int, ...] = TIERS,
    end_id: int = END_ID,
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """Tokenise and pack whole documents; one row per piece.

    ``ids`` are the piece's little-endian unsigned 32-bit ids, ``start`` its place among the
    document's ``doc_tokens`` ids, ``offset`` its place in sequence ``sequence_id``, whose window
    is ``context_length`` long; ``step_group`` names the training step group. ``tiers`` are
    powers of two, longest first. ``tokenizer_path`` names a file of byte-level BPE ranks and
    defaults to byte_bpe_50k.tiktoken in the folder named by TOKENIZER_DIR.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_for(ranks)
        packer = Packer(tiers, TaskContext.get().partitionId() << PARTITION_BIT)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist(), strict=True):
                    packer.add(doc_id, np.frombuffer(tokenizer.encode(text or "") + end, dtype="<u4"))
                packer.pack()
                yield packer.take()
        packer.finish()
        yield packer.take()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return _step_groups(stored(rows.mapInArrow(run, PACKED), "packed"), tiers, step_tokens)


def packed_pieces_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    packed = pack_documents(spark.read.parquet(table_path(tables_dir, "documents")))
    return packed.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "context_length",
        "step_group",
    )
