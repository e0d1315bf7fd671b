"""Exact SentencePiece encoding of merge-type (BPE) models, and decoding.

Instead of merging symbols pair by pair over a whole text, each word is encoded by
backtracking. An Aho-Corasick automaton over the vocabulary gives the longest piece that
starts at each position. A piece is accepted after its left neighbour if merging the two
pieces' characters afresh gives exactly these two pieces; otherwise the next shorter piece is
tried, and positions from which no encoding can go on are marked so that none is tried twice.

The work is one pass over the documents without a shuffle. Texts are cut where no piece of the
vocabulary can reach across (before a space), so repeated words are looked up.

Defined results: a NULL text is encoded like an empty one; an empty text has only the begin
and end ids; characters outside the vocabulary become byte pieces; repeated rows are encoded
each on its own; other columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.storage import table_path

SPACE = "▁"
#: Words and neighbour checks remembered by one Python worker; the memory is emptied when full.
REMEMBERED = 1 << 19
LONGEST_REMEMBERED = 64
ROWS_AT_ONCE = 512


class PieceCodec:
    """Encoder and decoder for one merge-type SentencePiece model, given as its file's bytes."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.vocab_size()
        special = [
            self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_unused(i)
            for i in range(size)
        ]
        self.piece = [self.library.id_to_piece(i) for i in range(size)]
        self.score = [self.library.get_score(i) for i in range(size)]
        self.byte_id = {int(self.piece[i][3:5], 16): i for i in range(size) if self.library.is_byte(i)}
        byte_value = {i: b for b, i in self.byte_id.items()}
        self.id_of = {
            p: i for i, p in enumerate(self.piece) if not special[i] and i not in byte_value
        }
        self.begin, self.end, self.unknown = (
            self.library.bos_id(),
            self.library.eos_id(),
            self.library.unk_id(),
        )
        self.as_bytes = [
            b"" if special[i] else bytes([byte_value[i]]) if i in byte_value else p.replace(SPACE, " ").encode()
            for i, p in enumerate(self.piece)
        ]
        self.as_bytes[self.unknown] = " ⁇ ".encode()
        self.automaton = ahocorasick.Automaton()
        for p, i in self.id_of.items():
            self.automaton.add_word(p, (i, len(p)))
        self.automaton.make_automaton()
        self.shorter = [self._longest_proper_prefix(p) for p in self.piece]
        #: Whether every piece holds spaces only at its start, so that words are independent.
        self.words_apart = not any(SPACE in p.lstrip(SPACE) for p in self.id_of)
        self.fits: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}

    def _longest_proper_prefix(self, piece: str) -> int:
        for n in range(len(piece) - 1, 0, -1):
            if (i := self.id_of.get(piece[:n])) is not None:
                return i
        return -1

    def merge(self, text: str) -> list[str]:
        """The plain rule: merge the best-scored neighbours, leftmost first, until none are left."""
        parts = list(text)
        while True:
            best, at = -np.inf, -1
            for k in range(len(parts) - 1):
                i = self.id_of.get(parts[k] + parts[k + 1])
                if i is not None and self.score[i] > best:
                    best, at = self.score[i], k
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def neighbours(self, left: int, right: int) -> bool:
        """Whether merging the characters of two pieces afresh gives the same two pieces."""
        known = self.fits.get((left, right))
        if known is None:
            pair = [self.piece[left], self.piece[right]]
            known = self.merge(pair[0] + pair[1]) == pair
            if len(self.fits) >= REMEMBERED:
                self.fits.clear()
            self.fits[left, right] = known
        return known

    def encode_word(self, word: str) -> list[int]:
        """Ids of a normalised stretch of text, by backtracking."""
        size = len(word)
        longest = [-1] * size
        reach = [0] * size
        for last, (i, n) in self.automaton.iter(word):
            if n > reach[last - n + 1]:
                reach[last - n + 1], longest[last - n + 1] = n, i
        out: list[int] = []
        start = 0
        for at in range(size + 1):
            if at == size or longest[at] < 0:
                if at > start:
                    out += self._backtrack(longest, start, at)
                if at < size:
                    out += [self.byte_id.get(b, self.unknown) for b in word[at].encode()]
                start = at + 1
        return out

    def _backtrack(self, longest: list[int], start: int, stop: int) -> list[int]:
        """Ids of the stretch from ``start`` to ``stop``, all of whose characters are pieces."""
        piece, shorter = self.piece, self.shorter
        failed = bytearray(stop - start + 1)
        ids: list[int] = []
        at, token = start, longest[start]
        while at < stop:
            while token >= 0:
                after = at + len(piece[token])
                if after <= stop and not failed[after - start] and (not ids or self.neighbours(ids[-1], token)):
                    break
                token = shorter[token]
            if token >= 0:
                ids.append(token)
                at = after
                token = longest[at] if at < stop else -1
            elif not ids:
                raise ValueError("the model's pieces cannot spell this text")
            else:
                failed[at - start] = 1
                token = ids.pop()
                at -= len(piece[token])
        return ids

    def _remembered(self, word: str) -> bytes:
        packed = self.words.get(word)
        if packed is None:
            packed = np.array(self.encode_word(SPACE + word), dtype="<u4").tobytes()
            if len(word) <= LONGEST_REMEMBERED:
                if len(self.words) >= REMEMBERED:
                    self.words.clear()
                self.words[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers, begin and end included."""
        normal = self.library.normalize(text) if text else ""
        if not normal:
            body = b""
        elif not self.words_apart or normal[0] != SPACE:
            body = np.array(self.encode_word(normal), dtype="<u4").tobytes()
        else:
            words = normal[1:].split(SPACE)
            if "" in words:
                words = re.findall(f"{SPACE}({SPACE}*[^{SPACE}]*)", normal)
            body = b"".join(map(self._remembered, words))
        edge = np.array([self.begin, self.end], dtype="<u4").tobytes()
        return edge[:4] + body + edge[4:]

    def decode(self, ids: bytes) -> str:
        """The text of packed ids: pieces joined, one leading space dropped, bad bytes replaced."""
        tokens = np.frombuffer(ids, dtype="<u4").tolist()
        text = b"".join(map(self.as_bytes.__getitem__, tokens))
        first = next((t for t in tokens if self.as_bytes[t]), None)
        if first is not None and self.piece[first].startswith(SPACE):
            text = text[1:]
        try:
            return text.decode()
        except UnicodeDecodeError:
            return "".join(c if c < "\udc80" or c > "\udcff" else "�" for c in text.decode("utf-8", "surrogateescape"))


@lru_cache(maxsize=1)
def codec_for(model: bytes) -> PieceCodec:
    """The worker's codec, kept from task to task together with the words it remembers."""
    return PieceCodec(model)


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Encode every whole text and decode it again.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``ids`` (binary: little-endian unsigned
    32-bit integers with begin and end ids) and ``decoded`` (the text those ids stand for).
    ``model_path`` defaults to piece_bpe_32k.model in the folder named by TOKENIZER_DIR.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(model)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                ids = [codec.encode(text or "") for text in rows.column("text").to_pylist()]
                decoded = [codec.decode(x) for x in ids]
                yield pa.record_batch(
                    [rows.column("doc_id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                    names=["doc_id", "ids", "decoded"],
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids binary, decoded string")


def token_digests_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the number of ids, and SHA-256 of its ids and of the text decoded from them."""
    encoded = encode_documents(spark.read.parquet(table_path(tables_dir, "documents")))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
