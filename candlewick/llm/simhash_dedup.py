"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Fingerprints within the distance are found by meeting in the middle. Every distinct fingerprint
emits all variants within half the radius and the variants are shuffled, so that two close
fingerprints meet at a common variant. This is done twice:

1. A sieve on partial fingerprints. The bits are cut into three groups. One group holds at least
   a third of the differing bits, so leaving each group out in turn makes the radius smaller and
   the balls tiny. Only fingerprints that meet another one go on.
2. The exact search on whole fingerprints. For an odd radius one side must go one bit further.
   Fingerprints at an odd distance have different parity, so only those of odd parity do, and
   only within one half of the bits, since one half holds enough of the differing bits.

At a common variant all fingerprints are linked to one centre instead of to each other, which
keeps groups of thousands of near copies linear and loses no connection.

Defined results: a text without words (NULL, empty or only white space) has fingerprint zero and
is linked like any other; repeated rows share a fingerprint; a NULL doc_id takes part but never
names a component; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from candlewick.llm.components import components
from candlewick.llm.stored import stored
from candlewick.storage import table_path

BITS = 64
SEED = 42
SHINGLES_AT_ONCE = 1 << 16
SHINGLE_WORDS = 3
MAX_BITS = 3


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit integer.

    A-Z are lower-cased; words are runs without ASCII white space. Each run of
    ``shingle_words`` words, repeats included, is hashed with XXH64; a bit is set if it is set
    in more than half of the hashes. Fewer words make one shingle, no words give zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    ones = np.zeros(BITS, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        stop = at + SHINGLES_AT_ONCE
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[at:stop], ends[at:stop], strict=True)]
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``simhash`` (signed 64-bit) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x.as_py(), shingle_words) for x in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(prints, pa.int64())], names=["doc_id", "simhash"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, simhash long")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(bits: range | list[int], count: int) -> list[int]:
    return [_signed(sum(1 << b for b in chosen)) for chosen in combinations(bits, count)]


def _maybe_close(prints: DataFrame, max_bits: int) -> DataFrame:
    """Fingerprints that, without one of three groups of bits, meet another one halfway."""
    left = max_bits - -(-max_bits // 3)
    keeps, flips = [], []
    for group in range(3):
        outside = [b for b in range(BITS) if b % 3 != group]
        mine = [f for n in range(-(-left // 2) + 1) for f in _flips(outside, n)]
        keeps += [_signed(sum(1 << b for b in outside))] * len(mine)
        flips += mine
    variants = prints.select("simhash", F.explode(F.arrays_zip(F.lit(keeps).alias("keep"), F.lit(flips).alias("flip"))).alias("x"))
    variants = variants.select("simhash", F.col("simhash").bitwiseAND(F.col("x.keep")).bitwiseXOR(F.col("x.flip")).alias("variant"))
    here = W.partitionBy("variant").orderBy("simhash")
    met = variants.select("simhash", F.lag("simhash").over(here).alias("before"), F.lead("simhash").over(here).alias("after"))
    return met.where("before != simhash or after != simhash").select("simhash").distinct()


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``centre``, ``simhash``) that connect all distinct fingerprints within ``max_bits``."""
    half = max_bits // 2
    near = [f for n in range(half + 1) for f in _flips(range(BITS), n)]
    far = near
    if max_bits % 2:
        far = near + _flips(range(BITS // 2), half + 1) + _flips(range(BITS // 2, BITS), half + 1)
    odd = F.bit_count("simhash") % 2 == 1
    found = stored(_maybe_close(prints, max_bits), "close-prints")
    emitted = found.where(odd).select("simhash", F.explode(F.lit(far)).alias("flip"))
    emitted = emitted.unionAll(found.where(~odd).select("simhash", F.explode(F.lit(near)).alias("flip")))
    emitted = emitted.select(
        "simhash",
        F.col("simhash").bitwiseXOR(F.col("flip")).alias("variant"),
        (F.bit_count("flip") <= half).alias("central"),
    )
    centre = F.min(F.when(F.col("central"), F.col("simhash"))).over(W.partitionBy("variant"))
    links = emitted.select("simhash", centre.alias("centre")).where("centre != simhash").distinct()
    return links.where(F.bit_count(F.col("centre").bitwiseXOR(F.col("simhash"))) <= max_bits)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``simhash`` and ``component_id``, the smallest doc_id linked directly or not."""
    prints = stored(fingerprints(docs, shingle_words), "simhash")
    distinct = prints.groupBy("simhash").agg(F.min("doc_id").alias("first_doc"))
    groups = components(close_links(distinct.select("simhash"), max_bits), "centre", "simhash")
    grouped = distinct.join(groups, distinct.simhash == groups.node, "left")
    grouped = grouped.select("simhash", "first_doc", F.coalesce("component", "simhash").alias("component"))
    first = grouped.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    return prints.join(grouped.join(first, "component").select("simhash", "component_id"), "simhash").select(
        "doc_id", "simhash", "component_id"
    )


def keep_first_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near-duplicates: of each group the smallest doc_id stays."""
    rest = near_duplicates(docs, shingle_words, max_bits).where("doc_id != component_id")
    return docs.join(rest.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def near_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document it is linked to."""
    found = near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
