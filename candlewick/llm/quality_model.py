"""Quality classifier: perplexity under a Kneser-Ney n-gram model of trusted text.

For each language an interpolated modified Kneser-Ney model of UTF-8 byte 5-grams is trained on
all documents labelled good and not toxic, but for one in five. Every document's perplexity per
byte is held against a little more than a quantile of the perplexities of those held back.

One pass over the corpus counts the n-grams of each partition before anything is shuffled. The
counts of all orders are tables, and joins on them give the probability of every n-gram that
occurs in the corpus. For scoring, that table is cut into shards of bounded size; each shard in
turn goes to the tasks, which add up the log-probabilities of their documents' n-grams in it.

Defined results: a document without text (NULL or empty) has no perplexity and is rejected; a
NULL language is a language of its own; a language without held-out trusted documents has no
threshold and all its texts are kept; rows repeated with one doc_id are judged together; an empty
table gives no rows; other columns are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.stored import stored
from candlewick.llm.url_filter import blocked_bloom_filter, possible_hits
from candlewick.storage import table_path

ORDER = 5
#: The threshold of a language is this quantile of its trusted documents' perplexities, times MARGIN:
#: few trusted documents show too little of how far good texts can lie from the usual.
QUANTILE = 0.98
MARGIN = 1.25
#: One trusted document in so many is not trained on and sets the threshold instead.
HELD_OUT = 5
#: N-grams in one shard of the scoring table (12 bytes each).
SHARD_GRAMS = 2_000_000
#: N-grams that a task gathers before it hands them on.
GATHERED = 4_000_000
ROWS_AT_ONCE = 1000
PAD = b"\0" * (ORDER - 1)


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The byte n-gram that ends at each byte of each text, with the texts' starts and lengths.

    Between two texts lie ORDER - 1 numbers that belong to neither.
    """
    raw = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(PAD.join([b"", *raw]), dtype=np.uint8)
    sizes = np.array([len(r) for r in raw], dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes + ORDER - 1)[:-1]]).astype(np.int64)
    count = max(0, len(data) - ORDER + 1)
    codes = np.zeros(count, dtype=np.int64)
    for k in range(ORDER):
        codes = (codes << 8) | data[k : k + count]
    return codes, starts, sizes


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([c for _, c in parts]), len(grams)).astype(np.int64)


def corpus_grams(rows: DataFrame) -> DataFrame:
    """``lang``, ``gram`` and ``count``, its occurrences in the rows marked ``trained``.

    N-grams found only in other rows are listed with a count of zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def out() -> Iterator[pa.RecordBatch]:
            for lang, parts in found.items():
                grams, counts = _merged(parts)
                yield pa.record_batch([pa.array([lang] * len(grams)), pa.array(grams), pa.array(counts)], names=["lang", "gram", "count"])
            found.clear()

        for batch in batches:
            table = pa.Table.from_batches([batch])
            for at in range(0, len(table), ROWS_AT_ONCE):
                part = table.slice(at, ROWS_AT_ONCE).to_pandas()
                for (lang, trained), group in part.groupby(["lang", "trained"]):
                    codes, starts, sizes = _codes(group["text"].tolist())
                    inside = np.concatenate([codes[a : a + n] for a, n in zip(starts, sizes, strict=True)])
                    grams, counts = np.unique(inside, return_counts=True)
                    kept = found.setdefault(lang, [])
                    kept.append((grams, counts * int(trained)))
                    if len(kept) >= 16:
                        found[lang] = [_merged(kept)]
            if sum(len(g) for parts in found.values() for g, _ in parts) > GATHERED:
                yield from out()
        yield from out()

    counted = rows.select("lang", "text", "trained").mapInArrow(run, "lang string, gram long, count long")
    return counted.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _discounts(counts: DataFrame) -> DataFrame:
    """Per language, what is taken off counts of one, two and three or more."""
    n = [F.count_if(F.col("count") == k) for k in range(1, 5)]
    y = F.try_divide(n[0], n[0] + 2 * n[1])
    rules = [F.lit(k) - (k + 1) * y * F.try_divide(n[k], n[k - 1]) for k in range(1, 4)]
    # Small or odd counts of counts can leave the range that keeps probabilities positive.
    safe = [F.least(F.greatest(F.coalesce(r, F.lit(0.5 * k)), F.lit(0.1)), F.lit(k - 0.05)) for k, r in enumerate(rules, 1)]
    return counts.groupBy("lang").agg(*(d.alias(f"d{k}") for k, d in enumerate(safe, 1)))


def _last_bytes(gram: str, count: int) -> Column:
    return F.col(gram).bitwiseAND(F.lit((1 << 8 * count) - 1))


def gram_probabilities(grams: DataFrame) -> DataFrame:
    """The log-probability of each listed n-gram's last byte after the bytes before it."""
    counts = {ORDER: grams.where("count > 0")}
    for n in range(ORDER - 1, 0, -1):
        # Lower orders count in how many different surroundings an n-gram occurs.
        shorter = counts[n + 1].select("lang", _last_bytes("gram", n).alias("gram"))
        counts[n] = stored(shorter.groupBy("lang", "gram").agg(F.count("*").alias("count")), "counts")
    out = grams.select("lang", "gram", F.lit(1 / 256).alias("p"))
    for n in range(1, ORDER + 1):
        less = F.when(F.col("count") == 1, F.col("d1")).when(F.col("count") == 2, F.col("d2")).otherwise(F.col("d3"))
        known = counts[n].join(F.broadcast(_discounts(counts[n])), "lang").withColumn("less", less)
        known = known.select("lang", F.shiftright("gram", 8).alias("before"), F.col("gram").alias("here"), "count", "less")
        contexts = known.groupBy("lang", "before").agg(F.sum("count").alias("total"), F.sum("less").alias("spared"))
        out = out.withColumns({"here": _last_bytes("gram", n), "before": F.shiftright(_last_bytes("gram", n), 8)})
        out = out.join(contexts, ["lang", "before"], "left").join(known.drop("before"), ["lang", "here"], "left")
        own = F.coalesce((F.col("count") - F.col("less")) / F.col("total"), F.lit(0.0))
        out = out.select("lang", "gram", (own + F.coalesce(F.col("spared") / F.col("total"), F.lit(1.0)) * F.col("p")).alias("p"))
    return out.select("lang", "gram", F.log("p").alias("log_p"))


def _score_shard(rows: DataFrame, shard: DataFrame) -> DataFrame:
    """Each row's sum of the log-probabilities that the shard holds."""
    table = shard.select("lang", "gram", F.col("log_p").cast("float")).toArrow().sort_by([("lang", "ascending"), ("gram", "ascending")])
    sizes = {x["values"]: x["counts"] for x in pc.value_counts(table["lang"]).to_pylist()}
    grams, logs, chances, at = table["gram"].to_numpy(), table["log_p"].to_numpy(), {}, 0
    for lang in sorted(sizes, key=str.encode):
        chances[lang] = grams[at : at + sizes[lang]], logs[at : at + sizes[lang]]
        at += sizes[lang]
    shared = rows.sparkSession.sparkContext.broadcast(chances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for at in range(0, len(table), ROWS_AT_ONCE):
                part = table.slice(at, ROWS_AT_ONCE).to_pandas()
                for lang, group in part.groupby("lang"):
                    codes, starts, sizes = _codes(group["text"].tolist())
                    grams, logs = shared.value.get(lang, (np.zeros(0, np.int64), np.zeros(0, np.float32)))
                    scores = np.zeros(len(codes) + 1)
                    if len(grams):
                        place = np.minimum(np.searchsorted(grams, codes), len(grams) - 1)
                        scores[1:] = np.cumsum(np.where(grams[place] == codes, logs[place], 0), dtype=np.float64)
                    sums = scores[starts + sizes] - scores[starts]
                    yield pa.record_batch(
                        [pa.array(group["doc_id"], pa.int64(), from_pandas=True), pa.array([lang] * len(group)), pa.array(sizes), pa.array(sums)],
                        names=["doc_id", "lang", "size", "log_p"],
                    )

    return rows.select("doc_id", "lang", "text").mapInArrow(run, "doc_id long, lang string, size long, log_p double")


def trusted_documents(docs: DataFrame, labels: DataFrame, most: int | None = None) -> DataFrame:
    """``doc_id`` and ``lang`` of documents labelled good and not toxic, and which are ``trained`` on.

    One in HELD_OUT is never trained on; all others are. A caller who wants a smaller model can name
    the ``most`` documents to train on: each language has an equal part of them to fill, so that a
    rare one is not crowded out.
    """
    ids = labels.where("quality = 1 and toxic = 0").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    trusted = stored(docs.select("doc_id", "lang").join(ids, "doc_id").distinct(), "trusted")
    unseen = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    if most is None:
        return trusted.select("doc_id", "lang", (~unseen).alias("trained"))
    counts = trusted.groupBy("lang").agg(F.count("*").alias("documents"))
    share = F.lit(most / max(1, counts.count())) / F.col("documents")
    drawn = F.pmod(F.xxhash64(F.lit("share"), "doc_id"), F.lit(1 << 30)) < share * (1 << 30)
    return trusted.join(F.broadcast(counts), "lang").select("doc_id", "lang", (drawn & ~unseen).alias("trained"))


def training_rows(rows: DataFrame, trusted: DataFrame) -> DataFrame:
    """The rows of documents that are ``trained`` on.

    A small filter of their ids goes to every task, so that hardly any other text is shuffled.
    """
    chosen = trusted.where("trained").select("doc_id", "lang")
    bloom = blocked_bloom_filter(chosen.select(F.col("doc_id").alias("address")))
    hits = possible_hits(rows.withColumn("address", F.col("doc_id")), bloom)
    return hits.select(rows.columns).join(chosen, ["doc_id", "lang"])


def judge_quality(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity``, its language's ``threshold`` and whether it is ``kept``.

    ``docs`` has doc_id, text and lang; ``labels`` has doc_id, quality and toxic (0 or 1).
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("lang", F.lit("")).alias("lang"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    trusted = stored(trusted_documents(rows, labels), "trusted")
    # The n-grams of all rows are listed, those of training rows are counted.
    marked = rows.withColumn("trained", F.lit(False)).unionByName(training_rows(rows, trusted).withColumn("trained", F.lit(True)))
    grams = stored(corpus_grams(marked), "grams")
    chances = stored(gram_probabilities(grams), "gram-chances")
    shards = chances.count() // SHARD_GRAMS + 1
    number = F.pmod(F.xxhash64("lang", "gram"), F.lit(shards))
    parts = [stored(_score_shard(rows, chances.where(number == k)), "scores") for k in range(shards)]
    summed = reduce(DataFrame.unionAll, parts).groupBy("doc_id", "lang").agg(F.sum("log_p").alias("log_p"), F.sum("size").alias("size"))
    perplexity = F.exp(-F.try_divide("log_p", "size")).alias("perplexity")
    scored = summed.select("doc_id", "lang", perplexity)
    limits = scored.join(trusted.where("not trained"), ["doc_id", "lang"]).groupBy("lang").agg((MARGIN * F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000))).alias("threshold"))
    kept = F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    return scored.join(limits, "lang", "left").select("doc_id", "lang", "perplexity", "threshold", kept.alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """The documents that the classifier keeps, with all their columns."""
    rejected = judge_quality(docs, labels, quantile).where("not kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def judged_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's perplexity, the threshold of its language and the verdict."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "labels"))
    return judge_quality(docs, labels)
