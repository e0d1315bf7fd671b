"""Judging URLs by a list of host and path rules.

A listed address such as ``example.net/en/`` fits its host, all subdomains and every path that
starts with its own. Each URL is therefore looked up under all addresses that could fit it: its
host with leading labels taken off, and its path cut to the lengths that occur in the list. A
blocked Bloom filter of the list stands in front: it is small enough for every executor and each
look-up touches one block, so nearly all addresses that are not listed stop there. What passes is
joined with the list itself on the exact text, which removes the filter's false positives. The
longest listed address wins.

The filter has a fixed size, whatever the list's length; a longer list only lets more false
positives through to the join.

Defined results: a NULL URL or one without ``://`` has an empty host and path and fits nothing;
URLs that no rule fits get the default verdict; repeated pages are judged each on its own; of
rules listed twice with different verdicts, block wins; rules of equal length cannot both fit but
for different hosts, and then the later in text order wins; an empty list gives all the default;
columns other than page_id and url are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.storage import table_path

#: The filter has 2**15 blocks of 512 bits, 2 MB; a million addresses give 4 false hits in 10,000.
BLOCKS = 1 << 15
BLOCK_WORDS = 8
#: House rules for crawled pages: listed address and verdict.
PAGE_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)
URL_PARTS = r"^(?s:.*?)://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.translate(F.regexp_extract(url, URL_PARTS, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def _in_filter(address: str) -> list[Column]:
    """The address's block and its one bit in each word of the block."""
    bits = F.xxhash64(F.lit("bits"), address)
    places = [F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(BLOCK_WORDS)]
    block = F.pmod(F.xxhash64(address), F.lit(BLOCKS)).cast("int").alias("block")
    return [block, *(F.call_function("shiftleft", F.lit(1).cast("long"), p).alias(f"bit{i}") for i, p in enumerate(places))]


def blocked_bloom_filter(listed: DataFrame) -> DataFrame:
    """The non-empty blocks of a filter over the texts in ``listed.address``: at most 2 MB."""
    words = [F.bit_or(f"bit{i}").alias(f"word{i}") for i in range(BLOCK_WORDS)]
    return listed.select(*_in_filter("address")).groupBy("block").agg(*words)


def possible_hits(rows: DataFrame, bloom: DataFrame) -> DataFrame:
    """The rows whose ``address`` may be listed: all that are, and few others."""
    tagged = rows.select(*rows.columns, *_in_filter("address"))
    hits = tagged.join(F.broadcast(bloom), "block")
    for i in range(BLOCK_WORDS):
        hits = hits.where(F.col(f"word{i}").bitwiseAND(F.col(f"bit{i}")) != 0)
    return hits.select(*rows.columns)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, the longest fitting ``rule`` (or NULL) and the ``verdict``.

    ``rules`` has the columns ``address`` (host and path, such as ``example.net/en/``) and
    ``verdict`` (allow or block).
    """
    listed = rules.where("address != ''").groupBy("address").agg(F.max("verdict").alias("rule_verdict"))
    lengths = listed.select((F.length("address") - F.length(F.substring_index("address", "/", 1))).alias("n")).distinct()
    # One number for each length of a listed path, so no more than the longest path has characters.
    path_lengths = F.lit(sorted(row.n for row in lengths.collect())).cast("array<int>")

    # A parent with more labels than any listed host cannot be listed.
    most_labels = listed.agg(F.max(F.size(F.split(F.substring_index("address", "/", 1), r"\.")))).first()[0] or 1

    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    first = F.greatest(F.lit(1), F.size(labels) - most_labels + 1)
    parents = F.transform(F.sequence(first, F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(path_lengths, lambda n: n <= F.length("path"))
    addresses = judged.where("host != ''").select("host", "path").distinct()
    addresses = addresses.select("host", "path", F.explode(parents).alias("parent"), starts.alias("starts"))
    addresses = addresses.select("host", "path", "parent", F.explode("starts").alias("n"))
    addresses = addresses.select("host", "path", F.concat("parent", F.expr("substring(path, 1, n)")).alias("address"))
    fits = possible_hits(addresses, blocked_bloom_filter(listed)).join(listed, "address")
    longest = F.max(F.struct(F.length("address").alias("n"), "address", "rule_verdict")).alias("best")
    best = fits.groupBy("host", "path").agg(longest)
    return judged.join(best, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("best.address").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"),
    )


def judged_pages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled page's verdict under the house rules."""
    rules = spark.createDataFrame(PAGE_RULES, "address string, verdict string")
    return judge_urls(spark.read.parquet(table_path(tables_dir, "pages")), rules)
