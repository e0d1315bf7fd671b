"""Approximate nearest neighbours by largest inner product, with multi-probe p-stable hashing.

Vectors are put on the unit sphere with one extra coordinate, which turns the largest inner
product into the smallest distance. Each hash table projects them on a few random directions and
cuts every projection into intervals; a bucket is one interval per direction. A query visits the
buckets around its own in the order of the estimated chance that a neighbour lies there, until
those chances add up to the wanted recall. The candidates of all tables are merged and ranked by
the exact inner product of the original vectors.

The typical neighbour's distance, from which the chances follow, is measured with at most
``SAMPLE`` queries against all rows; the index holds every row. Queries that find too few vectors,
or only ones much farther away than that, are searched again with wider intervals, and those that
this does not help against all rows. Equal vectors are indexed once with their smallest ids, as no
others can be among the nearest. Large buckets are split into
blocks, and queries and blocks are dealt to shards of bounded size, where they are compared as
matrices.

Defined results: vectors that are NULL, zero, of another length than most, or hold NULL or
non-finite numbers take no part; ties go to the smaller vec_id; with too few candidates all are
returned; repeated rows with one vec_id count once; an empty table gives no rows; other columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import product
from math import erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from candlewick.llm.stored import stored
from candlewick.storage import table_path

NEAREST = 20
TABLES = 2
DIRECTIONS = 4
RECALL = 0.96
#: Queries that measure how far neighbours typically are.
SAMPLE = 256
BLOCK_ROWS = 2048
#: Vectors compared in one shard. Fewer, larger shards send back fewer rows for each query.
SHARD_BYTES = 1 << 25
#: Queries whose neighbours are so many times farther away than expected are searched again.
FAR = 1.25
#: Intervals so wide that all vectors share one bucket.
EVERYTHING = 1e6
#: Below every score.
LOWEST = -1e300
#: Scores are equal within this share of their size.
TIED = 1e-12
SEED = 20
#: Buckets to look at on each side of the query's own, in each direction.
REACH = 3
#: One interval's number takes 15 bits of a bucket's key.
KEY_BITS = 15


def usable_vectors(rows: DataFrame, size: int | None = None) -> DataFrame:
    """``vec_id`` and ``vec`` of the rows that take part, one for each vec_id.

    Without a ``size``, vectors of the commonest length take part.
    """
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vec"))
    bad = F.exists("vec", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("vec").isNotNull() & ~bad & F.exists("vec", lambda x: x != 0))
    if size is None:
        common = rows.groupBy(F.size("vec").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
        size = common["size"] if common else 0
    return rows.where(F.size("vec") == size).dropDuplicates(["vec_id"])


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _best(scores: np.ndarray, count: int) -> np.ndarray:
    """Column numbers of the ``count`` largest scores of each row, in any order."""
    if scores.shape[1] <= count:
        return np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
    return np.argpartition(scores, -count, axis=1)[:, -count:]


def _first(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Column numbers of the ``count`` largest scores of each row; of equal ones, the smaller ids.

    Products of different vectors may differ in their last digits where they should be equal.
    """
    top = _best(scores, count)
    if scores.shape[1] > count:
        last = np.take_along_axis(scores, top, axis=1).min(axis=1, keepdims=True)
        lowest = last - TIED * np.maximum(1, np.abs(last))
        # Places without a vector (-1) need no order among themselves.
        for row in np.flatnonzero(((scores >= lowest) & (ids >= 0)).sum(axis=1) > count):
            tied = np.abs(scores[row] - last[row]) <= last[row] - lowest[row]
            top[row] = np.lexsort((ids[row], -np.where(tied, last[row], scores[row])))[:count]
    return top


def neighbour_distance(vectors: DataFrame, queries: DataFrame, nearest: int, longest: float, share: float) -> float:
    """Distance on the unit sphere within which this share of sampled queries has its neighbours."""
    sample = queries.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toPandas()
    asked = np.stack(sample.vec.to_numpy())
    asked /= np.linalg.norm(asked, axis=1, keepdims=True) * longest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = asked @ _matrix(batch.column("vec")).T
                top = np.take_along_axis(scores, _best(scores, nearest + 1), axis=1)
                number = np.repeat(np.arange(len(asked)), top.shape[1])
                yield pa.record_batch([pa.array(number), pa.array(top.ravel())], names=["query", "score"])

    scores = vectors.select("vec").mapInArrow(run, "query long, score double")
    # The query itself comes first, so its last neighbour is one further down.
    ranked = scores.withColumn("rank", F.row_number().over(W.partitionBy("query").orderBy(F.desc("score"))))
    last = ranked.where(F.col("rank") <= nearest + 1).groupBy("query").agg(F.min("score").alias("score"))
    cosine = last.agg(F.percentile("score", 1 - share)).first()[0]
    return max(sqrt(max(2 - 2 * cosine, 0)), 1e-3)


class Hashing:
    """The random directions and intervals of all tables, for vectors of one length."""

    def __init__(self, size: int, longest: float, distance: float):
        random = np.random.default_rng(SEED)
        self.directions = random.normal(size=(size + 1, TABLES * DIRECTIONS))
        self.shift = random.uniform(size=TABLES * DIRECTIONS)
        self.longest, self.width = longest, distance
        steps = np.array(list(product(range(-REACH, REACH + 1), repeat=DIRECTIONS)))
        self.steps = steps
        self.recall = 1 - (1 - RECALL) ** (1 / TABLES)

    def places(self, vectors: np.ndarray, *, queries: bool) -> np.ndarray:
        """Projections in interval widths; queries are scaled to the sphere, others lifted onto it."""
        if queries:
            unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            last = np.zeros((len(unit), 1))
        else:
            unit = vectors / self.longest
            last = np.sqrt(np.maximum(0, 1 - np.square(unit).sum(axis=1, keepdims=True)))
        return np.hstack([unit, last]) @ self.directions / self.width + self.shift

    @staticmethod
    def key(table: int, cells: np.ndarray) -> np.ndarray:
        """One number for a table's bucket."""
        half = 1 << (KEY_BITS - 1)
        cells = np.clip(cells, -half, half - 1).astype(np.int64) + half
        return (cells << (KEY_BITS * np.arange(DIRECTIONS))).sum(axis=-1) * TABLES + table

    def probes(self, place: np.ndarray, table: int) -> np.ndarray:
        """A query's buckets in one table, likeliest first, up to the wanted recall."""
        own = place[table * DIRECTIONS : (table + 1) * DIRECTIONS]
        cell = np.floor(own)
        edges = cell[:, None] + np.arange(-REACH, REACH + 2) - own[:, None]
        below = np.vectorize(lambda x: (1 + erf(x / sqrt(2))) / 2)(edges)
        chance = np.diff(below, axis=1)
        chances = chance[np.arange(DIRECTIONS), self.steps + REACH].prod(axis=1)
        order = np.argsort(-chances, kind="stable")
        wanted = np.searchsorted(np.cumsum(chances[order]), self.recall) + 1
        return self.key(table, cell + self.steps[order[:wanted]])


def _index(vectors: DataFrame, hashing: Hashing) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = np.floor(hashing.places(_matrix(batch.column("vec")), queries=False))
                for table in range(TABLES):
                    keys = hashing.key(table, cells[:, table * DIRECTIONS : (table + 1) * DIRECTIONS])
                    yield pa.record_batch([pa.array(keys), *batch.columns], names=["bucket", "vec_id", "vec"])

    return vectors.select("vec_id", "vec").mapInArrow(run, "bucket long, vec_id long, vec array<double>")


def _probed(queries: DataFrame, hashing: Hashing) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                places = hashing.places(_matrix(batch.column("vec")), queries=True)
                found = [hashing.probes(p, t) for p in places for t in range(TABLES)]
                ids = np.repeat(np.repeat(batch.column("vec_id").to_numpy(), TABLES), [len(x) for x in found])
                likeliest = np.concatenate([np.arange(len(x)) == 0 for x in found])
                columns = [pa.array(ids), pa.array(np.concatenate(found)), pa.array(likeliest)]
                yield pa.record_batch(columns, names=["query_id", "bucket", "likeliest"])

    return queries.select("vec_id", "vec").mapInArrow(run, "query_id long, bucket long, likeliest boolean")


def _compare(nearest: int):
    """Within one shard: each query's best vectors among the blocks that it visits."""

    def run(index: pa.Table, asked: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not index.num_rows or not asked.num_rows:
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names=names)
        index = index.sort_by("block")
        vectors, ids = _matrix(index["vec"]), np.append(index["vec_id"].to_numpy(), -1)
        blocks, first = np.unique(index["block"].to_numpy(), return_index=True)
        ends = [*first[1:], len(vectors)]
        queries, visits = _matrix(asked["vec"]), asked["blocks"].combine_chunks()
        visitor = np.repeat(np.arange(len(queries)), visits.value_lengths().to_numpy())
        visited = visits.flatten().to_numpy()
        order = np.argsort(visited, kind="stable")
        visitor, visited = visitor[order], visited[order]
        # Only vectors that are not below the query's floor come in.
        floor = asked["floor"].to_numpy()
        best = np.repeat((floor - TIED * np.maximum(1, np.abs(floor)))[:, None], nearest, axis=1)
        where = np.full((len(queries), nearest), -1)
        for block, start, end in zip(blocks, first, ends, strict=True):
            low, high = np.searchsorted(visited, [block, block + 1])
            for at in range(low, high, BLOCK_ROWS):
                rows = visitor[at : min(at + BLOCK_ROWS, high)]
                scores = np.hstack([best[rows], queries[rows] @ vectors[start:end].T])
                places = np.hstack([where[rows], np.broadcast_to(np.arange(start, end), (len(rows), end - start))])
                top = _first(scores, ids[places], nearest)
                best[rows] = np.take_along_axis(scores, top, axis=1)
                where[rows] = np.take_along_axis(places, top, axis=1)
        query, column = np.nonzero(where >= 0)
        found = where[query, column]
        # Extended precision makes a pair's score the same wherever it is computed.
        exact = (queries[query].astype(np.longdouble) * vectors[found]).sum(axis=1).astype(np.float64)
        return pa.table([asked["vec_id"].to_numpy()[query], ids[found], exact], names=names)

    return run


def _search(distinct: DataFrame, asked: DataFrame, hashing: Hashing, count: int, nearest: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the nearest vectors in the buckets visited.

    Each query visits its likeliest bucket in each table first. The last of its nearest there is the
    floor that vectors in all other buckets must reach, so that however many shards a query visits,
    few vectors come back from them.
    """
    index = _index(distinct, hashing)
    sizes = stored(index.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts")), "buckets")
    shards = max(1, count * TABLES * 8 * len(hashing.directions) // SHARD_BYTES)
    block = F.xxhash64("bucket", "part")
    shard = F.pmod(F.col("block"), F.lit(shards)).alias("shard")
    index = index.join(sizes, "bucket").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
    index = index.withColumn("block", block).select(shard, "block", "vec_id", "vec")
    visits = _probed(asked, hashing).join(sizes, "bucket")
    visits = visits.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("block", block)
    visits = stored(visits.select("query_id", "likeliest", "block", shard), "visits")
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    asked = asked.withColumn("floor", F.lit(LOWEST))

    def compared(visits: DataFrame, asked: DataFrame) -> DataFrame:
        visits = visits.groupBy("query_id", "shard").agg(F.collect_list("block").alias("blocks"))
        visits = visits.join(asked, visits.query_id == asked.vec_id).select("shard", "vec_id", "vec", "floor", "blocks")
        # A vector may come up once for each table, so this many hold at least nearest + 1 different ones.
        found = index.groupBy("shard").cogroup(visits.groupBy("shard")).applyInArrow(
            _compare(TABLES * (nearest + 1)), "query_id long, vec_id long, score double"
        )
        ranked = found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest + 1)
        return stored(ranked, "neighbours")

    near = compared(visits.where("likeliest"), asked)
    floors = near.where(F.col("rank") == nearest + 1).select("query_id", F.col("score").alias("reached"))
    asked = asked.join(floors, asked.vec_id == floors.query_id, "left")
    found = near.unionAll(compared(visits.where("not likeliest"), asked.select("vec_id", "vec", F.coalesce("reached", "floor").alias("floor"))))
    found = found.drop("rank").distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest + 1)
    found = found.join(distinct.select("vec_id", "copies"), "vec_id").select("query_id", "score", F.explode("copies").alias("vec_id"))
    found = found.where("vec_id != query_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's nearest vectors.

    Both tables have ``vec_id`` and ``embedding``; a query is never its own neighbour.
    """
    schema = "query_id long, rank int, vec_id long, score double"
    rows = stored(usable_vectors(vectors), "vectors")
    norm = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda a, x: a + x * x))
    count, size, longest = rows.agg(F.count("*"), F.max(F.size("vec")), F.max(norm)).first()
    asked = stored(usable_vectors(queries, size or 0), "queries")
    if not count or asked.isEmpty():
        return rows.sparkSession.createDataFrame([], schema)

    smallest = F.row_number().over(W.partitionBy("vec").orderBy("vec_id"))
    distinct = rows.withColumn("copy", smallest).where(F.col("copy") <= nearest + 1)
    distinct = distinct.groupBy("vec").agg(F.min("vec_id").alias("vec_id"), F.collect_list("vec_id").alias("copies"))
    distinct = stored(distinct, "distinct-vectors")

    results, share, left, before = [], 0.5, asked.count(), None
    while left:
        # Queries that wider intervals did not help are compared with all rows.
        everything = before is not None and left > before / 2
        width = EVERYTHING if everything else neighbour_distance(rows, asked, nearest, longest, share)
        found = stored(_search(distinct, asked, Hashing(size, longest, width), count, nearest), "neighbours")
        if everything:
            results.append(found)
            break
        last = found.groupBy("query_id").agg(F.count("*").alias("found"), F.min("score").alias("score"))
        apart = 2 - 2 * F.col("score") / (norm * longest)
        done = (F.col("found") >= min(nearest, count - 1)) & (apart <= (FAR * width) ** 2)
        again = asked.join(last, asked.vec_id == last.query_id, "left").where(~F.coalesce(done, F.lit(False)))
        asked = stored(again.select("vec_id", "vec"), "queries")
        results.append(found.join(asked.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti"))
        share, before, left = 0.9, left, asked.count()
    return reduce(DataFrame.unionAll, results).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    rows = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return nearest_neighbours(rows, rows.where("vec_id % 20 = 0"))
