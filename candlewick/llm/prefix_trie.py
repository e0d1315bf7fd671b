"""A trie of conversations that start alike, to see which turns training can share.

Every distinct sequence of first turns is a node; conversations that begin with it are its members.
The trie is built by van Emde Boas' recursion: sequences are cut at half their depth, the parts
before the cut get names, and the upper trie and the forests below it are built in the same way, side
by side, each job halving all parts at once. A part's name comes from its own turns and from the name of the
cut above it, so members of one node agree on it. Afterwards totals are grafted upward along the same
cuts: whatever the lower half holds is added to the upper half above it.

Jobs grow with the logarithm of the longest conversation, rows shrink by half with each cut, and no
conversation is ever gathered in one task. A subtree's nodes are counted once each, at their smallest member,
so that totals of a node are plain sums over its members, combined before they are shuffled.

Defined results: a NULL role or text counts as empty; turns are ordered by their number, NULL first,
and equal numbers by a digest of role and text; conversations listed without turns end at the root;
turns without a conversation are passed over; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.numbering import numbered
from candlewick.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Member ids joined to one text before a node's texts meet.
IDS_TOGETHER = 500


def _name(*parts: Column | str) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for each conversation and depth: the turn that leads there, its words, and whether it is the last."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        _name(F.octet_length(role).cast("string").cast("binary"), F.lit(b":"), role.cast("binary"), text.cast("binary")).alias("token"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    said = numbered(stored(said, "turns"), "conv_id", ["turn", "token"])
    said = said.select("conv_id", (F.col("place") + 1).alias("depth"), "token", "words", (F.col("place") + 1 == F.col("n")).alias("last"))
    start = [F.lit(0).cast("long").alias("depth"), F.lit(b"").alias("token"), F.lit(0).cast("long").alias("words")]
    roots = said.where("depth = 1").select("conv_id", *start, F.lit(False).alias("last"))
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        roots = roots.unionAll(silent.join(roots, "conv_id", "left_anti").select("conv_id", *start, F.lit(True).alias("last")))
    return stored(said.unionAll(roots), "steps")


def _halved(
    steps: DataFrame,
    start: Column,
    merged: Callable[[Column, Column], Column],
    upper: Callable[[Column, Column], Column],
    lower: Callable[[Column, Column], Column],
) -> DataFrame:
    """Tell each step (``conv_id``, ``depth``, ``value``) what lies outside it, by halving.

    ``merged`` sums up the two halves of a part. Going down again, ``upper`` and ``lower`` say what a
    half gets from what lies outside of the whole part and from the other half (NULL if there is none).
    The top part gets ``start``; the result is in the column ``outside``.
    """
    part = steps.select("conv_id", F.col("depth").alias("part"), "value")
    halves, width = [], steps.agg(F.max("depth")).first()[0] or 0
    while width:
        width >>= 1
        half = [F.max(F.when(F.col("part") % 2 == k, F.col("value"))).alias(name) for k, name in enumerate(("left", "right"))]
        pairs = part.groupBy("conv_id", F.shiftright("part", 1).alias("part")).agg(*half)
        halves.append(stored(pairs, "halves"))
        part = halves[-1].select("conv_id", "part", merged(F.col("left"), F.col("right")).alias("value"))
    outside = part.select("conv_id", "part", start.alias("outside"))
    for pairs in reversed(halves):
        both = pairs.join(outside, ["conv_id", "part"])
        first = F.struct((F.col("part") * 2).alias("part"), upper(F.col("outside"), F.col("right")).alias("outside"))
        second = F.struct((F.col("part") * 2 + 1).alias("part"), lower(F.col("outside"), F.col("left")).alias("outside"))
        children = F.array_compact(F.array(first, F.when(F.col("right").isNotNull(), second)))
        outside = both.select("conv_id", F.inline(children))
    return stored(outside.withColumnRenamed("part", "depth"), "outside")


def _named(steps: DataFrame) -> DataFrame:
    """The steps with ``name``, equal for conversations whose turns agree down to that depth."""
    before = _halved(
        steps.withColumn("value", F.col("token")),
        start=F.lit(b""),
        merged=lambda left, right: _name(left, F.coalesce(right, F.lit(b""))),
        upper=lambda outside, right: outside,
        lower=lambda outside, left: _name(outside, left),
    )
    return stored(steps.join(before, ["conv_id", "depth"]).withColumn("name", _name("outside", "token")).drop("outside", "token"), "named")


def _below(weights: DataFrame) -> DataFrame:
    """For each step, the ``saved`` words and ``leaves`` that its conversation counts from there on."""
    none = F.struct(F.lit(0).cast("long").alias("saved"), F.lit(0).cast("long").alias("leaves"))

    def plus(a: Column, b: Column) -> Column:
        b = F.coalesce(b, none)
        return F.struct((a.saved + b.saved).alias("saved"), (a.leaves + b.leaves).alias("leaves"))

    value = weights.withColumn("value", F.struct("saved", "leaves"))
    after = _halved(value, start=none, merged=plus, upper=plus, lower=lambda outside, left: outside)
    total = plus(F.col("value"), F.col("outside"))
    return value.join(after, ["conv_id", "depth"]).select("conv_id", "depth", "name", "children", total.alias("total"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each name's texts as they pass by, one after the other with commas between."""
    now, state = None, None

    def row() -> pa.RecordBatch:
        return pa.record_batch([pa.array([now], pa.binary()), pa.array([state.hexdigest()])], names=["name", "ends_sha256"])

    for batch in batches:
        for name, ids in zip(batch.column("name").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if name == now:
                state.update(b",")
            else:
                if now:
                    yield row()
                now, state = name, hashlib.sha256()
            state.update(ids.encode())
    if now:
        yield row()


def _ends(named: DataFrame) -> DataFrame:
    """For each name that conversations end at, a digest of their ids in ascending order."""
    ends = numbered(named.where("last").select("name", "conv_id"), "name", ["conv_id"])
    some = ends.groupBy("name", F.expr(f"place div {IDS_TOGETHER}").alias("run")).agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    some = some.select("name", "run", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    return some.repartition("name").sortWithinPartitions("name", "run").select("name", "ids").mapInArrow(_digests, "name binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may list ids that have no turns. A node is known by its ``conv_id`` (its
    smallest member) and ``depth``; ``parent_conv_id`` names its parent, one turn less deep. ``n_convs``
    counts members, ``n_children`` and ``n_leaves`` the next turns and the different ends below.
    ``saved_tokens`` are the words that members repeat from there on, and ``ends_sha256`` digests the ids of
    conversations that end at the node.
    """
    named = _named(_steps(turns, conversations))
    nodes = named.groupBy("name").agg(
        F.min("conv_id").alias("conv_id"),
        F.min("depth").alias("depth"),
        F.count("*").alias("n_convs"),
        F.max("words").alias("words"),
        F.count_if("last").alias("n_ends"),
    )
    nodes = stored(nodes, "nodes")
    zero = F.lit(0).cast("long")
    own = [((F.col("n_convs") - 1) * F.col("words")).alias("saved"), (F.col("n_convs") == F.col("n_ends")).cast("long").alias("leaves")]
    weights = nodes.select("conv_id", "depth", *own, zero.alias("children")).unionAll(
        nodes.where("depth > 0").select("conv_id", F.col("depth") - 1, zero, zero, zero + 1)
    )
    weights = weights.groupBy("conv_id", "depth").agg(*(F.sum(c).alias(c) for c in ("saved", "leaves", "children")))
    weighted = stored(named.select("conv_id", "depth", "name").join(weights, ["conv_id", "depth"], "left").na.fill(0), "weights")
    totals = _below(weighted).groupBy("name").agg(
        F.sum("children").alias("n_children"), F.sum("total.leaves").alias("n_leaves"), F.sum("total.saved").alias("saved_tokens")
    )
    above = nodes.where("depth > 0").select(F.col("name").alias("child"), "conv_id", (F.col("depth") - 1).alias("depth"))
    above = above.join(named.select("conv_id", "depth", "name"), ["conv_id", "depth"]).select("child", "name")
    parents = above.join(nodes.select("name", F.col("conv_id").alias("parent_conv_id")), "name").select(F.col("child").alias("name"), "parent_conv_id")
    joined = nodes.join(totals, "name").join(parents, "name", "left").join(_ends(named), "name", "left")
    return joined.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
