"""A Merkle manifest of a dataset: one digest for all rows, and for each row a proof that it belongs.

Each source's rows form a tree in the order of their ids: up to 16 consecutive nodes are hashed
into their parent until one is left. The sources' digests, in order, form the tree above them, whose
top is the root. Publishing the root fixes every row. Whoever holds a row and its proof (the digests
beside its path to the root) can check the row without the rest of the dataset.

A level is built by pivoting slots: conditional aggregates spread the children of each parent into
16 columns. All of them together give the parent's digest; all but a child's own are its siblings.
Each level is a sixteenth of the one below, and a parent never gathers more than 16 rows, however
large its source is.

Defined results: NULL values differ from empty ones; rows without an id come first in their source,
and repeated ids follow the order of their digests; a NULL source is a source of its own; one row
alone is its own root; an empty table gives no rows; only the columns named take part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.numbering import numbered
from candlewick.llm.stored import stored

FANOUT = 16
SLOTS = [f"slot{i}" for i in range(FANOUT)]
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column | str) -> Column:
    """SHA-256, as lowercase hex, of the parts one after the other; NULL parts are left out."""
    return F.sha2(F.concat_ws("", *parts), 256)


def row_digest(values: list[Column]) -> Column:
    """Digest of a row's values, each written with its length so that no two rows read alike."""
    texts = [value.cast("string") for value in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a row's digest and its proof lead to."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda at, step: digest(step.left, at, step.right))


def proof_digest(proof: Column | str) -> Column:
    """One digest of all siblings in a proof, from the row's own level up, left to right."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step.left, step.right)), ""))


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels above ``nodes`` (tree, place, n, digest), and each tree's top digest."""
    levels, tops = [], nodes.where("n = 1").select("tree", "digest")
    most = nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        spread = [F.max(F.when(F.col("place") % FANOUT == i, F.col("digest"))).alias(slot) for i, slot in enumerate(SLOTS)]
        parent = [F.expr(f"place div {FANOUT}").alias("place"), F.expr(f"(n + {FANOUT - 1}) div {FANOUT}").alias("n")]
        level = nodes.where("n > 1").groupBy("tree", *parent).agg(*spread).withColumn("digest", digest(*SLOTS))
        nodes = stored(level, "manifest-level")
        levels.append(nodes)
        tops = tops.unionAll(nodes.where("n = 1").select("tree", "digest"))
        most = -(-most // FANOUT)
    return levels, tops


def _siblings(slot: Column) -> Column:
    """The digests left and right of a node among its parent's ``children``."""
    left = F.concat_ws("", *(F.when(slot > i, F.col(f"children.{name}")) for i, name in enumerate(SLOTS)))
    right = F.concat_ws("", *(F.when(slot < i, F.col(f"children.{name}")) for i, name in enumerate(SLOTS)))
    return F.struct(left.alias("left"), right.alias("right"))


def _prove(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Give each node its siblings on the way up, followed by what ``tops`` says of its tree.

    Proofs are passed down from the top, one level after the other. ``tops`` has one row for each
    ``tree``, with the ``proof`` above it and any columns that its nodes should carry.
    """
    known = [c for c in tops.columns if c not in ("tree", "proof")]
    above = None
    for level in [*reversed(levels), nodes]:
        proved = level.where("n = 1").join(tops, "tree").select(*level.columns, *known, "proof")
        if above is not None:
            parents = above.select("tree", F.col("place").alias("parent"), F.struct(*SLOTS).alias("children"), *known, "proof")
            below = level.where("n > 1").withColumn("parent", F.expr(f"place div {FANOUT}")).join(parents, ["tree", "parent"])
            proof = F.concat(F.array(_siblings(F.col("place") % FANOUT)), "proof").alias("proof")
            proved = proved.unionAll(below.select(*level.columns, *known, proof))
        above = proved if level is nodes else stored(proved, "manifest-proofs")
    return above


def manifest(rows: DataFrame) -> DataFrame:
    """Prove each row of ``rows``, which has the columns ``source``, ``doc_id`` and ``leaf``.

    Adds ``subroot`` (the source's digest), ``root`` and ``proof``: for each level on the way up,
    the siblings to the ``left`` and to the ``right``, joined. Further columns are carried along.
    ``rows`` is read more than once, so store it if its digests are not yet computed.
    """
    # An empty text for the NULL source and "=" before every other keeps them apart and in order.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = numbered(rows.withColumns({"tree": tree, "digest": F.col("leaf")}), "tree", ["doc_id", "digest"])
    levels, subroots = _grow(leaves)
    sources = stored(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "manifest-sources")
    sources = numbered(sources, "tree", ["name"])
    upper, top = _grow(sources)
    nothing = F.array().cast("array<struct<left: string, right: string>>")
    sources = _prove(sources, upper, top.select("tree", F.col("digest").alias("root"), nothing.alias("proof")))
    sources = stored(sources.select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"), "manifest-sources")
    return _prove(leaves, levels, sources).select(*rows.columns, "subroot", "root", "proof")


def document_digest(text: Column | None = None) -> Column:
    """A document's leaf; ``text`` stands in for its text, to check a copy against the manifest."""
    values = {name: F.col(name) for name in DOCUMENT_COLUMNS}
    if text is not None:
        values["text"] = text
    return row_digest(list(values.values()))


def document_leaves(docs: DataFrame, **others: Column) -> DataFrame:
    """``doc_id``, ``source`` and ``leaf`` of every document, stored, with ``others`` beside them."""
    ids = [F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source")]
    more = [value.alias(name) for name, value in others.items()]
    return stored(docs.select(*ids, document_digest().alias("leaf"), *more), "manifest-leaves")
