"""Decontamination, prefix tries and manifests against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.llm import decontamination, merkle_manifest
from candlewick.llm.numbering import numbered
from candlewick.llm.prefix_trie import prefix_trie
from candlewick.llm.suffix_array import SuffixArray

DOCS = "doc_id long, text string, source string, lang string, n_chars long, items string, root string"


def _words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _hits(text, items):
    words, hit, named = _words(text), set(), set()
    for item_id, item in items:
        own = _words(item)
        size = min(10, len(own))
        windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
        for k in range(len(words) - size + 1):
            if tuple(words[k : k + size]) in windows:
                hit |= set(range(k, k + size))
                named |= {item_id} - {None}
    return len(words), len(hit), named


@pytest.fixture(scope="module")
def passages():
    pick = random.Random(8)
    vocabulary = [f"w{k}" for k in range(30)] + ["Été", "日本"]
    items = [(str(k), " ".join(pick.choices(vocabulary, k=pick.choice([3, 9, 10, 25, 60])))) for k in range(15)]
    items += [("4", items[3][1]), (None, items[5][1] + " w1"), ("900", None), ("901", "--- !"), ("902", "")]
    texts = [" ".join(pick.choices(vocabulary, k=pick.randint(0, 80))) for _ in range(40)]
    for _, item in items[:17]:
        at = pick.randint(0, 5)
        texts.append(f"{pick.choice(texts)}. {' '.join(item.upper().split()[at:])}, {pick.choice(texts)}")
    texts += [texts[-1]] * 6 + [None, "", "\x00?", "x" * 3_000_000, "w1 " * 5_000]
    return items, texts


@pytest.mark.parametrize("block", [1 << 24, 400])
def test_passages_of_a_test_set(spark, passages, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", block)
    items, texts = passages
    docs = spark.createDataFrame([(k, t, None, None, None, "clash", "clash") for k, t in enumerate(texts)], DOCS).repartition(3)
    table = spark.createDataFrame(items, "item_id string, text string")
    rows = decontamination.benchmark_passages(docs, table).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n_words, n_hit, named = _hits(texts[row.doc_id], items)
        assert (row.n_words, sum(s.stop - s.start for s in row.spans), set(row["items"])) == (n_words, n_hit, named)
        assert (row.longest > 0) == (n_hit > 0) and row.longest <= n_hit
    clean = {r.doc_id for r in decontamination.remove_contaminated(docs, table).collect()}
    assert clean == {r.doc_id for r in rows if not r.spans}
    assert decontamination.benchmark_passages(docs.limit(0), table).count() == 0
    assert decontamination.benchmark_passages(docs, table.limit(0)).where("longest > 0").count() == 0


def test_suffixes_find_their_longest_match():
    random_ = np.random.default_rng(1)
    text, asked = (np.append(random_.integers(1, 4, 300), 0) for _ in range(2))
    text[[50, 51, 200]] = 0
    starts = np.flatnonzero(text)
    array = SuffixArray(text, starts, depth=300)
    low, high, length, *far = array.match(asked, np.arange(300), np.full(300, 4))

    def shared(a: int, b: int) -> int:
        n = 0
        while asked[a + n] and asked[a + n] == text[b + n]:
            n += 1
        return n

    for k in range(300):
        common = {int(s): shared(k, s) for s in starts}
        assert length[k] == max(common.values())
        assert set(array.order[low[k] : high[k]]) == {s for s, n in common.items() if n >= 4}
        assert set(array.order[far[0][k] : far[1][k]]) == {s for s, n in common.items() if n == length[k]}


def test_prefix_trie(spark):
    pick = random.Random(3)
    # Turns are invented for the test.
    talks = {c: [(pick.choice(["user", "bot"]), pick.choice(["a b", "c", ""])) for _ in range(pick.randint(1, 13))] for c in range(60)}
    talks |= {c: talks[7] for c in range(100, 900)} | {2_000: []}
    rows = [(c, None if k == 0 else k, role, text or None, "clash") for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "x", "")], "conv_id long, turn long, role string, text string, name string")
    everyone = spark.createDataFrame([(c,) for c in [*talks, None, 7]], "conv_id long")
    members, children = defaultdict(list), defaultdict(set)
    for c, said in talks.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(c)
            if depth:
                children[tuple(said[: depth - 1])].add(tuple(said[:depth]))
    want, below = set(), {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
        below[node] = (own + sum(below[c][0] for c in children[node]), sum(below[c][1] for c in children[node]) or 1)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        want.add((min(members[node]), len(node), parent, len(members[node]), len(children[node]), below[node][1], below[node][0], digest))
    assert {tuple(r) for r in prefix_trie(turns, everyone).collect()} == want
    assert prefix_trie(turns.limit(0)).count() == 0


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves: list[str]) -> str:
    while len(leaves) > 1:
        leaves = [_hash(*leaves[k : k + 16]) for k in range(0, len(leaves), 16)]
    return leaves[0]


def test_manifest_proves_every_row(spark):
    sizes = {None: 3, "": 1, "a": 300, "B": 16, "é": 17}
    rows = [(k, None if k % 7 == 0 else f"text {k}", source, "en", k, None, "clash") for source, n in sizes.items() for k in range(n)]
    docs = spark.createDataFrame([*rows, rows[5], (None, "x", "a", None, None, None, None)], DOCS).repartition(5)
    leaves = merkle_manifest.document_leaves(docs)
    by_source = defaultdict(list)
    for row in leaves.collect():
        by_source[row.source].append((row.doc_id is not None, row.doc_id, row.leaf))
    tops = {s: _tree([leaf for *_, leaf in sorted(rows, key=lambda r: (r[0], r[1] or 0, r[2]))]) for s, rows in by_source.items()}
    root = _tree([tops[s] for s in (None, "", "B", "a", "é")])
    found = merkle_manifest.manifest(leaves).withColumn("folded", merkle_manifest.folded_root("leaf", "proof")).collect()
    assert len(found) == len(rows) + 2
    assert all(r.subroot == tops[r.source] and r.root == r.folded == root for r in found)
    one = spark.createDataFrame([rows[0]], DOCS)
    single = merkle_manifest.manifest(merkle_manifest.document_leaves(one)).first()
    assert single.leaf == single.subroot == single.root and single.proof == []
    fields = "".join("-" if v is None else f"{len(str(v))}:{v}" for v in (0, None, "en", 0, None))
    assert single.leaf == _hash(fields)
    assert merkle_manifest.manifest(merkle_manifest.document_leaves(docs.limit(0))).count() == 0


def test_numbers_are_gapless(spark):
    rows = spark.range(5_000).select((F.col("id") % 3 == 0).cast("string").alias("g"), (F.col("id") % 90).alias("x"))
    for (_, n), places in numbered(rows, "g", ["x"]).toPandas().groupby(["g", "n"]):
        assert places.sort_values("place").place.tolist() == list(range(n)) and places.sort_values("place").x.is_monotonic_increasing
