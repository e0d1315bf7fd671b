"""Corpus operators on whole texts against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlewick.llm import (
    exact_dedup,
    licence_scan,
    packing,
    quality_model,
    sentencepiece_bpe,
    simhash_dedup,
    substring_dedup,
)

SCHEMA = "doc_id long, text string, lang string, simhash string, component string, seeds string"


def made_up_texts() -> list[str | None]:
    """Invented prose with copies, near copies, shared passages and odd texts."""
    pick = random.Random(5)
    words = [f"{a}{b}" for a in ("ta", "ri", "mo", "el", "un") for b in ("sen", "dor", "lik", "Wa", "é.", "\tx", "12")]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 300))) for _ in range(60)]
    passage = " ".join(pick.choices(words, k=70))
    texts += [f"{texts[k]} {passage} {texts[k + 1]}" for k in range(12)]
    texts += [texts[0]] * 5 + [texts[61].replace("tasen", "other", 1), texts[62] + " more"]
    texts += ["same " * 400 + "end", "same " * 130, "two words " * 90]
    return [*texts, None, None, "", " \n ", "\x00", "a" * 30_000, " " * 2_000 + "b", "x  y   z ", "▁ ▁▁", "a <|endoftext|>  b<|endoftext|>", "one\ntwo\n\none"]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate(made_up_texts(), start=3))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None, "clash", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_encoding_equals_the_library(docs, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for row in sentencepiece_bpe.encode_documents(docs).collect():
        ids = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids)


def test_exact_duplicates(spark, docs, texts, tmp_path):
    path = str(tmp_path / "docs")
    docs.write.parquet(path)
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text or ""].append(i)
    want = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    for digest in (exact_dedup._sha256, lambda text: F.substring(text, 1, 2)):
        rows = exact_dedup.exact_duplicates(spark, path, digest=digest).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == want
        assert len(rows) == len(texts)


def test_known_digests_survive_between_runs(spark, tmp_path):
    path, state = str(tmp_path / "docs"), str(tmp_path / "state")
    spark.createDataFrame([(1, "same"), (2, "other")], "doc_id long, text string").write.parquet(path)
    assert exact_dedup.update_digests(spark, path, state).count() == 2
    spark.createDataFrame([(5, "same")], "doc_id long, text string").write.mode("append").parquet(path)
    known = {r.kept.doc_id: r.copies for r in exact_dedup.update_digests(spark, path, state).collect()}
    assert known == {5: 2, 2: 1}


def _simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    width = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + width]), 42) for k in range(len(words) - width + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, texts):
    prints = {i: _simhash(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    rows = simhash_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: (r.simhash % 2**64, r.component_id) for r in rows} == {i: (prints[i], group[i]) for i in prints}


@pytest.mark.parametrize("bits", [2, 3, 4])
def test_close_fingerprints_are_all_connected(spark, bits):
    pick = random.Random(bits)
    centres = [pick.getrandbits(63) for _ in range(20)]
    prints = {c ^ sum(1 << b for b in pick.sample(range(63), pick.randint(0, 4))) for c in centres for _ in range(6)}
    links = simhash_dedup.close_links(spark.createDataFrame([(p,) for p in prints], "simhash long"), bits).collect()
    group = {p: {p} for p in prints}
    for link in links:
        assert (link.centre ^ link.simhash).bit_count() <= bits
        joined = group[link.centre] | group[link.simhash]
        group.update(dict.fromkeys(joined, joined))
    assert all(b in group[a] for a in prints for b in prints if (a ^ b).bit_count() <= bits)


@pytest.mark.parametrize("crowded", [4000, 3])
def test_repeated_passages(docs, texts, monkeypatch, crowded):
    monkeypatch.setattr(substring_dedup, "SHARD_STRETCHES", crowded)
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    for row in substring_dedup.without_repeats(docs).collect():
        own = words[row.doc_id]
        gone = {j for k in range(len(own) - 49) if first[tuple(own[k : k + 50])] < row.doc_id for j in range(k, k + 50)}
        assert row.kept == b" ".join(w for k, w in enumerate(own) if k not in gone).decode()
        assert (row.n_words, row.n_removed) == (len(own), len(gone))


def test_packing_holds_every_token_once(docs, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs).collect():
        pieces[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, len(r.ids) // 4, r.context_length))
    for i, text in texts.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert zlib.crc32(b"".join(x for _, x in sorted(pieces[i]))) == zlib.crc32(ids)
    short = 0
    for parts in sequences.values():
        end = 0
        for offset, length, _ in sorted(parts):
            assert offset == end
            end += length
        assert end <= parts[0][2]
        short += end < parts[0][2]
    assert short <= docs.rdd.getNumPartitions()


def test_step_groups_hold_equally_many_tokens(docs):
    packed = packing.pack_documents(docs, step_tokens=4096)
    groups = packed.groupBy("context_length", "step_group").agg(F.countDistinct("sequence_id").alias("windows")).collect()
    for length in packing.TIERS:
        sizes = [g.windows for g in sorted(groups, key=lambda g: g.step_group) if g.context_length == length]
        assert set(sizes[:-1]) <= {4096 // length} and all(n <= 4096 // length for n in sizes)
    assert len({g.step_group for g in groups}) == len(groups)


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_licences(spark):
    prose = [(k, f"Plain sentence number {k} about rivers and towns.\nAnother line {k}") for k in range(200)]
    found = licence_scan.scan_licences(spark.createDataFrame([*prose, (900, "x\nReleased under the MIT License."), (901, None)], "doc_id long, text string"))
    assert [(r.doc_id, r.paragraph, r.family) for r in found.collect()] == [(900, 1, "mit")]


def test_licence_notices_amid_other_words(spark):
    pick = random.Random(4)
    words = "river town valley market old bridge people often walk under trees near water and the of".split()
    rows = [(k, " ".join(pick.choices(words, k=pick.randint(5, 400)))) for k in range(200)]
    # Invented prose around published notices.
    longest = {family: max(texts, key=len) for family, texts in licence_scan.LICENCE_NOTICES.items()}
    for k, notice in enumerate(longest.values()):
        before, after = (" ".join(pick.choices(words, k=n)) for n in (200 + 7 * k, 200))
        rows.append((1000 + k, f"{before} {notice} {after}"))
    found = licence_scan.scan_licences(spark.createDataFrame([*rows, (None, "")], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.family) for r in found} >= {(1000 + k, family) for k, family in enumerate(longest)}
    assert all(r.doc_id >= 1000 for r in found)
    assert licence_scan.scan_licences(spark.createDataFrame([], "doc_id long, text string, words string, family int")).count() == 0


def test_texts_like_a_notice_have_a_telling_word(spark):
    telling = set(licence_scan.telling_words(spark))
    for row in licence_scan.notices(spark).collect():
        pairs = set(zip(row.words, row.words[1:]))
        left = [pair for pair in pairs if telling.isdisjoint(pair)]
        assert len(left) < 0.8 * min(len(pairs), licence_scan.WINDOW - 1)


def test_quality_on_held_back_labels(spark):
    pick = random.Random(9)
    good = [" ".join(pick.choices(["the river", "runs slowly", "past a town", "and the hills"], k=40)) for _ in range(200)]
    junk = ["".join(chr(pick.randint(33, 126)) for _ in range(400)) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*good, *junk, None])], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(100)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality_model.judge_quality(docs, labels).where("kept").collect()}
    assert kept == set(range(200))


def test_rare_languages_keep_their_trusted_documents(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 100 = 0, 'fi', 'en') as lang")
    labels = spark.range(3100).selectExpr("id as doc_id", "1 as quality", "cast(id % 10 = 1 as int) as toxic")
    trusted = quality_model.trusted_documents(docs, labels.unionAll(labels), most=400)
    counts = {(r.lang, r.trained): r["count"] for r in trusted.groupBy("lang", "trained").count().collect()}
    assert counts["fi", True] + counts["fi", False] == 30 and counts["en", True] + counts["en", False] == 2670
    # A fifth is held out; the rest of the rare language is all trained on.
    assert counts["fi", True] >= 18 and 100 < counts["en", True] < 220


def test_discounted_probabilities_sum_to_one(spark):
    docs = spark.createDataFrame([("en", "abracadabra abacus", True)], "lang string, text string, trained boolean")
    seen = quality_model.corpus_grams(docs)
    context = F.lit(int.from_bytes(b"abra", "big")).cast("long")
    every = spark.range(256).select(F.lit("en").alias("lang"), (context * 256 + F.col("id")).alias("gram"), F.lit(0).cast("long").alias("count"))
    asked = every.join(seen.select("lang", "gram"), ["lang", "gram"], "left_anti").unionByName(seen)
    chances = quality_model.gram_probabilities(asked).where(F.shiftright("gram", 8) == context)
    assert chances.agg(F.sum(F.exp("log_p"))).first()[0] == pytest.approx(1)


def test_only_ascii_white_space_parts_words():
    assert re.findall(r"[^\x20\x09-\x0D]+", "a\x1cb\x0bc\u3000d") == [w.decode() for w in substring_dedup._words("a\x1cb\x0bc\u3000d")]


def test_trusted_documents_are_bounded(spark):
    labels = spark.range(10_000).selectExpr("id as doc_id", "1 as quality", "cast(id % 2 as int) as toxic")
    docs = labels.select("doc_id", F.lit("en").alias("lang")).distinct()
    assert quality_model.trusted_documents(docs, labels).count() == 5_000
    few = quality_model.trusted_documents(docs, labels, most=1_000)
    assert few.count() == 5_000 and 640 < few.where("trained").count() < 960


def test_all_trusted_documents_but_those_held_out_are_trained_on(spark):
    labels = spark.range(1_500_000).selectExpr("id as doc_id", "1 as quality", "0 as toxic")
    trusted = quality_model.trusted_documents(labels.select("doc_id", F.lit("en").alias("lang")), labels)
    assert trusted.count() == 1_500_000 and trusted.where("trained").count() > 1_190_000


def test_training_rows_are_those_chosen(spark):
    rows = spark.range(2_000).selectExpr("id % 1000 as doc_id", "if(id < 1000, 'en', 'fi') as lang", "'x' as text")
    chosen = rows.where("lang = 'en'").selectExpr("doc_id", "lang", "doc_id % 3 = 0 as trained")
    found = quality_model.training_rows(rows.unionAll(rows), chosen).groupBy("doc_id", "lang").count().collect()
    assert {tuple(r) for r in found} == {(k, "en", 2) for k in range(0, 1000, 3)}
