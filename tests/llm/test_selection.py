"""Choosing documents: importance resampling, ranked search and quality rules
against brute force, on small rows made up here.  They include null, empty and
very long texts, ties, repeated rows, empty tables and clashing column names."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from basketlens.llm import importance_resampling, jobs, quality_rules, ranked_search, wordscan

ALNUM, WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"), re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, score string, rank string, n_words string"


def prose(seed: int, n: int, vocabulary: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.paretovariate(0.7)) % vocabulary}" for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    found: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, " \n\t"), (3, "W1"), (4, "Ünï 日本語—w1... W1?w2_w3\n\x0bÉ é"), (5, "a" * 5000)]
    found += [(10 + i, prose(i, 5 + 9 * i)) for i in range(30)]
    found += [(50, prose(50, 30_000)), (51, "w1 w2 w3 " * 40), (52, prose(3, 32)), (53, prose(3, 32)), (53, prose(3, 32))]
    found += [(60, "one line here\nend\none line here\n one line here\n\n\none line here" + " more words to say" * 20), (61, "Buy now*** $$$ " * 30), (62, " ".join(f"plain{i}" for i in range(80)))]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in texts], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def folder(tmp_path_factory, docs, spark):
    """The tables that the corpus jobs read."""
    base = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{base}/documents.parquet")
    items = [(1, prose(100, 40)), (2, "W1 w1, ünï"), (3, None), (4, "?!"), (5, "unheard of"), (6, prose(3, 32))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def words(pattern: re.Pattern, text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return pattern.findall(lower)


def benchmark(spark, folder) -> list[tuple[int, str | None]]:
    return [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]


def test_importance_ranks(spark, texts, folder):
    def buckets(text):
        own = words(ALNUM, text)
        return [crc32(" ".join(own[i : i + n]).encode()) % 10_000 for n in (1, 2) for i in range(len(own) - n + 1)]

    s, t = Counter(), Counter()
    for _, text in texts:
        s.update(buckets(text))
    for _, text in benchmark(spark, folder):
        t.update(buckets(text))
    s_all, t_all = s.total() + 10_000, t.total() + 10_000
    want = []
    for i, text in texts:
        own = buckets(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in own]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        want.append([i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words(ALNUM, text))])
    fit = sorted((r for r in want if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(fit[: 25 * len(fit) // 100], 1):
        row[4] = rank
    got = [list(r) for r in jobs.importance_ranks(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_drawn_documents_keep_their_columns(docs, spark, folder):
    target = spark.read.parquet(f"{folder}/benchmark.parquet")
    drawn = importance_resampling.draw(docs, target, percent=50)
    assert drawn.columns == docs.columns and 0 < drawn.count() < docs.count()
    assert importance_resampling.draw(docs.limit(0), target).count() == 0
    assert importance_resampling.importance_ranks(docs, target.limit(0)).where("rank is not null").count() == 9  # of 36 with 20 words


def test_longer_ngrams_continue_the_checksum():
    n, found = importance_resampling.ngram_checksums("A b,c".encode(), importance_resampling.ngram_pattern(3))
    assert n == 3 and sorted(found) == sorted(crc32(x) for x in (b"a", b"b", b"c", b"a b", b"b c", b"a b c"))


def ranking(texts, items, k: int) -> list[tuple]:
    own = [(i, Counter(words(ALNUM, t))) for i, t in texts]
    n_docs, n_words = sum(1 for _, c in own if c), sum(c.total() for _, c in own)
    holders = Counter(w for _, c in own for w in c)
    rows = []
    for item, text in items:
        scores = []
        for i, count in own:
            m = 75 + 25 * count.total() * n_docs // n_words
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1))) * (10**9 * count[w] // (1000 * count[w] + 12 * m))
                for w in words(ALNUM, text) if count[w]
            )
            scores.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return rows


@pytest.mark.parametrize("block, piece", [(500_000, 8 << 20), (20, 300)])
def test_ranked_search(spark, texts, folder, monkeypatch, block, piece):
    monkeypatch.setattr(ranked_search, "BLOCK_WORDS", block)
    monkeypatch.setattr(ranked_search, "SLICE_BYTES", piece)
    items = benchmark(spark, folder)
    assert sorted(map(tuple, jobs.benchmark_search(spark, folder).collect())) == sorted(ranking(texts, items, 20))
    docs, queries = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    for k in (1, 3):
        got = ranked_search.search(docs, queries, k=k).select("item_id", "rank", "doc_id", "score").collect()
        assert sorted(map(tuple, got)) == sorted(ranking(texts, items, k))


def test_searching_nothing(docs, spark, folder):
    queries = spark.read.parquet(f"{folder}/benchmark.parquet")
    assert ranked_search.search(docs.limit(0), queries).count() == 0
    assert ranked_search.search(docs, queries.limit(0)).count() == 0
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert ranked_search.search(unnamed, queries).count() == 0


def test_quality_verdicts(spark, texts, folder):
    def measured(i, text):
        own, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        phrases = [tuple(own[j : j + 3]) for j in range(len(own) - 2)]
        count = Counter(phrases)
        inside = {j + k for j, p in enumerate(phrases) if count[p] > 1 for k in range(3)}
        failed = len(own) < 50 or 100 * len(inside) > 50 * len(own)
        return (i, len(own), sum(map(len, own)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside), failed)

    got = jobs.quality_verdicts(spark, folder).collect()
    assert sorted(tuple(r)[:7] for r in got) == sorted(measured(i, t) for i, t in texts)
    assert all(r.kept == (r.failed_rules == 0) for r in got)
    assert {r.doc_id for r in got if r.kept} == {62}


def test_ablation_counts_what_each_rule_removes(spark):
    few, phrases, symbols = map(quality_rules.rule_bit, ("few_words", "repeated_phrases", "symbols"))
    ledger = spark.createDataFrame([(0,), (0,), (few,), (few | phrases,), (symbols,), (symbols | phrases,)], "failed_rules long")
    got = {(r.policy, r.rule): (r.failed, r.only, r.kept, r.kept_without) for r in quality_rules.ablation(ledger).collect()}
    assert got["base", "few_words"] == (2, 1, 3, 4)
    assert got["base", "repeated_phrases"] == (2, 1, 3, 4)
    assert got["strict", "symbols"] == (2, 1, 2, 3)
    assert got["strict", "capitals"] == (0, 0, 2, 2)
    assert quality_rules.ablation(ledger.limit(0)).count() == 0


def test_quality_rules_replace_clashing_columns(docs):
    ledger = quality_rules.rule_ledger(docs)
    assert ledger.columns == ["doc_id", "text", "score", "rank", *quality_rules.MEASURES, "failed_rules"]
    assert ledger.schema["n_words"].dataType.simpleString() == "bigint"
    assert quality_rules.rule_ledger(docs.limit(0)).count() == 0


def test_slices_hold_bounded_text_and_every_row():
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"t": ["aaaa", None, "bb", "c" * 20, "", "dd"]})
    parts = [p.column("t").to_pylist() for p in wordscan.by_bytes([batch.slice(0, 0), batch], "t", 6)]
    assert parts == [["aaaa", None, "bb"], ["c" * 20, ""], ["dd"]] or parts == [["aaaa", None, "bb"], ["c" * 20], ["", "dd"]]
