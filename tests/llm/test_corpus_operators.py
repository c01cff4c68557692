"""Corpus operators against brute force on small rows made up here: nulls,
empty and very long texts, ties, repeated rows, empty tables and columns whose
names clash with those an operator adds."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from basketlens.llm import (
    ann_forest, backoff_lm, bpe, components, decontaminate, jaccard_join, line_dedup, suffix_dedup, token_count, toxicity, warc_derivatives,
)

SCHEMA = "doc_id long, text string, keep string"
WORDS = [f"w{i}" for i in range(300)]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def changed(text: str, seed: int, n: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base, line = prose(0, 150), "This line stands in many documents, Word for word."
    found: dict[int, str | None] = {0: None, 1: "", 2: " \n\t", 3: "one", 4: "one", 5: "Ünï <|endoftext|> 日本語 it's  5²\n", 6: "x" * 3000, 7: "ab" * 900}
    found |= {10 + i: changed(base, i, i % 7) for i in range(25)}
    found |= {40 + i: f"{prose(40 + i, 30)}\n  {line.upper() if i % 2 else line}\t\n{line}\nend" for i in range(8)}
    found |= {50: prose(50, 20_000), 51: prose(51, 200) + " " + base, 52: base, 53: base}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "kept") for i, t in texts.items()], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_matches_the_public_tokenizer_and_round_trips(docs, texts, nothing):
    from tokenizers import Tokenizer

    path = vocabulary("byte_bpe_50k.json")
    clash = docs.withColumnRenamed("keep", "token_ids")
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(clash, path), path).collect()}
    known = Tokenizer.from_file(path)
    for i, text in texts.items():
        assert got[i].token_ids == known.encode(text or "", add_special_tokens=False).ids
        assert got[i].decoded == (text or "")
    assert bpe.encode(nothing, path).count() == 0


def test_decoding_marks_cut_characters_and_takes_null_ids(spark):
    path = vocabulary("byte_bpe_50k.json")
    first_byte = bpe.load_codec(path).byte_id["é".encode()[0]]
    word = [*bpe.load_codec(path).encode("plain")]
    rows = spark.createDataFrame([(1, [first_byte]), (2, None), (3, []), (4, word)], "doc_id long, token_ids array<int>").coalesce(1)
    assert {r.doc_id: r.decoded for r in bpe.decode(rows, path).collect()} == {1: "\ufffd", 2: "", 3: "", 4: "plain"}


def test_token_counts_splice_long_texts(docs, texts, nothing):
    path = vocabulary("word_bpe_49k.json")
    known = token_count._tokenizer(path)
    count = {i: len(known.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}
    assert {r.doc_id: r.n_tokens for r in token_count.count_tokens(docs, path).collect()} == count
    for text in (texts[50], texts[6], texts[7] + texts[50][:900], texts[5] * 50):
        whole = len(known.encode(text, add_special_tokens=False).ids)
        assert {token_count.count_long(known, text, chunk, 16) for chunk in (50, 333, 4000)} == {whole}
    assert token_count.count_tokens(nothing, path).count() == 0


def test_shared_lines_stay_in_one_document(docs, texts, nothing):
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs.withColumnRenamed("keep", "n_lines")).collect()}
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[line_dedup.line_key(line)].add(i)
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(x.strip()) < 40 or len(h := holders[line_dedup.line_key(x)]) < 5 or max(h) == i]
        assert (got[i].text or "", got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert got[0].text is None and sum(r.n_dropped for r in got.values()) == 14 + 5  # the shared line, and the text of six equal documents
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


def test_contamination_spans_and_blocks(spark, docs, texts, nothing, monkeypatch):
    items = [(1, texts[50][200:600]), (2, "ONE"), (None, prose(40, 12)), (3, None), (4, "?!"), (5, texts[52]), (5, texts[52])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = {i: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").lower()) for i, t in texts.items()}
    windows = defaultdict(set)
    for item, text in items:
        own = re.findall("[a-z0-9]+", (text or "").lower())
        for j in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[j : j + 10])] |= {str(item)} - {"None"}
    for block in (decontaminate.BLOCK_WINDOWS, 40):
        monkeypatch.setattr(decontaminate, "BLOCK_WINDOWS", block)
        found = decontaminate.find_contamination(docs.withColumnRenamed("keep", "hit_spans"), benchmark)
        for r in found.collect():
            hit, own = set(), set()
            for j in range(len(words[r.doc_id])):
                for size in (1, 10):
                    if (w := tuple(words[r.doc_id][j : j + size])) in windows and len(w) == size:
                        hit |= set(range(j, j + size))
                        own |= windows[w]
            assert {k for s in r.hit_spans for k in range(s["first"], s["end"])} == hit
            assert (r.n_words, r.item_ids) == (len(words[r.doc_id]), sorted(own))
    assert {r.text for r in decontaminate.remove_hits(found).where("doc_id in (3, 52)").collect()} == {""}
    assert decontaminate.find_contamination(nothing, benchmark).count() == 0
    assert decontaminate.find_contamination(docs, nothing.selectExpr("doc_id item_id", "text")).where("size(hit_spans) > 0").count() == 0


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80), (1, 50)])
def test_similar_groups_match_all_pairs(docs, texts, nothing, words, percent, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 7)
    sets = {}
    for i, text in texts.items():
        own = (text or "").lower().split()
        sets[i] = {tuple(own[j : j + words]) for j in range(max(1, len(own) - words + 1))} if own else set()
    root = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    got = jaccard_join.similar_groups(docs.union(docs.where("doc_id = 12")), words=words, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), root[i]) for i in sets}
    assert jaccard_join.similar_groups(nothing).count() == 0


def test_voronoi_cells_lose_no_link(monkeypatch):
    monkeypatch.setattr(jaccard_join, "SMALL", 10)
    rng = np.random.default_rng(3)
    centres = [rng.choice(10_000, 80, replace=False) for _ in range(12)]
    sets = [np.unique(np.concatenate([c[: 80 - k], rng.choice(10_000, k)])).astype(np.uint64) for c in centres for k in range(0, 24, 2)]
    want = {(i, j) for i, j in combinations(range(len(sets)), 2)
            if 100 * (n := len(np.intersect1d(sets[i], sets[j]))) >= 80 * (len(sets[i]) + len(sets[j]) - n)}
    assert {tuple(sorted(p)) for p in jaccard_join.region_links(sets, 80)} == want and want


def test_near_copies_are_linked_without_comparing_all_pairs(monkeypatch):
    rng, compared, overlaps = np.random.default_rng(5), [], jaccard_join._overlaps
    monkeypatch.setattr(jaccard_join, "_overlaps", lambda sets, pivots=None: compared.append(len(sets) * len(sets if pivots is None else pivots)) or overlaps(sets, pivots))
    text = rng.choice(100_000, 100, replace=False)
    sets = [np.unique(np.concatenate([text[k % 9 :], 100_000 + rng.choice(100_000, k % 7)])).astype(np.uint64) for k in range(1_500)]
    sets += [np.arange(i, i + 50, dtype=np.uint64) + 1_000_000 for i in range(0, 60, 3)]  # a chain apart from them
    found = dict(jaccard_join._forest(len(sets), jaccard_join.region_links(sets, 80, connect=True)))
    assert {found.get(i, i) for i in range(1_500)} == {0}
    assert {found.get(i, i) for i in range(1_500, len(sets))} == {1_500}
    assert sum(compared) < len(sets) ** 2 / 10


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (5, 4)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 130)}


@pytest.mark.parametrize("shard", [1_000_000, 3_000])
def test_repeated_passages_match_brute_force(spark, docs, texts, nothing, shard, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SHARD", shard)
    raw = {i: (t or "").encode() for i, t in texts.items()}
    count = Counter(t[i : i + 400] for t in raw.values() for i in range(len(t) - 399))
    for r in suffix_dedup.drop_repeated_passages(docs).collect():
        text = raw[r.doc_id]
        gone = {k for i in range(len(text) - 399) if count[text[i : i + 400]] > 1 for k in range(i, i + 400)}
        assert r.kept == bytes(b for k, b in enumerate(text) if k not in gone)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(text), len(gone), sum(k - 1 not in gone for k in gone))
    assert suffix_dedup.drop_repeated_passages(nothing).count() == 0


def test_a_notice_in_very_many_texts_is_not_compared_in_one_task(spark):
    notice = prose(0, 80)[:300]
    texts = [(i, f"{prose(i + 1, 80)[:250]} {notice} {prose(10_000 + i, 80)[:250]}") for i in range(6000)]
    texts += [(6000 + i, texts[7][1]) for i in range(2)]
    docs = spark.createDataFrame(texts, "doc long, text string")
    rare, common = suffix_dedup.segments_by_anchor(docs)
    largest = rare.groupBy("key").agg(F.sum(F.length("segment")).alias("size")).agg(F.max("size")).first()[0]
    assert largest <= suffix_dedup.SHARD and common.count() > 2500
    assert {r.doc for r in suffix_dedup.repeated_spans(docs).collect()} == {7, 6000, 6001}


@pytest.mark.parametrize("order", [1, 3, 4])
def test_backoff_scores_leave_out_the_own_document(docs, texts, nothing, order):
    words = {i: (t or "").lower().split() for i, t in texts.items()}
    grams = {i: Counter(tuple(w[j : j + n]) for n in range(1, order + 1) for j in range(len(w) - n + 1)) for i, w in words.items()}
    total, size = sum(grams.values(), Counter()), sum(map(len, words.values()))

    def seen(i, gram):
        return total[gram] - grams[i][gram] if gram else size - len(words[i])

    def one(i, gram):
        if len(gram) == 1:
            return max(1, seen(i, gram)) / max(1, seen(i, ()))
        return seen(i, gram) / seen(i, gram[:-1]) if seen(i, gram) > 0 else 0.4 * one(i, gram[1:])

    for r in backoff_lm.score(docs, order=order, chunk_bytes=20_000).collect():
        w = words[r.doc_id]
        assert r.n_words == len(w)
        assert math.isclose(r.log_score, sum(math.log(one(r.doc_id, tuple(w[max(0, j - order + 1) : j + 1]))) for j in range(len(w))), rel_tol=1e-9, abs_tol=1e-9)
    assert backoff_lm.score(nothing).count() == 0


def test_a_word_is_judged_by_the_two_before_it(spark):
    rows = [(i, "red apples fall") for i in range(4)] + [(i, "green apples rise") for i in range(4, 8)] + [(8, "red apples rise"), (9, "green apples rise")]
    got = {r.doc_id: r.log_score for r in backoff_lm.score(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[8] < got[9] - 0.5


def test_a_shared_line_outlives_the_near_copies_of_its_document(spark):
    line, base = "This line stands in many documents, word for word.", prose(1, 300)
    texts = {1: base, 20: base} | {i: prose(i, 100) for i in range(2, 9)}
    docs = spark.createDataFrame([(i, f"{t}\n{line}", len(t) + 1 + len(line)) for i, t in texts.items()], "doc_id long, text string, n_chars long")
    lines_dropped = corpus_pipeline.drop_shared_lines(spark, docs, "")
    kept = {r.doc_id: r.text for r in corpus_pipeline.drop_near_duplicates(spark, lines_dropped, "").collect()}
    assert set(kept) == {*range(2, 9), 20}
    assert [i for i, text in kept.items() if line in text] == [20]


def test_toxic_passages_are_learned_and_found(spark, nothing):
    # Insults made up for the test; they mark the toxic half of the texts.
    texts = [(i, prose(i, 80) + (" vilewort grimeling vilewort" if i % 2 else ""), i % 2) for i in range(400)] + [(400, None, None), (401, "", 0)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.fit(rows.select("doc_id", "text"), rows.where("doc_id < 300").select("doc_id", "toxic"))
    got = {r.doc_id: r for r in toxicity.score(rows, model).collect()}
    right = [(got[i].toxicity >= 0.5) == bool(i % 2) for i in range(300, 400)]
    assert sum(right) >= 95 and got[400].toxicity == got[401].toxicity < 0.5
    assert any(p["first"] <= 80 < p["end"] for p in got[301].toxic_passages)
    assert toxicity.score(nothing, toxicity.fit(nothing, rows)).count() == 0


def test_maximal_segments_match_their_definition():
    for seed in range(200):
        scores = np.random.default_rng(seed).integers(-4, 5, 12).astype(float)

        def split(a, b):  # the best segment, then those of what is left on both sides
            best = max(((scores[i:j].sum(), -(j - i), i, j) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0,))
            return [] if best[0] <= 0 else [*split(a, best[2]), best[0], *split(best[3], b)]

        assert sorted(s for *_, s in toxicity.maximal_segments(scores)) == sorted(split(0, 12))


def test_sample_of_vectors_sends_few_more_to_the_driver(spark, monkeypatch):
    rows = spark.range(0, 6_000, numPartitions=12).select(F.array(F.col("id") % 5_000 + 0.5, F.lit(1.0)).alias("vec"))
    want = [r.vec for r in rows.distinct().orderBy(F.xxhash64("vec")).limit(200).collect()]
    sorted_rows, order = [], type(rows).orderBy
    monkeypatch.setattr(type(rows), "orderBy", lambda df, *by: sorted_rows.append(df.count()) or order(df, *by))
    assert ann_forest._sample(rows, 200).tolist() == want
    assert sorted_rows[0] < 500
    assert len(ann_forest._sample(rows, 9_000)) == 5_000


def test_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = {i: rng.normal(size=8).tolist() for i in range(600)} | {600 + i: [1.0] * 8 for i in range(30)}
    odd = [(700, None), (701, [0.0] * 8), (702, [None] + [1.0] * 7), (703, [float("nan")] + [1.0] * 7)]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in ann_forest.nearest(rows, rows.where("vec_id % 100 = 0 or vec_id = 615")).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for query, found in got.items():
        away = {i: math.dist(vectors[query], v) for i, v in vectors.items() if i != query}
        hits += len({i for i, _ in found} & set(sorted(away, key=lambda i: (away[i], i))[:10]))
        assert all(math.isclose(s, away[i], abs_tol=1e-12) for i, s in found)
    assert set(got) == {0, 100, 200, 300, 400, 500, 600, 615} and hits >= 0.9 * 80
    assert [i for i, _ in got[615]] == [*range(600, 610)]
    assert ann_forest.nearest(rows.limit(0), rows).count() == 0


def test_archive_derivatives(spark):
    # HTTP messages made up for the test.
    page = b"<html><head><title>T</title></head><body><p>One &amp;\n two<br>three<script>x()</script></p></body></html>"
    html = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-A: 1\r\nX-A: 2\r\n\r\n" + page
    rows = [("<a>", "http://x/", "2025-01-01T00:00:00Z", "sha1:S", html), ("<b>", None, None, None, None), (None, "u", "d", "s", html),
            ("<c>", "u", "d", None, b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x00")]
    frame = spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, payload_digest string, block binary")
    got = {(r.refers_to, r.warc_type): r for r in warc_derivatives.build_derivatives(frame).collect()}
    assert set(got) == {("<a>", "metadata"), ("<a>", "conversion"), ("<b>", "metadata"), ("<c>", "metadata")}
    text = got["<a>", "conversion"]
    assert (text.block, text.source_digest, text.headers["WARC-Refers-To"]) == ("One & two\nthree", "sha1:S", "<a>")
    assert text.block_digest == warc_derivatives.digest(text.block.encode()) and "http-header-x-a: 1, 2\r\n" in got["<a>", "metadata"].block
