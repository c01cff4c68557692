"""The whole corpus pipeline on a small corpus made up here, stage by stage."""

from __future__ import annotations

import random
import time

import pytest

import corpus_pipeline
from basketlens.llm import toxicity, warc_derivatives

WORDS = [f"word{i}" for i in range(400)]
LINE = "This line stands in many documents, word for word."


def prose(seed: int, n: int = 80) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean texts; toxic ones with insults made up for this test; near copies,
    a shared line, benchmark passages, and texts that are null, empty or odd.
    The columns ``toxicity`` and ``n_words`` are the corpus's own."""
    texts: dict[int, str | None] = {i: prose(i) + (" vilewort grimeling vilewort" if i % 2 else "") for i in range(400)}
    texts |= {1000 + i: prose(1000 + i) + "\n" + LINE for i in range(8)}
    texts |= {1100: prose(1100), 1101: prose(1100) + " end", 1200: prose(1200) + " " + prose(7000, 15), 1300: None, 1301: "", 1302: "ä日 \n"}
    base = str(tmp_path_factory.mktemp("pipeline"))
    rows = [(i, t, "own", -5, None if t is None else len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, toxicity string, n_words long, n_chars long").write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([("b1", prose(7000, 15))], "item_id string, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def test_each_stage_keeps_what_it_should(spark, folder):
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    clean = set(range(0, 400, 2)) | set(range(1000, 1008)) | {1300, 1301, 1302}
    assert clean <= set(found) and len([i for i in found if i < 400 and i % 2]) <= 4
    assert {1100, 1101} & set(found) == {1101} and 1200 not in found
    assert [i for i, r in found.items() if LINE in (r.text or "")] == [1007]
    assert all((r.toxicity, r.n_words) == ("own", -5) for r in found.values())
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in found.values())
    assert found[1300].token_ids == [] and found[1302].n_tokens == len(found[1302].token_ids) > 3


def doubling(work, size: int) -> float:
    """How much longer a piece of work takes when its input doubles."""
    took = []
    for n in (size, 2 * size):
        start = time.process_time()
        work(n)
        took.append(time.process_time() - start)
    return took[1] / max(took[0], 1e-3)


@pytest.mark.parametrize("piece", ["<script ", "<!-- ", "<p ", "<head><!--"])
def test_unclosed_tags_take_linear_time(piece):
    assert doubling(lambda n: warc_derivatives.page_text(piece * n), 40_000) < 3.2


def test_passages_take_linear_time():
    rng = random.Random(2)

    def scores(n):
        import numpy as np

        return np.array([4.0 if rng.random() < 0.05 else -1.0 for _ in range(n)])

    assert doubling(lambda n: toxicity.maximal_segments(scores(n)), 200_000) < 3.2
