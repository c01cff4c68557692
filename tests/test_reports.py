"""Reports, lists and lookups against plain-Python versions built from other results."""

from __future__ import annotations

import csv
import io
import os
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens import jobs
from basketlens.functions.quantiles import exact_quantiles
from basketlens.operators import recommend, segments
from tests.compare import assert_same_rows, duck_rows

FOLDERS = ["sf0.001", "odd"]


def purchase_table(base):
    return {"purchase_lines": os.path.join(base, "purchase_lines.parquet")}


def expected_lists(base):
    """Recommendation lists by (kind, id) from the reference SQL."""
    tables = purchase_table(base)
    lists = {}
    _, bought = duck_rows(recommend.CUSTOMER_PRODUCTS_SQL, tables)
    for customer, product in bought:
        lists[("customer", customer)] = []
        lists[("product", product)] = []
    for kind, sql in (("customer", recommend.CUSTOMER_RECOMMENDATIONS_SQL), ("product", recommend.PRODUCT_RECOMMENDATIONS_SQL)):
        _, rows = duck_rows(f"SELECT * FROM ({sql}) ORDER BY 1, rank", tables)
        for subject, _, label, score in rows:
            lists[(kind, subject)].append((label, score))
    return lists


@pytest.mark.parametrize("folder", FOLDERS)
def test_recommendation_lists_and_lookup(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    want = expected_lists(base)
    got = {(r.kind, r.id): [tuple(i) for i in r["items"]] for r in jobs.recommendation_lists(spark, base).collect()}
    assert got == want

    _, requests = duck_rows("SELECT * FROM lookup_requests", {"lookup_requests": os.path.join(base, "lookup_requests.parquet")})
    answers = {}
    for request_id, _, kind, subject in requests:
        kind = kind and kind.strip(" ").lower()
        answers[request_id] = (kind, subject, want.get((kind, subject), []))
    got = {r.request_id: (r.kind, r.subject_id, [tuple(i) for i in r["items"]]) for r in jobs.recommendation_lookup(spark, base).collect()}
    assert got == answers


def test_document_holds_every_segment_and_list(spark, small_dir):
    document = jobs.report_document(spark, small_dir).cache()
    first = document.where("source IS NOT NULL").collect()
    assert len(first) == 1
    assert [tuple(r) for r in first[0].executive.top_products] == [
        (r.product_id, pytest.approx(r.units)) for r in jobs.top_products(spark, small_dir).orderBy(F.desc("units"), "product_id").collect()
    ]
    for column, query in (("customer_segment", jobs.customer_segments), ("recommendation_list", jobs.recommendation_lists)):
        want = query(spark, small_dir)
        rows = document.where(F.col(column).isNotNull()).select(f"{column}.*")
        assert_same_rows(rows, want.columns, [tuple(r) for r in want.collect()])
    document.unpersist()


def test_series_and_findings(spark, small_dir):
    series = {}
    for r in jobs.labeled_series(spark, small_dir).collect():
        series.setdefault(r.series, {})[r.label] = r.value
    queries = {
        "top_products": jobs.top_products, "top_customers": jobs.top_customers, "daily_peaks": jobs.daily_transactions,
        "category_volume": jobs.category_volume, "daily_units": jobs.daily_units, "weekly_units": jobs.weekly_units,
    }
    assert set(series) == set(queries)
    for name, query in queries.items():
        rows = query(spark, small_dir)
        value = "units" if "units" in rows.columns else "transactions"
        label = next(c for c in rows.columns if c not in (value, "rank"))
        assert series[name] == pytest.approx({str(r[label]): float(r[value]) for r in rows.collect()})

    leaders = jobs.headline_leaders(spark, small_dir).first()
    found = {r.kind: r.subject for r in jobs.insights(spark, small_dir).collect()}
    assert found == {
        "top_product": leaders.top_product, "top_category": leaders.top_category, "peak_day": str(leaders.peak_day),
        "segment_count": "3", "method": None,
    }


def test_trained_segments_and_their_silhouette(spark, small_dir):
    """Each customer is in the segment of the nearest mean, and the silhouette is that of all pairs of customers."""
    rows = jobs.customer_segments_ml(spark, small_dir).orderBy("customer_id").toPandas()
    points = rows[list(segments.FEATURES)].to_numpy(float)
    scaled = (points - points.mean(0)) / points.std(0, ddof=1)
    cluster = rows.cluster.to_numpy()
    used = np.unique(cluster)
    means = np.array([scaled[cluster == c].mean(0) for c in used])
    nearest = used[((scaled[:, None] - means) ** 2).sum(2).argmin(1)]
    assert (nearest == cluster).mean() > 0.98

    apart = ((scaled[:, None] - scaled[None]) ** 2).sum(2)
    sums = np.stack([apart[:, cluster == c].sum(1) for c in used], 1)
    sizes = np.array([(cluster == c).sum() for c in used])
    own = np.searchsorted(used, cluster)
    index = np.arange(len(own))
    inside = sums[index, own] / np.maximum(sizes[own] - 1, 1)
    outside = sums / sizes
    outside[index, own] = np.inf
    outside = outside.min(1)
    want = np.where(sizes[own] > 1, (outside - inside) / np.maximum(outside, inside), 0).mean()
    got = jobs.segment_silhouette(spark, small_dir).first()
    assert got.clusters == len(used) and got.silhouette == pytest.approx(want, abs=1e-6)

    for r in jobs.segment_summary(spark, small_dir).collect():
        members = points[cluster == r.cluster]
        assert r.customers == len(members)
        assert [r[f"avg_{f}"] for f in segments.FEATURES] == pytest.approx(members.mean(0))


@pytest.mark.parametrize("partitions", ["1", "40"])
def test_quantiles_of_a_group_spread_over_ranges(spark, partitions):
    """One group holds nearly all rows; others have one value, equal values or none."""
    values = {"large": np.random.default_rng(3).integers(0, 3000, 20_000) / 8, "one": np.array([5.0]), "equal": np.full(50, -1.5)}
    rows = [(g, float(v)) for g, vs in values.items() for v in vs] + [("large", None), ("none", None)]
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        wanted = {"low": 0.0, "third": 0.33, "middle": 0.5, "high": 1.0}
        got = exact_quantiles(spark.createDataFrame(rows, "name string, v double"), ["name"], "v", wanted).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {r["name"] for r in got} == set(values)
    for r in got:
        assert [r[c] for c in wanted] == pytest.approx(np.quantile(values[r["name"]], list(wanted.values())))


def test_ingested_lines_are_those_of_the_files(spark, small_dir):
    """Counts and values of accepted files against Python's own CSV reader."""
    files = {r.file_id: r for r in jobs.landed(spark, small_dir).collect()}
    status = {r.file_id: r for r in jobs.landing_validation(spark, small_dir).collect()}
    lines = {}
    for r in jobs.csv_ingest(spark, small_dir).collect():
        lines.setdefault(r.file_id, []).append(r)
    assert set(status) == set(files)

    def plain(header):
        text = unicodedata.normalize("NFD", header.strip("\ufeff \r").lower())
        return "".join(c for c in text if c.isalnum())

    for file_id, file in files.items():
        assert status[file_id].name_ok == file.file_name.lower().endswith(".csv")
        if not status[file_id].name_ok or status[file_id].missing:
            assert file_id not in lines
            continue
        header, *rows = [r for r in csv.reader(io.StringIO(file.content, newline="")) if r]
        got = lines.get(file_id, [])
        assert len(got) == len(rows) == status[file_id].data_lines
        if "quantity" in (names := [plain(h) for h in header]):
            at = len(names) - 1 - names[::-1].index("quantity")
            want = sorted(r[at] for r in rows if len(r) > at)
            assert sorted(r.quantity for r in got if r.quantity is not None) == want


def test_first_good_upload_is_analysed(spark, small_dir):
    good = [r for r in jobs.landing_validation(spark, small_dir).collect() if r.status == "ok"]
    first = min(good, key=lambda r: r.file_id)
    row = jobs.upload_analysis(spark, small_dir).first()
    assert (row.file_id, row.source_name, row.row_count) == (first.file_id, first.file_name, first.valid_rows)
