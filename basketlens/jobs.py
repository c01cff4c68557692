"""Runnable jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the input
tables (``purchase_lines``, ``landing_files``, ``lookup_requests`` as
``<name>.parquet``) and returns the result ``DataFrame``.  Jobs that write
output (sinks, exports, streams) use a fresh folder under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.io import LANDING_FILES, LOOKUP_REQUESTS, PRODUCT_PRICES, PURCHASE_LINES, new_work_dir, read_table
from basketlens.operators import baskets as B
from basketlens.operators import cleaning as C
from basketlens.operators import metrics as M
from basketlens.operators import recommend as R
from basketlens.operators import segments as S
from basketlens.operators import backtest, influence, latent, outlook, planning, profit, returns, sequences, stores, variants, visits
from basketlens.plans import figures
from basketlens.plans import report as P
from basketlens.plans import upload as U
from basketlens.sources import files as FS
from basketlens.sources import landing as L


def raw_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, PURCHASE_LINES)


def clean_lines(spark: SparkSession, base: str) -> DataFrame:
    return C.clean_transactions(raw_lines(spark, base))


def landed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, LANDING_FILES)


# --- cleaning -----------------------------------------------------------------

def clean_transactions(spark, base):
    return clean_lines(spark, base)


def invalid_rows(spark, base):
    return C.invalid_rows(raw_lines(spark, base))


def coerce_datetime(spark, base):
    return C.coerce_datetime(raw_lines(spark, base))


def coerce_quantity(spark, base):
    return C.coerce_quantity(raw_lines(spark, base))


def drop_invalid_rows(spark, base):
    return C.drop_invalid_rows(raw_lines(spark, base))


def stringify_keys(spark, base):
    return C.stringify_keys(raw_lines(spark, base))


def calendar_keys(spark, base):
    return C.calendar_keys(clean_lines(spark, base))


# --- landing files ------------------------------------------------------------

def csv_scan(spark, base):
    return L.csv_scan(landed(spark, base))


def conform_columns(spark, base):
    return L.conform_columns(landed(spark, base))


def require_columns(spark, base):
    return L.require_columns(landed(spark, base))


def csv_ingest(spark, base):
    return L.csv_ingest(landed(spark, base))


def landing_validation(spark, base):
    return L.landing_validation(landed(spark, base))


def file_reports(spark, base):
    """Every figure of the newest good upload of each file name."""
    files = landed(spark, base)
    return figures.report_figures(files, figures.newest_files(U.file_reports(files)))


def upload_analysis(spark, base, file_id: int | None = None):
    """Analyse one upload; by default the first file (by id) that passes every
    check, so the job demonstrates an accepted upload."""
    files = landed(spark, base)
    if file_id is None:
        ok = C.clean_transactions(L.csv_ingest(files), keep=("file_id",)).agg(F.min("file_id")).first()[0]
        if ok is None:
            raise U.UploadRejected("No landed file can be analysed.")
        file_id = int(ok)
    return U.upload_analysis(files, file_id)


# --- metrics ------------------------------------------------------------------

def kpis(spark, base):
    return M.kpis(clean_lines(spark, base))


def kpis_approx(spark, base):
    return M.kpis_approx(clean_lines(spark, base))


def source_profile(spark, base):
    return M.source_profile(clean_lines(spark, base))


def per_source_kpis(spark, base):
    return M.per_source_kpis(clean_lines(spark, base))


def per_source_top_products(spark, base):
    return M.per_source_top_products(clean_lines(spark, base))


def daily_transactions(spark, base):
    return M.daily_transactions(clean_lines(spark, base))


def daily_transactions_approx(spark, base):
    return M.daily_transactions_approx(clean_lines(spark, base))


def daily_units(spark, base):
    return M.daily_units(clean_lines(spark, base))


def weekly_units(spark, base):
    return M.weekly_units(clean_lines(spark, base))


def weekly_units_us(spark, base):
    return M.weekly_units_us(clean_lines(spark, base))


def category_volume(spark, base):
    return M.category_volume(clean_lines(spark, base))


def category_customer_units(spark, base):
    return M.category_customer_units(clean_lines(spark, base))


def category_boxplot(spark, base):
    return M.category_boxplot(clean_lines(spark, base))


def category_boxplot_approx(spark, base):
    return M.category_boxplot_approx(clean_lines(spark, base))


def top_products(spark, base):
    return M.top_products(clean_lines(spark, base))


def top_customers(spark, base):
    return M.top_customers(clean_lines(spark, base))


def headline_leaders(spark, base):
    return M.headline_leaders(clean_lines(spark, base))


def labeled_series(spark, base):
    return P.labeled_series(clean_lines(spark, base))


# --- customers and segments ---------------------------------------------------

def customer_features(spark, base):
    return S.customer_features(clean_lines(spark, base))


def customer_features_approx(spark, base):
    return S.customer_features_approx(clean_lines(spark, base))


def minmax_features(spark, base):
    return S.minmax_features(S.customer_features(clean_lines(spark, base)))


def standardized_features(spark, base):
    return S.standardized_features(S.customer_features(clean_lines(spark, base)))


def feature_correlation(spark, base):
    return S.feature_correlation(S.customer_features(clean_lines(spark, base)))


def correlation_matrix(spark, base):
    return S.correlation_matrix(S.feature_correlation(S.customer_features(clean_lines(spark, base))))


def customer_segments(spark, base):
    return S.customer_segments(S.customer_features(clean_lines(spark, base)))


def per_source_segments(spark, base):
    tx = clean_lines(spark, base)
    feat = S.customer_features(tx, ("source_name",))
    return S.grouped_segments(feat, ("source_name",))


def segment_labels(spark, base):
    return S.segment_labels(customer_segments(spark, base))


def segment_descriptions(spark, base):
    return S.segment_descriptions(customer_segments(spark, base))


def customer_segments_ml(spark, base):
    return S.customer_segments_ml(S.customer_features(clean_lines(spark, base)))


def segment_silhouette(spark, base):
    return S.segment_silhouette(S.customer_features(clean_lines(spark, base)))


def segment_summary(spark, base):
    return S.segment_summary(customer_segments_ml(spark, base))


def insights(spark, base):
    tx = clean_lines(spark, base)
    return P.insights(tx, S.customer_segments(S.customer_features(tx)))


def customer_overview(spark, base):
    return P.customer_overview(clean_lines(spark, base))


# --- baskets and recommendations ---------------------------------------------

def baskets(spark, base):
    return B.baskets(clean_lines(spark, base))


def multi_item_baskets(spark, base):
    return B.multi_item_baskets(clean_lines(spark, base))


def frequent_itemsets(spark, base):
    return B.frequent_itemsets(clean_lines(spark, base))


def association_rules(spark, base):
    return B.association_rules(clean_lines(spark, base))


def customer_products(spark, base):
    return R.customer_products(clean_lines(spark, base))


def product_cooccurrence(spark, base):
    return B.product_cooccurrence(clean_lines(spark, base))


def candidate_scores(spark, base):
    return R.candidate_scores(clean_lines(spark, base))


def product_recommendations(spark, base):
    return R.product_recommendations(B.counted_pairs(clean_lines(spark, base)))


def customer_recommendations(spark, base):
    return R.customer_recommendations(clean_lines(spark, base))


def recommendation_lists(spark, base):
    return R.recommendation_lists(clean_lines(spark, base))


def recommendation_lookup(spark, base):
    requests = read_table(spark, base, LOOKUP_REQUESTS)
    lists = R.recommendation_lists(clean_lines(spark, base), only=R.requested_customers(requests))
    return R.recommendation_lookup(requests, lists)


def per_source_recommendations(spark, base):
    return R.per_source_recommendations(clean_lines(spark, base))


# --- whole analyses and sinks -------------------------------------------------

def analysis_report(spark, base):
    return P.analysis_report(clean_lines(spark, base), PURCHASE_LINES).headline


def report_document(spark, base):
    return P.report_document(P.analysis_report(clean_lines(spark, base), PURCHASE_LINES))


def json_sink(spark, base):
    return FS.json_round_trip(raw_lines(spark, base), new_work_dir(spark, "json-sink"))


# --- stores and categories ----------------------------------------------------

def store_kpis(spark, base):
    return stores.store_kpis(clean_lines(spark, base))


def store_rush_hours(spark, base):
    return stores.store_rush_hours(clean_lines(spark, base))


def returns_report(spark, base):
    return stores.returns_report(clean_lines(spark, base))


def category_cooccurrence(spark, base):
    return B.category_cooccurrence(clean_lines(spark, base))


# --- planning -----------------------------------------------------------------

def stock_rotation(spark, base):
    return planning.stock_rotation(clean_lines(spark, base))


def store_traffic_forecast(spark, base):
    return planning.store_traffic_forecast(clean_lines(spark, base))


def store_traffic_forecast_error(spark, base):
    return planning.forecast_error(store_traffic_forecast(spark, base))


def replenishment_plan(spark, base):
    return planning.replenishment_plan(clean_lines(spark, base))


def replenishment_loss(spark, base):
    return planning.replenishment_loss(clean_lines(spark, base))


def recommendation_backtest(spark, base):
    return backtest.recommendation_backtest(clean_lines(spark, base))


def profit_report(spark, base):
    return profit.profit_report(clean_lines(spark, base), read_table(spark, base, PRODUCT_PRICES))


# --- customers over time --------------------------------------------------------

def return_matches(spark, base):
    """Trace each return to its purchases; lines delivered twice count once."""
    return returns.match_returns(clean_lines(spark, base).dropDuplicates(["source_name", "line_no"]))


def purchase_sequences(spark, base):
    return sequences.purchase_sequences(clean_lines(spark, base))


def customer_outlook(spark, base):
    return outlook.customer_outlook(clean_lines(spark, base))


def customer_outlook_error(spark, base):
    tx = clean_lines(spark, base)
    return outlook.outlook_error(outlook.customer_outlook(tx), tx)


def next_visit_times(spark, base):
    return visits.next_visit_times(clean_lines(spark, base), customer_segments(spark, base))


def traffic_shifts(spark, base):
    return visits.traffic_shifts(clean_lines(spark, base))


# --- names and tastes -----------------------------------------------------------

def name_variants(spark, base):
    return variants.name_variants(clean_lines(spark, base))


def product_influence(spark, base):
    return influence.product_influence(clean_lines(spark, base), B.pair_counts(clean_lines(spark, base)))


def latent_factor_recommendations(spark, base):
    return latent.latent_recommendations(clean_lines(spark, base))


def latent_factor_backtest(spark, base):
    """The measures of ``recommendation_backtest`` for the latent-factor model."""
    return backtest.recommendation_backtest(clean_lines(spark, base), recommend=latent.latent_recommendations)
