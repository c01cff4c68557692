"""Customer features, scaling, correlation and segmentation.

Two segmentations exist side by side:

* ``customer_segments``: a deterministic k-means (k at most 3) over min-max
  scaled features, seeded with the first customers in id text order, a fixed
  number of Lloyd rounds, ids from 1.  It runs as an iterative Spark job: every
  round is one narrow assignment pass over the persisted feature table plus one
  small grouped average.  Only the k centroids are held by the driver for the
  whole-table run; per-group runs (one segmentation per source file) keep their
  centroids in a distributed table keyed by group.
* ``customer_segments_ml``: MLlib's seeded k-means over z-scored features, as
  the batch export job uses; its silhouette comes from MLlib's evaluator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import beside
from basketlens.functions.quantiles import exact_quantiles
from basketlens.io import cut_lineage
from basketlens.operators.cleaning import CLEAN_TRANSACTIONS_SQL

FEATURES = ("frequency", "distinct_products", "total_volume", "category_diversity")

# Segment label codes.
HIGH_VALUE = "high_value"
CROSS_SELL = "cross_sell"
OCCASIONAL = "occasional"


def customer_features(tx: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per customer (within each group, if given): distinct baskets, distinct
    products, total units and distinct categories."""
    return tx.groupBy(*group_cols, "customer_id").agg(
        F.count_distinct("transaction_id").alias("frequency"),
        F.count_distinct("product_id").alias("distinct_products"),
        F.sum("quantity").cast("double").alias("total_volume"),
        F.count_distinct("category").alias("category_diversity"),
    )


def customer_features_approx(tx: DataFrame, log_registers: int = 12) -> DataFrame:
    """Customer features with sketched distinct counts; units exact.

    The sketches are exact for small counts, which most customers have, and
    within about 2% beyond."""

    def distinct(c: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, log_registers))

    return tx.groupBy("customer_id").agg(
        distinct("transaction_id").alias("frequency"),
        distinct("product_id").alias("distinct_products"),
        F.sum("quantity").cast("double").alias("total_volume"),
        distinct("category").alias("category_diversity"),
    )


def _stats_join(feat: DataFrame, stats: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Attach each group's statistics to its customers.

    Without groups the statistics are one row: it is broadcast (its size is
    fixed) and joined on a constant key, so the customer table is never
    shuffled.
    """
    if group_cols:
        return feat.join(stats, list(group_cols))
    return beside(feat, stats)


def minmax_features(feat: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Scale each feature to [0, 1] across customers (of the same group); a
    constant feature becomes 0."""
    aggs = []
    for f in FEATURES:
        aggs += [F.min(f).cast("double").alias(f"_min_{f}"), F.max(f).cast("double").alias(f"_max_{f}")]
    stats = feat.groupBy(*group_cols).agg(*aggs)
    joined = _stats_join(feat, stats, group_cols)
    scaled = []
    for f in FEATURES:
        lo, hi = F.col(f"_min_{f}"), F.col(f"_max_{f}")
        rng = F.when(hi - lo == 0, F.lit(1.0)).otherwise(hi - lo)
        scaled.append(((F.col(f).cast("double") - lo) / rng).alias(f))
    return joined.select(*group_cols, "customer_id", *scaled)


def standardized_features(feat: DataFrame) -> DataFrame:
    """Z-score each feature with the mean and sample standard deviation across
    customers; a zero deviation (or a single customer) gives 0."""
    aggs = []
    for f in FEATURES:
        aggs += [F.avg(f).alias(f"_mean_{f}"), F.stddev_samp(f).alias(f"_sd_{f}")]
    stats = feat.agg(*aggs)
    joined = _stats_join(feat, stats, ())
    cols = []
    for f in FEATURES:
        sd = F.col(f"_sd_{f}")
        z = (F.col(f).cast("double") - F.col(f"_mean_{f}")) / sd
        cols.append(F.when(sd.isNotNull() & (sd > 0), z).otherwise(F.lit(0.0)).alias(f))
    return joined.select("customer_id", *cols)


def feature_correlation(feat: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Pearson correlation of every ordered feature pair (16 cells), rounded
    half-even to 3 decimals; an undefined value (constant feature, single
    customer) is 0, diagonal included.

    One aggregation computes the ten distinct pairs with numerically stable
    co-moment aggregates; the cells are then unpacked with ``inline``.
    """
    aggs = []
    for i, a in enumerate(FEATURES):
        for b in FEATURES[i:]:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
            aggs.append(F.coalesce(F.bround(r, 3), F.lit(0.0)).alias(f"{a}|{b}"))
    one_row = feat.groupBy(*group_cols).agg(*aggs)
    cells = []
    for a in FEATURES:
        for b in FEATURES:
            key = f"{a}|{b}" if FEATURES.index(a) <= FEATURES.index(b) else f"{b}|{a}"
            cells.append(
                F.struct(
                    F.lit(a).alias("row_feature"),
                    F.lit(b).alias("column_feature"),
                    F.col(f"`{key}`").alias("value"),
                )
            )
    return one_row.select(*group_cols, F.inline(F.array(*cells)))


def correlation_matrix(cells: DataFrame) -> DataFrame:
    """Pivot long correlation cells into one row per feature and one column
    per feature; an absent cell is 0."""
    order = F.array_position(F.array(*[F.lit(f) for f in FEATURES]), F.col("row_feature"))
    wide = cells.groupBy("row_feature").pivot("column_feature", list(FEATURES)).agg(F.first("value"))
    return (
        wide.fillna(0.0, subset=list(FEATURES))
        .orderBy(order)
        .select("row_feature", *[F.col(f).cast("double").alias(f) for f in FEATURES])
    )


# ---------------------------------------------------------------------------
# Deterministic k-means


def _distance(point: Sequence[Column], centre: Sequence[Column]) -> Column:
    """Euclidean distance, summing squared differences left to right."""
    total = None
    for p, c in zip(point, centre):
        sq = (p - c) * (p - c)
        total = sq if total is None else total + sq
    return F.sqrt(total)


def _nearest(centroids: Column) -> Column:
    """Cluster id of the nearest centroid in an array of (cluster, c0..c3)
    structs; an exact distance tie goes to the lowest cluster id."""
    point = [F.col(f) for f in FEATURES]
    scored = F.transform(
        centroids,
        lambda c: F.struct(
            _distance(point, [c[f] for f in FEATURES]).alias("d"), c["cluster"].alias("cluster")
        ),
    )
    return F.array_min(scored)["cluster"]


def _centroid_literal(rows: list[tuple]) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(int(cid)).alias("cluster"),
                *[F.lit(float(v)).alias(f) for f, v in zip(FEATURES, values)],
            )
            for cid, *values in rows
        ]
    )


def _same(a: list[tuple], b: list[tuple], tol: float) -> bool:
    if [r[0] for r in a] != [r[0] for r in b]:
        return False
    return all(abs(x - y) <= tol * max(1.0, abs(x), abs(y)) for ra, rb in zip(a, b) for x, y in zip(ra[1:], rb[1:]))


def _kmeans_global(scaled: DataFrame, k: int, max_iter: int, tol: float) -> DataFrame:
    seeds = scaled.orderBy("customer_id").limit(k).collect()
    cents = [(i + 1, *[float(r[f]) for f in FEATURES]) for i, r in enumerate(seeds)]
    for _ in range(max_iter - 1):
        assigned = scaled.select(*FEATURES, _nearest(_centroid_literal(cents)).alias("cluster"))
        means = {
            r["cluster"]: tuple(float(r[f]) for f in FEATURES)
            for r in assigned.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in FEATURES]).collect()
        }
        # An empty cluster keeps its centroid.
        moved = [(cid, *means.get(cid, tuple(vals))) for cid, *vals in cents]
        if _same(moved, cents, tol):
            break
        cents = moved
    return scaled.select("customer_id", _nearest(_centroid_literal(cents)).cast("int").alias("cluster"))


def _kmeans_grouped(
    scaled: DataFrame, group_cols: Sequence[str], k: int, max_iter: int, tol: float
) -> DataFrame:
    groups = list(group_cols)
    w = Window.partitionBy(*groups).orderBy("customer_id")
    seeds = (
        scaled.withColumn("cluster", F.row_number().over(w))
        .where(F.col("cluster") <= k)
        .select(*groups, "cluster", *FEATURES)
    )

    def pack(df: DataFrame) -> DataFrame:
        # One row per group holding its (at most k) centroids, sorted by id.
        return df.groupBy(*groups).agg(
            F.sort_array(F.collect_list(F.struct("cluster", *FEATURES))).alias("centroids")
        )

    cents = cut_lineage(pack(seeds))
    for _ in range(max_iter - 1):
        assigned = scaled.join(cents, groups).select(*groups, *FEATURES, _nearest(F.col("centroids")).alias("cluster"))
        means = assigned.groupBy(*groups, "cluster").agg(*[F.avg(f).alias(f) for f in FEATURES])
        old = cents.select(*groups, F.inline("centroids"))
        moved_rows = old.alias("o").join(means.alias("m"), [*groups, "cluster"], "left").select(
            *groups,
            "cluster",
            *[F.coalesce(F.col(f"m.{f}"), F.col(f"o.{f}")).alias(f) for f in FEATURES],
            F.greatest(
                *[
                    F.abs(F.coalesce(F.col(f"m.{f}"), F.col(f"o.{f}")) - F.col(f"o.{f}"))
                    for f in FEATURES
                ]
            ).alias("_shift"),
        )
        moved_rows = cut_lineage(moved_rows)
        changed = moved_rows.where(F.col("_shift") > tol).limit(1).count() > 0
        cents = cut_lineage(pack(moved_rows.drop("_shift")))
        if not changed:
            break
    return scaled.join(cents, groups).select(
        *groups, "customer_id", _nearest(F.col("centroids")).cast("int").alias("cluster")
    )


def deterministic_kmeans(
    scaled: DataFrame,
    group_cols: Sequence[str] = (),
    k: int = 3,
    max_iter: int = 30,
    tol: float = 1e-12,
) -> DataFrame:
    """Lloyd's k-means over the four scaled feature columns of ``scaled``.

    Seeds are the first k customers (per group) in id text order; each round
    assigns every customer to the nearest centroid (ties to the lowest id) and
    moves each centroid to its members' mean, an empty cluster keeping its
    centroid.  The result is the assignment of round ``max_iter``; the loop
    stops early once no centroid moves, which gives the same assignment.
    Returns group columns, customer_id and cluster (ids from 1).
    """
    scaled = cut_lineage(scaled)
    if group_cols:
        return _kmeans_grouped(scaled, group_cols, k, max_iter, tol)
    return _kmeans_global(scaled, k, max_iter, tol)


def customer_segments(feat: DataFrame, k: int = 3, max_iter: int = 30) -> DataFrame:
    """Deterministic segments of the whole customer table: the unscaled
    features plus ``cluster`` (ids from 1)."""
    feat = cut_lineage(feat)
    labels = deterministic_kmeans(minmax_features(feat), (), k=k, max_iter=max_iter)
    return feat.join(labels, "customer_id").select("customer_id", *FEATURES, "cluster")


def grouped_segments(feat: DataFrame, group_cols: Sequence[str], k: int = 3, max_iter: int = 30) -> DataFrame:
    """The same segmentation run separately inside each group."""
    feat = cut_lineage(feat)
    labels = deterministic_kmeans(minmax_features(feat, group_cols), group_cols, k=k, max_iter=max_iter)
    keys = [*group_cols, "customer_id"]
    return feat.join(labels, keys).select(*keys, *FEATURES, "cluster")


def segment_labels(seg: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Label each non-empty segment high_value, cross_sell or occasional.

    high_value needs mean category diversity of at least 2 and mean volume at
    or above the segment's own 0.66 volume quantile; otherwise a diversity of
    at least 2 is cross_sell, and the rest are occasional.
    """
    keys = [*group_cols, "cluster"]
    means = seg.groupBy(*keys).agg(
        F.avg("total_volume").alias("_avg_volume"), F.avg("category_diversity").alias("_avg_diversity")
    )
    stats = means.join(exact_quantiles(seg, keys, "total_volume", {"_q66": 0.66}), keys)
    label = (
        F.when((F.col("_avg_diversity") >= 2) & (F.col("_avg_volume") >= F.col("_q66")), F.lit(HIGH_VALUE))
        .when(F.col("_avg_diversity") >= 2, F.lit(CROSS_SELL))
        .otherwise(F.lit(OCCASIONAL))
    )
    return stats.select(*group_cols, F.col("cluster").cast("int").alias("cluster"), label.alias("interpretation"))


def segment_descriptions(seg: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per non-empty segment: size, mean frequency, volume and distinct
    products (half-even to 2 decimals) and its label, ascending by cluster."""
    desc = seg.groupBy(*group_cols, "cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        F.bround(F.avg("frequency"), 2).alias("avg_frequency"),
        F.bround(F.avg("total_volume"), 2).alias("avg_volume"),
        F.bround(F.avg("distinct_products"), 2).alias("avg_distinct_products"),
    )
    return (
        desc.join(segment_labels(seg, group_cols), [*group_cols, "cluster"])
        .select(
            *group_cols,
            F.col("cluster").cast("int").alias("cluster"),
            "customers",
            "avg_frequency",
            "avg_volume",
            "avg_distinct_products",
            "interpretation",
        )
        .orderBy("cluster")
    )


# ---------------------------------------------------------------------------
# MLlib segmentation of the batch export job


def fit_ml_segments(feat: DataFrame, k: int = 3, seed: int = 42, max_iter: int = 20):
    """Fit the assembler, z-score scaler and seeded k-means; return the
    fitted pipeline model and the assignment with the scaled feature vector.

    Customers are first dealt and sorted by id, since the seed draws the first
    centres by the place of a row: the same customers give the same segments.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withStd=True, withMean=True),
            KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster"),
        ]
    )
    parts = int(feat.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    feat = cut_lineage(feat.repartition(parts, "customer_id").sortWithinPartitions("customer_id"))
    model = pipeline.fit(feat)
    assigned = model.transform(feat).withColumn("cluster", F.col("cluster").cast("int"))
    return model, cut_lineage(assigned)


def customer_segments_ml(feat: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """MLlib k-means segments: unscaled features plus cluster (ids from 0)."""
    _, assigned = fit_ml_segments(feat, k=k, seed=seed)
    return assigned.select("customer_id", *FEATURES, "cluster")


def silhouette_of(assigned: DataFrame) -> DataFrame:
    """Mean silhouette (squared Euclidean, standardized space) of an
    assignment that carries the ``features`` vector, and the clusters used.

    The silhouette is null when only one cluster is used.
    """
    from pyspark.ml.evaluation import ClusteringEvaluator

    used = assigned.select("cluster").distinct().count()
    value = None
    if used > 1:
        evaluator = ClusteringEvaluator(
            featuresCol="features", predictionCol="cluster", distanceMeasure="squaredEuclidean"
        )
        value = float(evaluator.evaluate(assigned))
    spark = assigned.sparkSession
    return spark.createDataFrame([(value, used)], "silhouette double, clusters bigint")


def segment_silhouette(feat: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    _, assigned = fit_ml_segments(feat, k=k, seed=seed)
    return silhouette_of(assigned)


def segment_summary(seg: DataFrame) -> DataFrame:
    """Per used cluster: size and the unrounded mean of each feature."""
    return (
        seg.groupBy("cluster")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg("frequency").alias("avg_frequency"),
            F.avg("distinct_products").alias("avg_distinct_products"),
            F.avg("total_volume").alias("avg_total_volume"),
            F.avg("category_diversity").alias("avg_category_diversity"),
        )
        .select(F.col("cluster").cast("int").alias("cluster"), *[c for c in (
            "customers", "avg_frequency", "avg_distinct_products", "avg_total_volume", "avg_category_diversity")])
        .orderBy("cluster")
    )


# --- reference SQL ------------------------------------------------------------
# Customer features and their scalings as plain SQL over ``purchase_lines``
# (DuckDB dialect); the tests compare the DataFrame operators with them.

CUSTOMER_FEATURES_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL})
SELECT customer_id, count(DISTINCT transaction_id) AS frequency,
       count(DISTINCT product_id) AS distinct_products,
       CAST(sum(quantity) AS DOUBLE) AS total_volume,
       count(DISTINCT category) AS category_diversity
FROM clean GROUP BY customer_id
"""


def _scaled_sql(expr: str, stats: str) -> str:
    cols = ",\n  ".join(expr.format(f=f) + f" AS {f}" for f in FEATURES)
    aggs = ",\n  ".join(s.format(f=f) for f in FEATURES for s in stats.split(";"))
    return f"""
WITH feat AS ({CUSTOMER_FEATURES_SQL}),
stats AS (SELECT {aggs} FROM feat)
SELECT customer_id,
  {cols}
FROM feat, stats
"""


MINMAX_FEATURES_SQL = _scaled_sql(
    "CASE WHEN max_{f} = min_{f} THEN 0.0 ELSE (CAST({f} AS DOUBLE) - min_{f}) / (max_{f} - min_{f}) END",
    "CAST(min({f}) AS DOUBLE) AS min_{f};CAST(max({f}) AS DOUBLE) AS max_{f}",
)

STANDARDIZED_FEATURES_SQL = _scaled_sql(
    "CASE WHEN sd_{f} IS NULL OR sd_{f} = 0 THEN 0.0 ELSE (CAST({f} AS DOUBLE) - mean_{f}) / sd_{f} END",
    "avg({f}) AS mean_{f};stddev_samp({f}) AS sd_{f}",
)

FEATURE_CORRELATION_SQL = f"""
WITH feat AS ({CUSTOMER_FEATURES_SQL}),
cells AS (
  {" UNION ALL ".join(
      f"SELECT '{a}' AS row_feature, '{b}' AS column_feature, "
      f"corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) AS r FROM feat"
      for a in FEATURES for b in FEATURES)}
)
SELECT row_feature, column_feature,
       CASE WHEN r IS NULL OR isnan(r) THEN 0.0 ELSE round_even(r, 3) END AS value
FROM cells
"""

CORRELATION_MATRIX_SQL = f"""
WITH cells AS ({FEATURE_CORRELATION_SQL})
SELECT row_feature,
  {", ".join(f"coalesce(max(value) FILTER (WHERE column_feature = '{b}'), 0.0) AS {b}" for b in FEATURES)}
FROM cells GROUP BY row_feature
"""
