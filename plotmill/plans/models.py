"""Indicator-based models for land cover classification, bare soil imputation and vegetation clustering.

Both supervised models train on labeled visits before a cutoff date and predict on all other visits,
so a visit's own label never leaks into its prediction.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotmill.operators.joins import lookup
from plotmill.operators.raster import Raster
from plotmill.operators.visits import KEY
from plotmill.storage import checkpoint

SEED = 7

COVER_COLUMNS = ("baresoilcover", "totalfoliarcover", "shrubcover", "grasscover")

FEATURES = (*COVER_COLUMNS, "meanheight", "elevation")

# Physically plausible feature ranges, in percent, centimetres and metres. Pass these as ``limits``
# to treat out-of-range values as missing, so data entry errors don't dominate the fit.
PLAUSIBLE_RANGES = {
    **dict.fromkeys(COVER_COLUMNS, (0, 100)),
    "meanheight": (0, 9998),
    "elevation": (-500, 9000),
}

Limits = Mapping[str, tuple[float, float]]


def _prepare_train_test_split(
    visits: DataFrame,
    label: str,
    features: Sequence[str],
    cutoff: date,
    limits: Limits | None,
) -> tuple[DataFrame | None, DataFrame]:
    """Add a ``features`` vector and split visits into a training set (None if empty) and a test set.

    Missing values are imputed with the training mean and flagged by a missing-value indicator.
    Height and elevation are log-transformed because they have no upper bound.
    """
    range_checks = {
        name: f"{name} BETWEEN {low} AND {high}"
        for name, (low, high) in (limits or {}).items()
    }
    scaled = {
        name: (
            f"double({name})"
            if name in COVER_COLUMNS
            else f"sign({name}) * log1p(abs(double({name})))"
        )
        for name in features
    }
    feature_exprs = (
        f"IF({range_checks.get(name, 'true')}, {expr}, NULL) AS {name}"
        for name, expr in scaled.items()
    )
    is_training = (
        f"coalesce({label} IS NOT NULL AND datevisited < DATE '{cutoff}', false)"
    )
    df = checkpoint(
        visits.selectExpr(KEY, label, *feature_exprs, f"{is_training} AS is_training")
    )
    n_training, *means = (
        df.where("is_training")
        .selectExpr("count(*)", *(f"coalesce(avg({name}), 0)" for name in features))
        .first()
    )
    imputed = [
        f"coalesce({name}, {mean!r}D)"
        for name, mean in zip(features, means, strict=True)
    ]
    missing_flags = [f"double({name} IS NULL)" for name in features]
    df = df.withColumn(
        "features",
        array_to_vector(F.expr(f"array({', '.join(imputed + missing_flags)})")),
    )
    return df.where("is_training") if n_training else None, df.where("NOT is_training")


def predict_landcover(
    measurements: DataFrame, raster: Raster, cutoff: date, limits: Limits | None = None
) -> DataFrame:
    """Return the raster class and a random forest prediction based on field indicators and elevation."""
    visits = raster.sample(measurements).withColumnRenamed(
        "class_value", "raster_class"
    )
    train_df, test_df = _prepare_train_test_split(
        visits, "raster_class", FEATURES, cutoff, limits
    )
    if train_df is None:
        return test_df.selectExpr(
            KEY, "raster_class", "bigint(NULL) AS predicted_class"
        )
    label_indexer = StringIndexer(inputCol="raster_class", outputCol="label").fit(
        train_df
    )
    model = RandomForestClassifier(numTrees=20, maxDepth=6, seed=SEED).fit(
        label_indexer.transform(train_df)
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
    )
    return label_converter.transform(model.transform(test_df)).selectExpr(
        KEY, "raster_class", "bigint(predicted) AS predicted_class"
    )


def impute_bare_soil(
    measurements: DataFrame, cutoff: date, limits: Limits | None = None
) -> DataFrame:
    """Return the reported bare soil cover and a ridge regression estimate based on the other indicators."""
    features = [name for name in FEATURES if name != "baresoilcover"]
    visits = measurements.withColumnRenamed("baresoilcover", "reported")
    train_df, test_df = _prepare_train_test_split(
        visits, "reported", features, cutoff, limits
    )
    if train_df is None:
        return test_df.selectExpr(KEY, "reported", "double(NULL) AS estimated")
    model = LinearRegression(labelCol="reported", solver="normal", regParam=0.01).fit(
        train_df
    )
    return model.transform(test_df).selectExpr(
        KEY, "reported", "least(greatest(prediction, 0), 100) AS estimated"
    )


def cluster_vegetation_types(indicators: DataFrame, n_clusters: int = 8) -> DataFrame:
    """Run k-means on resolved indicator rows whose four cover values are all between 0 and 100."""
    valid_rows = indicators.where(
        " AND ".join(f"{name} BETWEEN 0 AND 100" for name in COVER_COLUMNS)
    )
    vectors = checkpoint(
        valid_rows.selectExpr(KEY, f"array({', '.join(COVER_COLUMNS)}) AS covers")
    )
    if vectors.isEmpty():
        return vectors.selectExpr(KEY, "0 AS cluster_id", "0L AS cluster_size")
    vectors = vectors.withColumn("features", array_to_vector("covers"))
    model = KMeans(k=n_clusters, seed=SEED, predictionCol="cluster_id").fit(vectors)
    assignments = model.transform(vectors).select(KEY, "cluster_id")
    cluster_sizes = assignments.groupBy("cluster_id").agg(
        F.expr("count(*) AS cluster_size")
    )
    return lookup(assignments, cluster_sizes, ["cluster_id"])
