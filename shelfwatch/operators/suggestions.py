"""Suggesting a criticality segment for unclassified series.

Classified series (current segment exactly A, B, C or D) teach a Spark ML
random forest how stock behaves in each segment: how often and how long the
series runs out, how fast it is consumed, how much it holds and how long its
history is. The forest then scores every unclassified series. Training and
scoring are distributed Spark jobs over one feature row per series.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.columns import SERIES_KEY, UNSEGMENTED, ratio
from shelfwatch.operators.segments import VALID_SEGMENTS, attach_segment
from shelfwatch.operators.series import series_summary
from shelfwatch.session import checkpoint_dir

FEATURES = [
    "stockout_rate", "episode_rate", "mean_run", "drop_rate", "log_consumption",
    "log_stock", "log_rows", "log_cover", "has_cover",
]


def series_features(stock: DataFrame, segments: DataFrame) -> DataFrame:
    """One row per series with its current segment and behaviour features."""
    s = attach_segment(series_summary(stock), segments)
    m = F.coalesce(F.col("mean_consumption"), F.lit(0.0))
    cur = F.coalesce(F.col("current_stock"), F.lit(0.0))
    cover = F.try_divide(cur, F.col("mean_consumption"))
    return s.select(
        *SERIES_KEY, "segment",
        ratio(F.col("stockout_days"), F.col("row_count")).alias("stockout_rate"),
        ratio(F.col("episode_count"), F.col("row_count")).alias("episode_rate"),
        F.coalesce(ratio(F.col("stockout_days"), F.col("episode_count")), F.lit(0.0)).alias("mean_run"),
        ratio(F.col("drop_count"), F.col("row_count")).alias("drop_rate"),
        F.log1p(m).alias("log_consumption"),
        F.log1p(F.greatest(cur, F.lit(0.0))).alias("log_stock"),
        F.log1p(F.col("row_count").cast("double")).alias("log_rows"),
        F.coalesce(F.signum(cover) * F.log1p(F.abs(cover)), F.lit(0.0)).alias("log_cover"),
        cover.isNotNull().cast("double").alias("has_cover"),
    )


def _pipeline(num_trees: int, seed: int) -> Pipeline:
    indexer = StringIndexer(inputCol="segment", outputCol="label", handleInvalid="error")
    return Pipeline(stages=[
        indexer,
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=num_trees, maxDepth=6,
                               seed=seed, probabilityCol="probability"),
    ])


def fit_segment_model(features: DataFrame, num_trees: int = 40, seed: int = 7):
    """Train on the classified series of ``features``."""
    train = features.filter(F.col("segment").isin(*VALID_SEGMENTS))
    return _pipeline(num_trees, seed).fit(train)


def predict_segments(model, features: DataFrame) -> DataFrame:
    """Score ``features`` with a trained model: ``suggested_segment`` and its probability."""
    labels = model.stages[0].labels
    scored = model.transform(features)
    named = IndexToString(inputCol="prediction", outputCol="suggested_segment", labels=labels).transform(scored)
    return named.withColumn("confidence", F.array_max(vector_to_array("probability")))


def segment_suggestion(stock: DataFrame, segments: DataFrame, num_trees: int = 40, seed: int = 7) -> DataFrame:
    """Per unclassified series: ``sku, site, suggested_segment, confidence``.

    Series with a NULL key are left out: a suggestion could never be entered
    for them in the classification sheet.
    """
    checkpoint_dir(stock.sparkSession)
    feats = series_features(stock, segments).checkpoint(eager=True)
    model = fit_segment_model(feats, num_trees, seed)
    todo = feats.filter((F.col("segment") == UNSEGMENTED) & F.col("sku").isNotNull() & F.col("site").isNotNull())
    return predict_segments(model, todo).select(*SERIES_KEY, "suggested_segment", "confidence")
