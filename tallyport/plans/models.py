"""Predict transit time and late-delivery risk from features known at booking time.

Both models are linear over hashed categorical features. Feature hashing needs no vocabulary, so
null is just another category and an unseen value has no effect. Numeric features are bucketed so
that outliers in weight or promised transit time do not distort predictions.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    dayofweek,
    exp,
    expr,
    floor,
    lit,
    log,
    log2,
    when,
)

from tallyport.functions.time import hours_between, utc_date

_HASH_BUCKETS = 1024
# L2 regularization strength as a number of prior rows: rare categories shrink more towards zero.
_PRIOR_ROWS_REGRESSION = 5.0
_PRIOR_ROWS_CLASSIFIER = 4.0
# Each task's normal equations take 4 MB, so sum them on the executors with tree aggregation.
_AGGREGATION_DEPTH = 3


def actual_hours() -> Column:
    """Return the hours from booking to delivery, or null if unknown or not positive."""
    hours = hours_between("created_at", "delivered_at")
    return when(hours > 0, hours)


def was_late() -> Column:
    """Return whether delivery was after the promised time, or null if either time is null."""
    return F.col("delivered_at") > F.col("promised_at")


def _with_features(shipments: DataFrame) -> DataFrame:
    promised_hours_bucket = floor(4 * log2(hours_between("created_at", "promised_at")))
    categorical_cols = {
        "_carrier": F.col("carrier"),
        "_service": F.col("service_level"),
        "_promise": promised_hours_bucket,
        "_service_promise": concat_ws("/", "service_level", promised_hours_bucket),
        "_origin": F.col("origin_depot"),
        "_destination": F.col("destination.depot"),
        "_weekday": dayofweek(utc_date("created_at")),
        "_weight": expr("floor(log2(least(weight_kg, 4096)) / 2)"),
    }
    string_cols = {
        name: coalesce(col.cast("string"), lit(""))
        for name, col in categorical_cols.items()
    }
    hasher = FeatureHasher(
        numFeatures=_HASH_BUCKETS, inputCols=list(string_cols), outputCol="features"
    )
    return hasher.transform(shipments.withColumns(string_cols))


def _build_training_set(shipments: DataFrame, label: Column) -> tuple[DataFrame, int]:
    labelled_df = shipments.withColumn("label", label).filter("label is not null")
    return _with_features(labelled_df).select("features", "label"), labelled_df.count()


def train_transit_time(shipments: DataFrame, model_path: str) -> bool:
    """Train and save the transit-time model; return False without saving if no row has a label.

    Uses ridge regression on log hours, because carrier, service and depots have multiplicative
    effects. The normal equations are aggregated in a single pass over the shipments.
    """
    training_df, row_count = _build_training_set(shipments, log(actual_hours()))
    if row_count:
        ridge = LinearRegression(
            solver="normal",
            regParam=_PRIOR_ROWS_REGRESSION / row_count,
            standardization=False,
            aggregationDepth=_AGGREGATION_DEPTH,
        )
        ridge.fit(training_df).save(model_path)
    return row_count > 0


def predict_transit_time(shipments: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_hours``, the predicted median transit time, using a saved model."""
    scored_df = LinearRegressionModel.load(model_path).transform(
        _with_features(shipments)
    )
    return scored_df.select(
        *shipments.columns, exp("prediction").alias("predicted_hours")
    )


def train_late_risk(shipments: DataFrame, model_path: str) -> bool:
    """Train and save the late-delivery model; return False without saving if no row has a label."""
    training_df, row_count = _build_training_set(shipments, was_late().cast("double"))
    if row_count:
        classifier = LogisticRegression(
            regParam=_PRIOR_ROWS_CLASSIFIER / row_count,
            standardization=False,
            maxIter=40,
            tol=1e-4,
        )
        classifier.fit(training_df).save(model_path)
    return row_count > 0


def score_late_risk(shipments: DataFrame, model_path: str) -> DataFrame:
    """Add ``risk``, the probability of late delivery, using a saved model."""
    scored_df = LogisticRegressionModel.load(model_path).transform(
        _with_features(shipments)
    )
    return scored_df.select(
        *shipments.columns, vector_to_array("probability")[1].alias("risk")
    )
