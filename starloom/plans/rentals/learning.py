"""Price prediction and market segmentation of listings with MLlib."""

from itertools import compress

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log, struct, when

from starloom.operators.checkpoints import checkpoint, checkpoint_with_metric
from starloom.operators.joins import with_group_aggregates
from starloom.operators.ordered import first_per_key
from starloom.plans.rentals.model import SIZE_COLUMNS
from starloom.plans.rentals.staging import staged_listings
from starloom.session import map_concurrently

_TYPES = ("room_type", "property_type")
_LOCATION_LEVELS = (["city"], ["city", "neighbourhood_cleansed"])
_NUM_HASHED_FEATURES = 512
_RIDGE_PENALTY = 0.01
_MAX_LOG_PRICE = 700
# A location's mean residual is shrunk by half when it has this many training listings.
_LOCATION_PRIOR_WEIGHT = 5
_NUM_CLUSTERING_RUNS = 4


def listing_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a nightly price for every listing from its type, size and location.

    A ridge regression predicts log price from type and size. Location cardinality grows with the
    data, so location effects are estimated as shrunken mean residuals instead of coefficients.
    Ids divisible by 5 are marked ``held_out`` and excluded from training for evaluation.
    """
    examples_df, label_bounds = checkpoint_with_metric(
        _build_price_examples(staged_listings(spark, data_dir)),
        "approx_percentile(label, array(0.01, 0.99))",
    )
    if not label_bounds:
        return examples_df.selectExpr(
            "id", "price", "held_out", "double(NULL) AS predicted_price"
        )

    low, high = label_bounds
    # Winsorize the training labels to limit outliers. Predictions are clipped only to keep them finite.
    label = col("label")
    winsorized_df = examples_df.withColumn(
        "label", when(label < low, low).when(label > high, high).otherwise(label)
    )
    price_expr = f"exp(least(greatest(prediction, -{_MAX_LOG_PRICE}), {_MAX_LOG_PRICE})) AS predicted_price"
    return _add_location_effects(_add_regression_predictions(winsorized_df)).selectExpr(
        "id", "price", "held_out", price_expr
    )


def _build_price_examples(staged_df: DataFrame) -> DataFrame:
    """Return one row of features per id, with log price as the ``label`` for training rows only."""
    categorical_columns = (*_TYPES, *_LOCATION_LEVELS[-1])
    return (
        staged_df.groupBy("id")
        .agg(
            F.max("price").alias("price"),
            F.max(struct(*categorical_columns, *SIZE_COLUMNS)).alias("traits"),
        )
        .selectExpr(
            "id",
            "price",
            "id % 5 = 0 AS held_out",
            *(f"lower(trim(traits.{name})) AS {name}" for name in categorical_columns),
            *(
                f"ln(1 + greatest(traits.{name}, 0D)) AS {name}"
                for name in SIZE_COLUMNS
            ),
            *(f"double(traits.{name} IS NULL) AS no_{name}" for name in SIZE_COLUMNS),
        )
        .selectExpr("*", "IF(price > 0 AND NOT held_out, ln(price), NULL) AS label")
    )


def _add_regression_predictions(examples_df: DataFrame) -> DataFrame:
    # Skip constant size features: they carry no signal, and rounding error in their variance would destabilize the solver.
    has_variance = (
        examples_df.filter("label IS NOT NULL")
        .selectExpr(*(f"min({name}) < max({name})" for name in SIZE_COLUMNS))
        .first()
    )
    feature_columns = [
        *_TYPES,
        *compress(SIZE_COLUMNS, has_variance),
        *(f"no_{name}" for name in SIZE_COLUMNS),
    ]
    hasher = FeatureHasher(
        inputCols=feature_columns,
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    features_df = hasher.transform(examples_df)
    regression = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(
        features_df.filter("label IS NOT NULL")
    )
    return regression.transform(features_df).drop("features", *feature_columns)


def _add_location_effects(predictions_df: DataFrame) -> DataFrame:
    location_effect = expr(
        f"coalesce(sum(label - prediction), 0) / (count(label) + {_LOCATION_PRIOR_WEIGHT}) AS level"
    )
    for location_columns in _LOCATION_LEVELS:
        effects_df = with_group_aggregates(
            checkpoint(predictions_df), location_columns, location_effect
        )
        predictions_df = effects_df.withColumn(
            "prediction", expr("prediction + level")
        ).drop("level")
    return predictions_df


def listing_segments(
    spark: SparkSession, data_dir: str, segments: int = 8
) -> DataFrame:
    """Cluster the listings into segments by price and size.

    Prices and sizes repeat, so k-means is fitted on the distinct points, weighted by listing count.
    It can converge to a poor local optimum, so it runs with several seeds and the best model is kept.
    """
    size_columns = ["accommodates", "bedrooms", "bathrooms"]
    valid_df = (
        staged_listings(spark, data_dir)
        .select("id", "price", *size_columns)
        .dropna()
        .filter("price > 0")
    )
    listings_df, listing_count = checkpoint_with_metric(
        first_per_key(valid_df, ["id"], ["price", *size_columns]), "count(*)"
    )
    if not listing_count:
        return listings_df.selectExpr("*", "0 AS segment")

    def assemble_features(df: DataFrame) -> DataFrame:
        assembler = VectorAssembler(
            inputCols=["log_price", *size_columns], outputCol="point"
        )
        return assembler.transform(df.withColumn("log_price", log("price")))

    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True).fit(
        assemble_features(listings_df)
    )
    distinct_points_df = scaler.transform(
        assemble_features(
            checkpoint(listings_df.groupBy("price", *size_columns).count())
        )
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=segments, seed=seed, tol=0.02, weightCol="count").fit(
            distinct_points_df
        )

    models = map_concurrently(spark, fit_kmeans, range(_NUM_CLUSTERING_RUNS)).values()
    best_model = min(
        models,
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
        ),
    )
    segmented_df = best_model.transform(
        scaler.transform(assemble_features(listings_df))
    )
    return segmented_df.selectExpr(*listings_df.columns, "prediction AS segment")
