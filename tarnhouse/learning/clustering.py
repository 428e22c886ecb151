"""K-means clustering of economies and transit stops."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, lit, log, stddev_pop

from tarnhouse.analytics.timetable import get_stop_positions
from tarnhouse.domain import INDICATORS
from tarnhouse.session import run_concurrently
from tarnhouse.storage.scratch import materialize

# Kilometres per degree in the service area, which is small enough for a planar approximation.
KM_PER_DEGREE_LAT, KM_PER_DEGREE_LON = 111, 71


def with_clusters(
    df: DataFrame,
    features: Column,
    num_clusters: int,
    output_column: str,
    num_runs: int = 3,
    max_iter: int = 30,
) -> DataFrame:
    """Assign each row to one of ``num_clusters`` k-means clusters based on ``features``.

    K-means can converge to a poor local optimum, so it runs with several seeds and the model with
    the lowest training cost is used. ``df`` is read once per run and should be materialized.
    """
    if df.isEmpty():
        return df.withColumn(output_column, lit(0))
    features_df = df.withColumn("_features", features)

    def fit(seed: int) -> KMeansModel:
        params = {
            "featuresCol": "_features",
            "predictionCol": output_column,
            "maxIter": max_iter,
        }
        # The block solver fails if there are fewer distinct points than clusters.
        return KMeans(k=num_clusters, seed=seed, solver="row", **params).fit(
            features_df
        )

    models = run_concurrently(df.sparkSession, fit, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("_features")


def cluster_economies(indicators: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster the country-years that have all five indicators, using four standardised features."""
    features = {
        "z_income": log(col("gdp_usd") / col("population")),
        "z_growth": col("gdp_growth_pct"),
        "z_inflation": col("inflation_pct"),
        "z_unemployment": col("unemployment_pct"),
    }
    features_df = materialize(
        indicators.dropna(subset=list(INDICATORS.values()))
        .filter((col("gdp_usd") > 0) & (col("population") > 0))
        .select(
            "country_code",
            "year",
            *[value.alias(name) for name, value in features.items()]
        )
    )
    stats = features_df.agg(
        *[array(avg(name), stddev_pop(name)) for name in features]
    ).first()
    z_scores = {
        name: (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(features, stats, strict=True)
    }
    vector = array_to_vector(array(*features))
    return with_clusters(
        features_df.withColumns(z_scores), vector, num_clusters, "cluster"
    )


def cluster_service_areas(stops: DataFrame, num_clusters: int = 20) -> DataFrame:
    """Cluster the stops in one snapshot into ``num_clusters`` compact areas."""
    coords_km = array(
        col("stop_lat") * KM_PER_DEGREE_LAT, col("stop_lon") * KM_PER_DEGREE_LON
    )
    return with_clusters(
        materialize(get_stop_positions(stops)),
        array_to_vector(coords_km),
        num_clusters,
        "area",
    )
