"""Recommend products that a city doesn't sell yet, based on sales in similar cities.

To avoid pairwise comparisons of cities or products, cities are clustered by product mix and all
products are ranked once per cluster. Each city gets the top-ranked products it doesn't sell. The
cost therefore scales with the number of distinct (city, product) pairs in the sales data.
"""

from datetime import date

from pyspark.ml.feature import Normalizer, StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    log1p,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    when,
)

from tarnhouse.learning.clustering import with_clusters
from tarnhouse.operators.ordering import with_row_number
from tarnhouse.operators.rows import top_per_group
from tarnhouse.storage.scratch import materialize

NUM_SUGGESTIONS = 5
NUM_CLUSTERS = 12

# Products are hashed into this many buckets, so each city's feature vector has a fixed size.
_PROFILE_BUCKETS = 256

# Cluster scores are smoothed with the global per-city average, weighted as this many cities.
_PRIOR_WEIGHT = 2


def suggest_products(
    sales: DataFrame, top_n: int = NUM_SUGGESTIONS, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Recommend ``top_n`` ranked products per city from those sold only in other cities."""
    city_products = materialize(_count_lines_by_city_product(sales))
    cities = materialize(_cluster_cities(city_products, num_clusters))
    clustered_sales = city_products.join(cities.select("city", "taste"), "city")
    rankings = materialize(
        _rank_products_by_cluster(clustered_sales, num_clusters, cities.count())
    )

    # A city that sells n products only needs the first n + top_n entries of its cluster's ranking.
    candidate_ranks = explode(sequence(lit(1).cast("bigint"), col("products") + top_n))
    # Force sort-merge joins: Spark's size estimate ignores the explode, so it would broadcast.
    candidates = (
        cities.select("city", "taste", candidate_ranks.alias("place"))
        .join(rankings.hint("merge"), ["taste", "place"])
        .join(city_products.hint("merge"), ["city", "product_name"], "anti")
    )
    suggestions = top_per_group(candidates, ["city"], ["place"], top_n)
    return suggestions.select("city", col("rank").cast("int"), "product_name")


def backtest(sales: DataFrame, cutoff: date) -> DataFrame:
    """Recommend products from sales before ``cutoff`` and flag those that were ``sold_later``."""
    is_before_cutoff = col("sale_date") < cutoff
    return (
        suggest_products(sales.filter(is_before_cutoff))
        .join(
            _count_lines_by_city_product(sales.filter(~is_before_cutoff)).hint("merge"),
            ["city", "product_name"],
            "left",
        )
        .select(
            "city", "rank", "product_name", col("lines").isNotNull().alias("sold_later")
        )
    )


def _count_lines_by_city_product(sales: DataFrame) -> DataFrame:
    valid_sales = sales.dropna(subset=["city", "product_name"])
    return valid_sales.groupBy("city", "product_name").agg(count("*").alias("lines"))


def _cluster_cities(city_products: DataFrame, num_clusters: int) -> DataFrame:
    """Cluster cities by how their product mix deviates from the mean.

    Returns each city's product count (``products``) and cluster ID (``taste``).
    """
    bucket = pmod(F.hash("product_name"), _PROFILE_BUCKETS).alias("bucket")
    product_mix = transform(
        sequence(lit(0), lit(_PROFILE_BUCKETS - 1)),
        lambda index: sqrt(coalesce(col("buckets")[index], lit(0)) / col("total")),
    )
    profiles = materialize(
        city_products.groupBy("city", bucket)
        .agg(F.sum("lines").alias("lines"), count("*").alias("products"))
        .groupBy("city")
        .agg(
            map_from_entries(collect_list(struct("bucket", "lines"))).alias("buckets"),
            F.sum("lines").alias("total"),
            F.sum("products").alias("products"),
        )
        .select("city", "products", array_to_vector(product_mix).alias("mix"))
    )
    if profiles.isEmpty():
        return profiles.select("city", "products", lit(0).alias("taste"))
    scaler = StandardScaler(
        withMean=True, withStd=False, inputCol="mix", outputCol="departure"
    )
    normalizer = Normalizer(inputCol="departure", outputCol="direction")
    normalized = normalizer.transform(scaler.fit(profiles).transform(profiles))
    clustered = with_clusters(normalized, col("direction"), num_clusters, "taste")
    return clustered.select("city", "products", "taste")


def _rank_products_by_cluster(
    clustered_sales: DataFrame, num_clusters: int, num_cities: int
) -> DataFrame:
    """Rank all products for each cluster, returning the rank as ``place``."""
    weight = log1p("lines")
    prior = F.sum(weight) * (_PRIOR_WEIGHT / max(num_cities, 1))
    cluster_scores = [
        F.sum(when(col("taste") == cluster_id, weight).otherwise(0.0))
        for cluster_id in range(num_clusters)
    ]
    # Materialize first: floating-point sums are nondeterministic, and a retry must not reorder them.
    scores = materialize(
        clustered_sales.groupBy("product_name")
        .agg(array(*[score + prior for score in cluster_scores]).alias("scores"))
        .select("product_name", posexplode("scores").alias("taste", "score"))
    )
    order_by = [desc("score"), "product_name"]
    return with_row_number(scores, order_by, "place", group_by=["taste"]).drop("score")
