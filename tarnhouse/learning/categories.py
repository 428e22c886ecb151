"""Predict missing product categories from product names."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, nullif, struct, when

from tarnhouse.domain import UNKNOWN_CATEGORY
from tarnhouse.storage.scratch import materialize

# One in this many product names is held out of training for model evaluation.
HOLD_OUT_EVERY = 5

# Feature hashing keeps the model size independent of the number of products.
_WORD_BUCKETS = 2**16

# Match alphabetic tokens only: SKUs are unique, so they would only add noise.
_WORD = r"(?U)\b[\p{L}\p{M}]+\b"


def get_majority_categories(sales: DataFrame) -> DataFrame:
    """Return the most frequent known category per product name, or null if there is none."""
    category = nullif(col("product_category"), lit(UNKNOWN_CATEGORY)).alias("category")
    sort_key = when(col("category").isNotNull(), struct(-col("count"), "category"))
    return (
        sales.filter(col("product_name").isNotNull())
        .groupBy("product_name", category)
        .count()
        .groupBy("product_name")
        .agg(F.min(sort_key)["category"].alias("known_category"))
    )


def predict_categories(sales: DataFrame) -> DataFrame:
    """Return a ``predicted_category`` for each product, using naive Bayes on its name tokens."""
    is_held_out = crc32(col("product_name").cast("binary")) % HOLD_OUT_EVERY == 0
    products = materialize(
        get_majority_categories(sales).withColumn("held_out", is_held_out)
    )
    train_df = products.filter(col("known_category").isNotNull() & ~col("held_out"))
    if train_df.isEmpty():
        return products.withColumn("predicted_category", lit(None).cast("string"))

    label_indexer = StringIndexer(inputCol="known_category", outputCol="label").fit(
        train_df
    )
    stages = [
        RegexTokenizer(
            inputCol="product_name", outputCol="words", pattern=_WORD, gaps=False
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_WORD_BUCKETS,
            binary=True,
        ),
        NaiveBayes(smoothing=0.1, probabilityCol="", rawPredictionCol=""),
    ]
    model = Pipeline(stages=stages).fit(label_indexer.transform(train_df))
    predicted = lit(label_indexer.labels)[col("prediction").cast("int")].alias(
        "predicted_category"
    )
    return model.transform(products).select(*products.columns, predicted)
