"""Explicit ratings: the kept rating per (user, item) and ALS factorisation."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models.top_items import top_inner_products
from ..operators.relational import latest_per_key
from ..session import materialize, report
from ..tables import read_table


def kept_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings in [0.5, 5]; per (user, item) the latest, ties to the higher rating."""
    valid = ratings.where(F.col("rating").isNotNull() & F.col("rating").between(0.5, 5.0))
    latest = latest_per_key(valid.select("user_id", "item_id", "rating", "rated_at"), ["user_id", "item_id"],
                            [F.col("rated_at"), F.col("rating")])
    return latest.select("user_id", "item_id", "rating")


KEPT_RATINGS_SQL = """
SELECT DISTINCT ON (user_id, item_id) user_id, item_id, rating FROM ratings
WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5
ORDER BY user_id, item_id, rated_at DESC, rating DESC
"""


def _factorised(kept: DataFrame, rank: int, iterations: int, reg: float):
    return ALS(rank=rank, maxIter=iterations, regParam=reg, userCol="user_id", itemCol="item_id",
               ratingCol="rating", seed=1, coldStartStrategy="nan").fit(kept)


def ratings_als(spark: SparkSession, base_dir: str, rank: int = 10, iterations: int = 10, reg: float = 0.01) -> DataFrame:
    """Explicit ALS (rank 10, 10 iterations, lambda 0.01) predicting every kept pair."""
    kept = materialize(kept_ratings(read_table(spark, base_dir, "ratings")))
    out = _factorised(kept, rank, iterations, reg).transform(kept).select(
        "user_id", "item_id", "rating", F.col("prediction").cast("double"))
    stats = out.agg(F.avg((F.col("prediction") - F.col("rating")) ** 2).alias("mse"),
                    F.var_samp("rating").alias("var")).first()
    report("ratings_als", training_mse=stats["mse"], rating_variance=stats["var"])
    return out


def user_item_recommendations(spark: SparkSession, base_dir: str, k: int = 10, rank: int = 10, iterations: int = 10,
                              reg: float = 0.01) -> DataFrame:
    """The ten items each user hasn't rated that the rating model predicts highest."""
    kept = materialize(kept_ratings(read_table(spark, base_dir, "ratings")))
    model = _factorised(kept, rank, iterations, reg)
    rated = kept.select(F.col("user_id").alias("user"), F.col("item_id").alias("item"))
    found = top_inner_products(model.userFactors, model.itemFactors, rated, k)
    return found.select(F.col("user").alias("user_id"), "rank", F.col("item").alias("item_id"), F.col("score").alias("prediction"))
