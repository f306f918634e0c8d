"""Cluster buyers by recency, frequency and monetary value (RFM) with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.scratch import materialize


def segment_buyers(profiles: DataFrame, k: int = 6, seed: int = 1) -> DataFrame:
    """Add a `segment` column that assigns each customer profile to one of `k` clusters.

    Order count and revenue are log-transformed so a single reseller doesn't get its own segment.
    """
    profiles = materialize(
        profiles.withColumn("receita", F.col("receita").cast("double"))
    )
    features = F.array(
        F.col("recency_days").cast("double"),
        F.log1p("num_pedidos"),
        F.log1p(F.greatest("receita", F.lit(0))),
    )
    # MLlib fails unless it finds `k` distinct initial centroids.
    unique_points = sorted(
        point for (point,) in profiles.select(features).distinct().take(k + 1)
    )
    if len(unique_points) <= k:
        position = F.array_position(
            F.lit(unique_points).cast("array<array<double>>"), features
        )
        return profiles.withColumn("segment", position.cast("int") - 1)
    points = profiles.withColumn("measures", array_to_vector(features))
    scaler = StandardScaler(inputCol="measures", outputCol="features", withMean=True)
    points = scaler.fit(points).transform(points)
    kmeans = KMeans(k=k, seed=seed, initSteps=k - 1, maxIter=40, tol=1e-2)
    model = kmeans.setPredictionCol("segment").fit(points)
    return model.transform(points).select(*profiles.columns, "segment")
