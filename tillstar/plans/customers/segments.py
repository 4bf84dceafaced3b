"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import money_sum
from tillstar.plans.customers.profiles import aggregate_with_recency
from tillstar.scratch import checkpoint
from tillstar.sources.datasets import read_dataset

_FEATURE_COLUMNS = ("recency_days", "active_days", "revenue")
_FEWEST_TASKS, _BUYERS_PER_TASK = 8, 1_000_000
# Training converges when no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.005
_NO_ITERATION_LIMIT = 2**31 - 1


def segment_buyers(facts: DataFrame, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Cluster buyers with k-means on log-transformed, standardised RFM features.

    Segments are numbered from 0 in ascending order of revenue.
    """
    buyers = aggregate_with_recency(
        facts.filter(F.col("total_price") > 0),
        F.count_distinct("order_date").alias("active_days"),
        money_sum().alias("revenue"),
    )
    log_features = [F.log1p(column) for column in _FEATURE_COLUMNS]
    buyer_count, means, stddevs = buyers.agg(
        F.count("*"),
        F.array(*map(F.avg, log_features)),
        F.array(*map(F.stddev_pop, log_features)),
    ).first()
    if buyer_count < 2:
        return buyers.withColumn("segment", F.lit(0))
    scaled_features = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    ]
    # Initial centroids are sampled by position, so make partitioning and row order deterministic.
    training = checkpoint(
        buyers.repartition(
            max(_FEWEST_TASKS, buyer_count // _BUYERS_PER_TASK), "user_id"
        )
        .sortWithinPartitions("user_id")
        .withColumn("features", array_to_vector(F.array(*scaled_features)))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=_NO_ITERATION_LIMIT, tol=_TOLERANCE
    ).fit(training)
    centroid_revenues = [
        centroid[_FEATURE_COLUMNS.index("revenue")]
        for centroid in model.clusterCenters()
    ]
    clusters_by_revenue = sorted(
        range(len(centroid_revenues)), key=centroid_revenues.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_revenue), F.col("prediction")) - 1
    return model.transform(training).select(
        *buyers.columns, segment.cast("int").alias("segment")
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value."""
    return segment_buyers(read_dataset(spark, data_dir, "stored_facts"))
