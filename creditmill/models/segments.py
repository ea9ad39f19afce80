"""Borrower segmentation using k-means on credit score, debt-to-income ratio, utilization, income and loan amount."""

import logging
from functools import reduce
from operator import and_

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmill.operators.snapshots import loan_attributes
from creditmill.sources.stored import overwrite_and_read
from creditmill.workspace import checkpointed

log = logging.getLogger(__name__)

# Valid range of each clustering feature. Out-of-range values are placeholders or errors.
FEATURE_RANGES = {
    "fico_range_low": (300, 850),
    "dti": (0, 100),
    "revol_util": (0, 200),
    "annual_inc": (1, 10_000_000),
    "loan_amnt": (1, 10_000_000),
}
_LOG_SCALED_FEATURES = ("annual_inc", "loan_amnt")


def cluster_borrowers(
    loans: DataFrame, target: str, num_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Assign a `segment_no` to every loan whose features are all within their valid ranges.

    Writes the `assignments` and `segments` tables under `target`. The latter holds segment sizes and feature means.
    """
    is_usable = F.col("usable")
    is_in_range = reduce(
        and_, [F.col(name).between(*bounds) for name, bounds in FEATURE_RANGES.items()]
    )
    borrowers = checkpointed(
        loan_attributes(
            loans, is_in_range.eqNullSafe(True).alias("usable"), *FEATURE_RANGES
        )
    )
    features = [
        F.log(name) if name in _LOG_SCALED_FEATURES else F.col(name)
        for name in FEATURE_RANGES
    ]
    usable_count, means, stddevs = (
        borrowers.filter(is_usable)
        .agg(
            F.count("*"),
            F.array(*map(F.avg, features)),
            F.array(*map(F.stddev_pop, features)),
        )
        .first()
    )
    assignments = borrowers.filter(~is_usable).withColumn(
        "segment_no", F.lit(None).cast("int")
    )
    if usable_count:
        scaled_features = F.array(
            *[
                (feature - mean) / (stddev or 1.0)
                for feature, mean, stddev in zip(features, means, stddevs)
            ]
        )
        train = borrowers.filter(is_usable).withColumn(
            "features", array_to_vector(scaled_features)
        )
        # The default solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=num_segments,
            seed=seed,
            maxIter=40,
            tol=0.02,
            solver="row",
            predictionCol="segment_no",
        )
        assignments = (
            kmeans.fit(train).transform(train).drop("features").unionByName(assignments)
        )
    assignments = overwrite_and_read(assignments, f"{target}/assignments")
    segment_profiles = (
        assignments.filter(is_usable)
        .groupBy("segment_no")
        .agg(
            F.count("*").alias("loans"),
            *[F.avg(name).alias(f"mean_{name}") for name in FEATURE_RANGES],
        )
    )
    for segment in sorted(
        overwrite_and_read(segment_profiles, f"{target}/segments").collect()
    ):
        log.info("Borrower segment: %s", segment.asDict())
    return assignments.select("id", "usable", "segment_no")
