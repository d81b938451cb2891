"""Cluster chambers by the shape of their flux time series."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soilbreath.functions.numbers import quotient, stable_avg
from soilbreath.operators.statistics import SERIES_KEY, measured_slots
from soilbreath.scale.ordering import with_row_number
from soilbreath.scale.salting import with_group_aggregates
from soilbreath.scale.scratch import materialize

QUARTERS = ["q1", "q2", "q3", "q4"]


def curve_shapes(slots: DataFrame) -> DataFrame:
    """Return each series' four quarter means as z-scores. Flat series are excluded."""
    values = materialize(measured_slots(slots).drop("first_datetime"))
    numbered = with_group_aggregates(
        with_row_number(values, SERIES_KEY, "cycle"),
        SERIES_KEY,
        "cycle",
        values,
        n=(F.sum, F.lit(1)),
    )
    quarter = quotient(4 * (F.col("row_no") - 1), F.col("n"))
    quarter_means = [
        stable_avg(F.when(quarter == index, F.col("value"))).alias(name)
        for index, name in enumerate(QUARTERS)
    ]
    mean = sum(F.col(name) for name in QUARTERS) / 4
    std = F.sqrt(sum((F.col(name) - mean) ** 2 for name in QUARTERS) / 4)
    return (
        numbered.filter("n >= 4")
        .groupBy(SERIES_KEY)
        .agg(*quarter_means)
        .filter(F.greatest(*QUARTERS) > F.least(*QUARTERS))
        .withColumns({name: (F.col(name) - mean) / std for name in QUARTERS})
    )


def cluster_shapes(shapes: DataFrame, n_clusters: int = 4, seed: int = 1) -> DataFrame:
    """Add a k-means `cluster_no`, ordered from the most decreasing to the most increasing shape."""
    shapes = materialize(shapes)
    if shapes.isEmpty():
        return shapes.withColumn("cluster_no", F.lit(0))
    vectors = VectorAssembler(inputCols=QUARTERS, outputCol="features").transform(
        shapes
    )
    model = KMeans(k=n_clusters, seed=seed, initSteps=4, maxIter=100, tol=1e-3).fit(
        vectors
    )
    centroids = sorted(
        model.clusterCenters(), key=lambda centroid: centroid[-1] - centroid[0]
    )

    def distance_struct(cluster_no: int) -> Column:
        distance = sum(
            (F.col(q) - float(c)) ** 2 for q, c in zip(QUARTERS, centroids[cluster_no])
        )
        return F.struct(distance.alias("distance"), F.lit(cluster_no).alias("number"))

    nearest = F.array_min(F.array(*map(distance_struct, range(len(centroids)))))
    return shapes.withColumn("cluster_no", nearest["number"])
