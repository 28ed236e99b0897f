"""Patient segmentation by age, visits, bed days and charges."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.measures import clamped_age, stay_days, total_billed
from wardlight.scratch import materialize, release, store

# Initialization aggregates patients into grid cells a quarter of a standard deviation wide in every feature.
_CELLS_PER_STDDEV = 4

_CONVERGENCE_RATIO = 0.99
_MOST_PASSES = 200

# Squared distances up to this value are treated as floating-point error.
_SQUARED_DISTANCE_EPSILON = 1e-24


def patient_clusters(admissions: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return one row per patient name with its totals and zero-based k-means `cluster`.

    Counts and amounts are log-transformed, and all four features are standardized. Centroids are initialized
    cheaply from a weighted grid summary, then refined over all patients until no cluster is empty and
    99% of the patients are nearest to their own cluster's mean.
    """
    features = {
        "age": F.col("mean_age"),
        "visits": F.log("admissions"),
        "days": F.log1p("bed_days"),
        "charges": F.log1p("charges"),
    }
    patients = store(
        admissions.groupBy("name").agg(
            F.count("*").alias("admissions"),
            F.avg(clamped_age()).alias("mean_age"),
            F.sum(F.greatest(stay_days(), F.lit(0))).alias("bed_days"),
            total_billed(F.greatest("billing_amount", F.lit(0))).alias("charges"),
        ),
        **{
            name: F.struct(F.avg(value), F.stddev_pop(value))
            for name, value in features.items()
        },
    )
    if not patients.rows:
        return patients.frame.withColumn("cluster", F.lit(0))

    scaled_features = []
    for name, value in features.items():
        mean, stddev = patients.metrics[name]
        scaled_features.append(
            (value - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        )

    points = patients.frame.withColumn("point", F.array(*scaled_features))
    centroids = _fit_centroids(
        points,
        _initialize_centroids(patients.frame, scaled_features, num_clusters),
        num_clusters,
    )
    return points.withColumn(
        "cluster", _find_nearest_centroid(centroids)["cluster"]
    ).drop("point")


def _initialize_centroids(
    patients: DataFrame, scaled_features: list[Column], num_clusters: int
) -> list[list[float]]:
    cells = patients.groupBy(
        *(F.floor(value * _CELLS_PER_STDDEV) for value in scaled_features)
    )
    aggregations = [
        array_to_vector(F.array(*map(F.avg, scaled_features))).alias("point"),
        F.count("*").alias("weight"),
    ]
    points = materialize(cells.agg(*aggregations).select("point", "weight"))
    # Unlike the default solver, the row solver handles fewer points than clusters.
    model = KMeans(
        k=num_clusters,
        featuresCol="point",
        weightCol="weight",
        solver="row",
        seed=0,
        tol=5e-3,
    ).fit(points)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    release(points)
    return centroids


def _fit_centroids(
    points: DataFrame, centroids: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Run Lloyd's algorithm, reseeding an empty cluster at the point farthest from its nearest centroid."""
    prev_centroids = None
    for _ in range(_MOST_PASSES):
        is_unchanged = (
            F.col("nearest.cluster")
            == _find_nearest_centroid(prev_centroids)["cluster"]
            if prev_centroids
            else F.lit(False)
        )
        clusters = sorted(
            points.withColumn("nearest", _find_nearest_centroid(centroids))
            .groupBy("nearest.cluster")
            .agg(
                F.count("*").alias("patients"),
                F.count_if(is_unchanged).alias("staying"),
                F.array(
                    *(F.avg(F.col("point")[axis]) for axis in range(len(centroids[0])))
                ).alias("mean"),
                F.max(F.struct("nearest.distance", "point")).alias("farthest"),
            )
            .collect()
        )
        means = [row.mean for row in clusters]
        farthest = max(row.farthest for row in clusters)
        if (
            len(clusters) < num_clusters
            and farthest.distance > _SQUARED_DISTANCE_EPSILON
        ):
            prev_centroids, centroids = None, [*means, farthest.point]
        elif sum(row.staying for row in clusters) >= _CONVERGENCE_RATIO * sum(
            row.patients for row in clusters
        ):
            return prev_centroids
        else:
            prev_centroids, centroids = (
                centroids if len(clusters) == len(centroids) else None
            ), means
    raise RuntimeError(f"The segments did not settle within {_MOST_PASSES} passes.")


def _find_nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return a struct of the squared `distance` from `point` to the nearest centroid and its `cluster` index."""
    candidates = []
    for cluster, centroid in enumerate(centroids):
        deltas = [F.col("point")[axis] - value for axis, value in enumerate(centroid)]
        candidates.append(
            F.struct(
                sum(delta * delta for delta in deltas).alias("distance"),
                F.lit(cluster).alias("cluster"),
            )
        )
    return F.array_min(F.array(*candidates))
