"""Cluster devices into segments by application usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.folders import Workspace
from cellmeter.operators.joins import lookup
from cellmeter.operators.users import count_user_duplicates
from cellmeter.schemas import TEXT, columns
from cellmeter.session import shuffle_partitions


def segment_devices(
    usage: DataFrame, users: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each known device's ``messages`` count, k-means ``segment`` and squared ``distance`` from the
    segment's centroid. A device's profile is the fraction of its messages that belongs to each app.

    Profiles are sparse vectors with a separate dimension for every app, including rare ones.
    """
    workspace = Workspace.fresh(usage.sparkSession, "segments")
    profiles = workspace.save(_build_profiles(usage, users))
    vectors = _build_feature_vectors(profiles, workspace)
    if vectors.isEmpty():
        assignments = vectors.withColumn("segment", F.lit(0))
    else:
        # The block solver fails when there are fewer distinct profiles than segments.
        estimator = KMeans(
            k=num_segments, seed=seed, maxIter=30, solver="row", predictionCol="segment"
        )
        assignments = estimator.fit(vectors).transform(vectors)
    return _with_distances(
        profiles, workspace.save(assignments.select("id", "segment"))
    )


def _build_profiles(usage: DataFrame, users: DataFrame) -> DataFrame:
    counts = usage.where(F.col("app").isNotNull()).groupBy("id", "app").count()
    totals = (
        counts.groupBy("id")
        .agg(F.sum("count").alias("messages"))
        .join(count_user_duplicates(users), "id")
        .drop("copies")
    )
    return (
        lookup(counts, totals, ["id"])
        .withColumn("share", F.col("count") / F.col("messages"))
        .drop("count")
    )


def _build_feature_vectors(profiles: DataFrame, workspace: Workspace) -> DataFrame:
    """Build a sparse ``features`` vector for each id.

    Spark SQL cannot construct sparse vectors, so the underlying struct is written out and read back as ``VectorUDT``.
    """
    spark = profiles.sparkSession
    # Index apps within hash buckets and interleave the indices to avoid a single-partition window.
    num_buckets = shuffle_partitions(spark)
    bucket = F.pmod(F.hash("app"), F.lit(num_buckets))
    feature_index = (
        F.row_number().over(Window.partitionBy(bucket).orderBy("app")) - 1
    ) * num_buckets + bucket
    apps = workspace.save(
        profiles.select("app").distinct().withColumn("dimension", feature_index)
    )
    vector_struct = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        (apps.agg(F.max("dimension")).scalar() + 1).alias("size"),
        F.col("entries.dimension").alias("indices"),
        F.col("entries.share").alias("values"),
    )
    entries = F.sort_array(F.collect_list(F.struct("dimension", "share"))).alias(
        "entries"
    )
    vectors = (
        lookup(profiles, apps, ["app"])
        .groupBy("id")
        .agg(entries)
        .select("id", vector_struct.alias("features"))
    )
    workspace.save(vectors, "vectors")
    return spark.read.schema(columns(id=TEXT, features=VectorUDT())).parquet(
        (workspace.folder / "vectors").path
    )


def _with_distances(profiles: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute the squared Euclidean distance from each profile p to its centroid m.

    Uses |p - m|^2 = |m|^2 + sum(p * (p - 2m)), so the sum only needs terms for the apps that the device uses.
    """
    members = lookup(profiles, assignments, ["id"])
    segment_sizes = assignments.groupBy("segment").agg(F.count("*").alias("devices"))
    centroids = (
        members.groupBy("segment", "app")
        .agg(F.sum("share").alias("shares"))
        .join(F.broadcast(segment_sizes), "segment")
        .select("segment", "app", (F.col("shares") / F.col("devices")).alias("mean"))
    )
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(F.col("mean") ** 2).alias("mean_length")
    )
    return (
        lookup(members, centroids, ["segment", "app"])
        .groupBy("id", "messages", "segment")
        .agg(
            F.sum(F.col("share") * (F.col("share") - 2 * F.col("mean"))).alias(
                "own_terms"
            )
        )
        .join(F.broadcast(squared_norms), "segment")
        .withColumn(
            "distance",
            F.greatest(F.col("mean_length") + F.col("own_terms"), F.lit(0.0)),
        )
        .select("id", "messages", "segment", "distance")
    )
