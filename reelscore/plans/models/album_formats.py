"""K-means clustering of albums into formats such as scores, song collections and singles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, expr, lit, ln, size

from reelscore.functions.albums import valid_durations, total_duration
from reelscore.operators.kmeans import fit_centroids, nearest_centroid
from reelscore.scratch import checkpoint
from reelscore.sources.inputs import DataDir, read_table
from reelscore.sources.tables import Warehouse

FORMAT_COUNT = 5
FEATURE_COLUMNS = ("timed_tracks", "mean_duration_ms")


def compute_album_features(catalog: DataFrame) -> DataFrame:
    """Return each album's count and mean duration of tracks with a valid duration, dropping albums with none."""
    album_durations = catalog.select(
        "id", valid_durations("tracks.items.duration_ms").alias("durations")
    )
    return album_durations.filter("size(durations) > 0").select(
        col("id").alias("album_id"),
        size("durations").alias("timed_tracks"),
        (total_duration("durations") / size("durations")).alias("mean_duration_ms"),
    )


def with_scaled_features(features: DataFrame) -> DataFrame:
    """Add ``point``, the z-scores of the log-transformed ``FEATURE_COLUMNS``; constant features become 0."""
    stats = features.selectExpr(
        *(
            f"array(avg(ln({name})), IF(min({name}) < max({name}), stddev_pop(ln({name})), 0))"
            for name in FEATURE_COLUMNS
        )
    ).first()
    # Round off floating-point noise that depends on the order in which partitions were summed.
    z_scores = (
        (ln(name) - round(mean, 9)) * round(1 / stddev, 9) if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, stats, strict=True)
    )
    return features.withColumn("point", array(*z_scores))


def assign_formats(catalog: DataFrame, clusters: int = FORMAT_COUNT) -> DataFrame:
    """Return the album features with ``point`` and ``cluster``; clusters are numbered by ascending track count."""
    points = with_scaled_features(checkpoint(compute_album_features(catalog)))
    return points.withColumn(
        "cluster", nearest_centroid("point", fit_centroids(points, clusters))
    )


def cluster_albums(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    clusters: int = FORMAT_COUNT,
) -> DataFrame:
    """Cluster albums into formats by track count and duration, and write each cluster's centroid and size."""
    assignments = assign_formats(read_table(spark, data_dir, "album_catalog"), clusters)
    cluster_stats = assignments.groupBy("cluster").agg(
        count("*").alias("album_count"),
        expr("array(avg(point[0]), avg(point[1])) AS centre"),
        *(expr(f"exp(avg(ln({name}))) AS typical_{name}") for name in FEATURE_COLUMNS),
    )
    Warehouse(spark, out_dir).snapshot("album_formats").write(cluster_stats)
    return assignments.drop("point")
