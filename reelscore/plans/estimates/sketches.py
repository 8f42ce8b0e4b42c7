"""Sketch-based distinct counts, quantiles and frequent items that avoid shuffling the raw values."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
)

from reelscore.functions.dates import album_year, decade, release_year, utc_day
from reelscore.functions.text import title_key
from reelscore.operators.joins import lookup_join
from reelscore.plans.relations import explode_genres, explode_title_credits
from reelscore.sources.inputs import DataDir, read_table, read_tables
from reelscore.sources.tables import Warehouse

# Distinct-count sketches keep 2**14 entries, for a standard error of about 0.8%.
SKETCH_LOG_SIZE = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
TRACK_QUANTILES = {"p10_ms": 0.1, "p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def estimate_distinct_composers(movies: DataFrame, documents: DataFrame) -> DataFrame:
    """Estimate the number of distinct composers per genre and decade by merging per-title Theta sketches."""
    per_title = explode_title_credits(documents).groupBy("title_lower")
    sketches = per_title.agg(
        theta_sketch_agg("composer", SKETCH_LOG_SIZE).alias("composers")
    )
    movie_decades = movies.select(
        title_key("title"), "genre_ids", decade(release_year()).alias("decade")
    )
    title_groups = (
        explode_genres(movie_decades)
        .select("title_lower", "genre_id", "decade")
        .distinct()
    )
    estimate = theta_sketch_estimate(theta_union_agg("composers", SKETCH_LOG_SIZE))
    joined = lookup_join(title_groups, sketches, "title_lower")
    return joined.groupBy("genre_id", "decade").agg(estimate.alias("composer_count"))


def estimate_track_quantiles(catalog: DataFrame) -> DataFrame:
    """Estimate duration quantiles per album type and decade, with an exact count of tracks with valid durations."""
    albums = catalog.withColumn("decade", decade(album_year("release_date")))
    tracks = albums.withColumn("ms", explode("tracks.items.duration_ms")).filter(
        "ms > 0"
    )
    quantiles = percentile_approx(
        "ms", list(TRACK_QUANTILES.values()), QUANTILE_ACCURACY
    )
    stats = tracks.groupBy("album_type", "decade").agg(
        count("*").alias("track_count"), quantiles.alias("at")
    )
    return stats.withColumns(
        {name: col("at")[i] for i, name in enumerate(TRACK_QUANTILES)}
    ).drop("at")


def find_frequent_albums(search_results: DataFrame, one_in: int = 500) -> DataFrame:
    """Return the albums that account for at least ``1 / one_in`` of the search results.

    A Misra-Gries sketch yields at most ``2 * one_in`` candidates, with no false negatives. A second pass
    computes exact counts for the candidates only and removes the false positives.
    """
    hits = search_results.selectExpr("album.id AS album_id").filter(
        "album_id IS NOT NULL"
    )
    sketch = hits.freqItems(["album_id"], support=1 / (2 * one_in))
    candidates = sketch.select(explode("album_id_freqItems").alias("album_id"))
    return (
        hits.join(broadcast(candidates), "album_id", "left_semi")
        .groupBy("album_id")
        .agg(count("*").alias("hit_count"))
        .withColumn("total_hits", lit(hits.count()).cast("bigint"))
        .filter(col("hit_count") * one_in >= col("total_hits"))
    )


def daily_album_sketches(responses: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of the successfully requested ``albums`` per UTC ``day``."""
    per_day = responses.filter("http_status = 200").groupBy(
        utc_day("requested_at").alias("day")
    )
    return per_day.agg(hll_sketch_agg("album_id", SKETCH_LOG_SIZE).alias("albums"))


def estimate_rolling_album_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct album counts using only the daily sketches."""
    # There is one small row per calendar day, so an unpartitioned window is safe at any data volume.
    window = Window.orderBy(unix_date("day"))
    frame_starts = {
        "albums_day": 0,
        "albums_7d": -6,
        "albums_total": Window.unboundedPreceding,
    }
    counts = (
        hll_sketch_estimate(
            hll_union_agg("albums").over(window.rangeBetween(start, 0))
        ).alias(name)
        for name, start in frame_starts.items()
    )
    return sketches.select("day", *counts)


def approx_distinct_composers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the number of distinct composers in each genre and decade."""
    return estimate_distinct_composers(
        *read_tables(spark, data_dir, "movies", "soundtracks_raw")
    )


def approx_track_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the distribution of track length by album type and decade over the whole catalog."""
    return estimate_track_quantiles(read_table(spark, data_dir, "album_catalog"))


def approx_frequent_albums(
    spark: SparkSession, data_dir: DataDir, one_in: int = 500
) -> DataFrame:
    """Find heavy hitters: generic albums that the search returns for a large number of titles."""
    return find_frequent_albums(read_table(spark, data_dir, "search_results"), one_in)


def approx_weekly_albums(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Store one small sketch per day, and use the sketches to estimate how many albums were refreshed over time."""
    sketches = daily_album_sketches(read_table(spark, data_dir, "album_responses"))
    return estimate_rolling_album_counts(
        Warehouse(spark, out_dir).snapshot("daily_album_sketches").write(sketches)
    )
