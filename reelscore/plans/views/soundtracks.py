"""Views of the clean soundtrack table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, posexplode, trim

from reelscore.functions.albums import credit_pieces, array_size_or_zero, total_duration
from reelscore.functions.numbers import rounded_mean
from reelscore.functions.text import title_key
from reelscore.operators.ranking import top_k_per_group
from reelscore.plans.cleaning.lines import clean_fields, parse_lines
from reelscore.plans.genres.soundtracks import COMPOSER_COUNT
from reelscore.plans.relations import read_soundtracks
from reelscore.sources.inputs import DataDir, read_lines, read_table


def flat_soundtracks(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the clean soundtrack table without writing it."""
    return read_soundtracks(spark, data_dir)


def complete_soundtracks(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the soundtracks with no null values."""
    return read_soundtracks(spark, data_dir).dropna()


def soundtrack_figures(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each soundtrack's numeric metrics under short column names."""
    column_mapping = {
        "Soundtrack_Popularity": "popularity",
        "Total_Tracks": "tracks",
        "Total_Soundtrack_Duration_ms": "duration_ms",
    }
    return (
        read_soundtracks(spark, data_dir)
        .drop("Movie_Title", "Artists")
        .withColumnsRenamed(column_mapping)
    )


def title_track_averages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the mean track count per title, rounded to two decimals, or 0.0 if all counts are null."""
    mean = rounded_mean(F.sum("Total_Tracks"), count("Total_Tracks"))
    return (
        read_soundtracks(spark, data_dir)
        .groupBy(title_key("Movie_Title"))
        .agg(mean.alias("avg_tracks"))
    )


def album_playing_times(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the count and total duration of each catalog album's listed tracks."""
    durations = "tracks.items.duration_ms"
    return read_table(spark, data_dir, "album_catalog").select(
        col("id").alias("album_id"),
        array_size_or_zero(durations).alias("listed_tracks"),
        total_duration(durations).alias("duration_ms"),
    )


def line_artists(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Normalize each exported line's artists to a single string, regardless of their source format."""
    documents = parse_lines(read_lines(spark, data_dir)).filter("document IS NOT NULL")
    return documents.select("line_no", *clean_fields()).select("line_no", "Artists")


def artist_pieces(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Split each soundtrack's artists on commas into one row per token, including empty tokens."""
    tokens = posexplode(credit_pieces("Artists")).alias("index", "piece")
    exploded = read_soundtracks(spark, data_dir).select("album_id", tokens)
    return exploded.selectExpr("album_id", "index + 1 AS position", "piece")


def mentioned_composers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List each soundtrack's composer mentions, which are its trimmed artist tokens."""
    return artist_pieces(spark, data_dir).select(
        "album_id", "position", trim("piece").alias("Composer")
    )


def composer_names(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the distinct composer names (case-sensitive)."""
    return mentioned_composers(spark, data_dir).select("Composer").distinct()


def composer_frequencies(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count mentions per composer across all soundtracks, including those with no matching movie."""
    return mentioned_composers(spark, data_dir).groupBy("Composer").count()


def most_frequent_composers(
    spark: SparkSession, data_dir: DataDir, composer_count: int = COMPOSER_COUNT
) -> DataFrame:
    """Rank the top composers by mention count across all soundtracks."""
    return top_k_per_group(
        composer_frequencies(spark, data_dir),
        [],
        [desc("count"), "Composer"],
        composer_count,
    )
