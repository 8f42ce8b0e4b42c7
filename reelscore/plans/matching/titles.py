"""Normalized and fuzzy matching of titles that differ in accents, punctuation, spelling or wording."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    get,
    isnotnull,
    lit,
    min_by,
    regexp_extract,
    sort_array,
    struct,
    when,
)

from reelscore.functions.text import has_text, plain_form, title_key, words
from reelscore.operators.edit_distance import edit_distance_join
from reelscore.operators.joins import lookup_join, salted_left_join
from reelscore.operators.partitioning import repartition_by_keys
from reelscore.operators.set_similarity import set_similarity_join
from reelscore.plans.relations import read_movies_and_soundtracks
from reelscore.scratch import checkpoint
from reelscore.sources.inputs import DataDir, read_tables

# Ordered from strictest to most lenient.
MATCH_LEVELS = ("exact", "case", "plain")
MAX_EDITS = 2
MIN_SIMILARITY = 0.8


def classify_match_levels(movies: DataFrame, soundtracks: DataFrame) -> DataFrame:
    """Return each soundtrack's strictest ``match_level``, with the movie count and lowest movie id at that level."""
    album_titles = soundtracks.selectExpr("album_id", "Movie_Title AS title")
    matches = lookup_join(
        album_titles,
        _find_strictest_matches(movies, album_titles),
        "title",
        "left",
        salt_by="album_id",
    )
    best_matches = matches.groupBy("album_id").agg(F.min("found").alias("found"))
    return best_matches.select(
        "album_id",
        coalesce(get(lit(list(MATCH_LEVELS)), "found.level"), lit("none")).alias(
            "match_level"
        ),
        "found.movie_id",
        expr("coalesce(found.movie_count, 0) AS movie_count"),
    )


def find_closest_titles(
    movies: DataFrame, soundtracks: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Return the closest movie by edit distance for each unmatched soundtrack, or nulls if none is in ``max_edits``."""
    titles = checkpoint(
        movies.filter(has_text("title"))
        .groupBy(title_key("title"))
        .agg(
            F.min("movie_id").alias("movie_id"),
            min_by("title", "movie_id").alias("title"),
        )
    )
    album_titles = soundtracks.filter(has_text("Movie_Title")).select(
        "album_id", title_key("Movie_Title")
    )
    unmatched = checkpoint(
        lookup_join(
            album_titles, titles, "title_lower", "left_anti", salt_by="album_id"
        )
    )
    candidates = edit_distance_join(
        unmatched.select("title_lower").distinct(),
        titles.select("title_lower"),
        max_edits,
    )
    closest = (
        candidates.join(titles, expr("target = title_lower"))
        .groupBy(col("probe").alias("title_lower"))
        .agg(F.min(struct("distance", "movie_id", "title")).alias("closest"))
    )
    suggestions = lookup_join(
        unmatched, closest, "title_lower", "left", salt_by="album_id"
    )
    return suggestions.select(
        "album_id", "closest.movie_id", "closest.title", "closest.distance"
    )


def find_similar_albums(
    movies: DataFrame, catalog: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return all distinct title-album pairs whose word sets have a Jaccard similarity of at least ``min_similarity``.

    The join is exact, with no false negatives. Album names are truncated at the first bracket to drop
    suffixes such as ``(Original Score)``.
    """
    base_name = regexp_extract("name", r"\A[^(\[]*", 0)
    titles = checkpoint(
        movies.select("title")
        .distinct()
        .withColumn("left_set", sort_array(words("title")))
    )
    albums = checkpoint(
        catalog.select(
            col("id").alias("album_id"), sort_array(words(base_name)).alias("right_set")
        )
    )
    similar = set_similarity_join(
        titles.select("left_set"),
        albums.select("right_set"),
        Fraction(str(min_similarity)),
    )
    matched = checkpoint(
        lookup_join(titles, similar, "left_set", salt_by="title").drop("left_set")
    )
    return salted_left_join(matched, albums, "right_set", "title", "album_id").select(
        "title", "album_id", "similarity"
    )


def normalized_title_match(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Classify how each soundtrack matches a movie, including matches that differ in accents or punctuation."""
    return classify_match_levels(*read_movies_and_soundtracks(spark, data_dir))


def fuzzy_title_match(
    spark: SparkSession, data_dir: DataDir, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Suggest the closest movie for each soundtrack left unmatched by a misspelled title."""
    return find_closest_titles(*read_movies_and_soundtracks(spark, data_dir), max_edits)


def similar_album_names(
    spark: SparkSession, data_dir: DataDir, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Find candidate albums for every title by word-set similarity, without calling the search service."""
    return find_similar_albums(
        *read_tables(spark, data_dir, "movies", "album_catalog"), min_similarity
    )


def _find_strictest_matches(movies: DataFrame, album_titles: DataFrame) -> DataFrame:
    """Return each distinct ``title`` in ``album_titles`` with its strictest match as ``found``, or null if none."""
    all_titles = movies.selectExpr("title", "movie_id", "true AS is_movie").unionByName(
        album_titles.selectExpr("title", "false AS is_movie"), allowMissingColumns=True
    )
    distinct_titles = (
        all_titles.filter("title IS NOT NULL")
        .groupBy("title")
        .agg(
            F.min("movie_id").alias("movie_id"),
            count_if("is_movie").alias("movie_count"),
            expr("bool_or(NOT is_movie) AS is_stored"),
        )
    )

    def match_at_level(level: int, key_col: str) -> Column:
        window = Window.partitionBy("family", key_col)
        min_id = F.min("movie_id").over(window)
        count = F.sum("movie_count").over(window)
        stats = struct(
            lit(level).alias("level"),
            min_id.alias("movie_id"),
            count.alias("movie_count"),
        )
        return when(isnotnull(key_col), stats).alias(MATCH_LEVELS[level])

    level_matches = _with_normalized_titles(distinct_titles).select(
        "title",
        "is_stored",
        expr("struct(0 AS level, movie_id, movie_count) AS exact"),
        match_at_level(1, "title_lower"),
        match_at_level(2, "plain"),
    )
    best_match = coalesce(
        *(when(col(f"{level}.movie_count") > 0, col(level)) for level in MATCH_LEVELS)
    )
    return level_matches.filter("is_stored").select("title", best_match.alias("found"))


def _with_normalized_titles(distinct_titles: DataFrame) -> DataFrame:
    """Add ``title_lower`` and ``plain`` (null if empty), and repartition by the blocking key ``family``.

    Titles that match at any level share a blocking key, so a single shuffle covers all levels.
    """
    normalized = distinct_titles.withColumn("plain", plain_form("title")).withColumn(
        "plain", expr("nullif(plain, '')")
    )
    # Titles with the same lowercase form share a plain form, except that lowercasing sigma is context-sensitive.
    blocking_key = expr("hash(coalesce(replace(plain, 'ς', 'σ'), lower(title)))")
    return repartition_by_keys(
        normalized.withColumn("family", blocking_key), "family"
    ).select("*", title_key("title"))
