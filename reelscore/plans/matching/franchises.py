"""Group sequels and remakes into franchises and analyze their soundtrack popularity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    length,
    regexp_replace,
    struct,
    trim,
    year,
)

from reelscore.functions.albums import VARIOUS_ARTISTS, distinct_names
from reelscore.functions.dates import parse_release_date
from reelscore.functions.text import has_text, plain_form
from reelscore.operators.joins import lookup_join
from reelscore.operators.ordered import prefix_scan_by_group
from reelscore.operators.ranking import first_per_group
from reelscore.plans.matching.pairs import find_nearest_soundtracks
from reelscore.scratch import checkpoint, stage
from reelscore.sources.inputs import DataDir, read_tables

# Title suffixes that indicate a sequel, such as "2", "Part II", ": Chapter 3" or "Returns".
SEQUEL_SUFFIX_PATTERN = (
    r"(?i)[\s:,-]+(?:(?:part|chapter|episode|vol\.?)\s+)?"
    r"(?:[2-9]|1[0-2]|ii|iii|iv|v|vi|vii|viii|ix|returns|reloaded|revisited)\W*\z"
)
# Other affixes a sequel may add to a title: a subtitle, a trailing word, or a leading word that is not an article.
TITLE_AFFIX_PATTERNS = (
    r"(?::|\s[-–—]\s)[^:]*\z",
    r"\s\S+\s*\z",
    r"(?i)\A\W*+(?!(?:the|an?)\s)\S+\s",
)
# Maximum gap in years for matching a longer title to a shorter one when genre and composer are inconclusive.
SEQUEL_YEARS = 12
# Normalized placeholder titles, which do not identify a film.
PLACEHOLDER_TITLES = ("", "untitled", "unknowntitle", "tba")

_GENRE_CUE = "'genre ' || genre"
_COMPOSER_CUE = "'composer ' || lower(composer)"


def deduplicate_films(movies: DataFrame) -> DataFrame:
    """Deduplicate by normalized title and release date, adding the first ``genre`` and suffix-free ``bare_title``."""
    normalized = movies.filter(has_text("title")).select(
        *("movie_id", "title", "release_date"),
        plain_form("title").alias("plain_title"),
        regexp_replace("title", SEQUEL_SUFFIX_PATTERN, "").alias("bare_title"),
        get(array_compact("genre_ids"), 0).alias("genre"),
        parse_release_date().alias("released"),
    )
    films = checkpoint(
        first_per_group(normalized, ["plain_title", "release_date"], ["movie_id"])
    )
    return films.filter(~col("plain_title").isin(*PLACEHOLDER_TITLES))


def match_film_soundtracks(films: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each film's nearest-year soundtrack and its first ``composer``, keeping only the closest film per album."""
    order_by = [asc_nulls_last(F.abs("year_gap")), "movie_id"]
    best_matches = first_per_group(
        find_nearest_soundtracks(films, documents), ["album_id"], order_by
    )
    return best_matches.join(documents, "album_id").select(
        "movie_id",
        "album_id",
        trim(get(distinct_names("album_info.artists", VARIOUS_ARTISTS), 0)).alias(
            "composer"
        ),
        col("album_details.popularity").alias("Soundtrack_Popularity"),
    )


def build_series_signals(films: DataFrame) -> DataFrame:
    """Build a lookup from each normalized base title (``stem``) and match signal (``cue``) to its ``series_genre``.

    The signals are the genres and composers of the title's films, plus ``title`` if they have at most one genre.
    """
    signals = expr(
        f"explode(array_compact(array({_GENRE_CUE}, {_COMPOSER_CUE}, 'title'))) AS cue"
    )
    return (
        films.filter("bare_title = title")
        .select(
            col("plain_title").alias("stem"),
            signals,
            "genre",
            year("released").alias("year"),
        )
        .groupBy("stem", "cue")
        .agg(
            F.min("genre").alias("series_genre"),
            F.max("genre").alias("highest_genre"),
            F.min("year").alias("since"),
            F.max("year").alias("until"),
        )
        .filter("cue != 'title' OR series_genre <=> highest_genre")
    )


def assign_series(films: DataFrame) -> DataFrame:
    """Assign each ``movie_id`` a ``series`` key (normalized title and genre) and a ``series_name``.

    A film matches the shortest existing title that is a prefix or suffix of its own, provided they share the first
    genre or the composer or, if a genre is unknown, it follows within ``SEQUEL_YEARS``. For an identical title or a
    sequel suffix, these conditions apply only if the base title has films in several genres.
    """
    title_variants = array(
        "bare_title",
        *(
            regexp_replace("bare_title", pattern, "")
            for pattern in TITLE_AFFIX_PATTERNS
        ),
    )
    candidate_names = films.select(
        "*", explode(array_distinct(title_variants)).alias("series_name")
    )
    candidates = checkpoint(
        candidate_names.withColumn("stem", plain_form("series_name"))
    )
    candidates = candidates.filter(~col("stem").isin(*PLACEHOLDER_TITLES))

    with_signals = candidates.selectExpr(
        "*",
        f"posexplode(array({_GENRE_CUE}, {_COMPOSER_CUE}, 'title')) AS (doubt, cue)",
    )
    year_fallback = f"(genre IS NULL OR series_genre IS NULL) AND year(released) BETWEEN since AND until + {SEQUEL_YEARS}"
    signal_matches = lookup_join(
        with_signals, build_series_signals(films), ["stem", "cue"], salt_by="movie_id"
    ).filter(f"cue != 'title' OR series_name = bare_title OR {year_fallback}")
    # Numbered sequels form a series even if the original is missing from the dataset.
    suffix_matches = candidates.filter(
        "series_name = bare_title AND bare_title != title"
    )
    suffix_matches = suffix_matches.selectExpr(
        "*", "genre AS series_genre", "3 AS doubt"
    )
    all_matches = signal_matches.unionByName(suffix_matches, allowMissingColumns=True)
    best_matches = first_per_group(
        all_matches, ["movie_id"], [length("stem"), "doubt", "series_name"]
    )
    best_matches = checkpoint(
        best_matches.withColumn("series", struct("stem", "series_genre"))
    )

    # Resolve one transitive hop, so that a sequel of a sequel inherits its parent's series.
    parent_series = (
        best_matches.filter("bare_title = title AND stem != plain_title")
        .groupBy(expr("struct(plain_title AS stem, genre AS series_genre) AS series"))
        .agg(F.min(struct("series", "series_name")).alias("onward"))
    )
    resolved_series = coalesce("onward", struct("series", "series_name")).alias("final")
    with_parent = lookup_join(
        best_matches, parent_series, "series", "left", salt_by="movie_id"
    )
    return with_parent.select("movie_id", resolved_series).select("movie_id", "final.*")


def find_franchises(movies: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the films in multi-film series (see ``assign_series``) with their soundtrack popularity.

    Title matching ignores case, accents and punctuation. A film with a longer title than its series is a
    ``sequel``. Of the others, the earliest is the ``original`` and each later one is a ``remake``. The original is the
    first installment and provides the franchise ID and name; the remaining films follow in release order.
    ``popularity_change`` is the difference from the most recent preceding soundtrack in the series.
    """
    films = deduplicate_films(movies)
    films = stage(
        films.join(match_film_soundtracks(films, documents), "movie_id", "left")
    )
    with_series = films.join(assign_series(films), "movie_id")
    with_series = stage(
        with_series.selectExpr(
            "*",
            "series.stem != plain_title AS is_sequel",
            "released IS NULL AS undated",
        )
    )

    series_summary = with_series.groupBy("series").agg(
        expr(
            "min(struct(is_sequel, undated, released, movie_id, series_name)) AS opener"
        ),
        count("*").alias("size"),
    )
    franchise_films = lookup_join(
        with_series, series_summary.filter("size > 1"), "series", salt_by="movie_id"
    ).selectExpr(
        "*",
        "opener.movie_id AS franchise_id",
        "opener.movie_id != movie_id AS follows",
        "1 AS entries",
    )
    order_by = ["follows", "undated", "released", "movie_id"]
    installments = prefix_scan_by_group(
        franchise_films,
        ["franchise_id"],
        order_by,
        sums=["entries"],
        carried=["Soundtrack_Popularity"],
    )
    return installments.selectExpr(
        "franchise_id",
        "trim(opener.series_name) AS franchise",
        "size AS franchise_size",
        "entries_before + 1 AS installment",
        "CASE WHEN is_sequel THEN 'sequel' WHEN follows THEN 'remake' ELSE 'original' END AS relation",
        *(
            "movie_id",
            "title",
            "released",
            "album_id",
            "composer",
            "Soundtrack_Popularity",
        ),
        "try_subtract(Soundtrack_Popularity, Soundtrack_Popularity_before) AS popularity_change",
    )


def group_franchises(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group movies into franchises of sequels and remakes to track soundtrack popularity across installments."""
    return find_franchises(*read_tables(spark, data_dir, "movies", "soundtracks_raw"))


def franchise_popularity_trend(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute average soundtrack popularity and popularity change by relation and installment number."""
    return (
        group_franchises(spark, data_dir)
        .groupBy("relation", "installment")
        .agg(
            count("*").alias("movie_count"),
            avg("Soundtrack_Popularity").alias("avg_popularity"),
            count("popularity_change").alias("compared_count"),
            avg("popularity_change").alias("avg_change"),
        )
    )
