"""Entity resolution for composer credits with different spellings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    length,
    regexp_replace,
)

from reelscore.functions.albums import VARIOUS_ARTISTS
from reelscore.functions.text import plain_form
from reelscore.operators.edit_distance import edit_distance_join
from reelscore.operators.graph.components import connected_components
from reelscore.operators.joins import lookup_join
from reelscore.operators.ranking import top_k_per_group
from reelscore.plans.genres.soundtracks import COMPOSER_COUNT
from reelscore.plans.relations import explode_title_credits, count_movies_by_title_genre
from reelscore.scratch import checkpoint
from reelscore.sources.inputs import DataDir, read_tables

# Generational suffixes, which appear inconsistently in credits.
NAME_SUFFIX_PATTERN = r"(?i)[,\s]+(?:jr|sr|ii|iii|iv)\.?\s*\z"
# In shorter names, a one-letter difference is more likely a different person than a typo.
MIN_TYPO_LENGTH = 7
# A spelling counts as a typo if it occurs only once, or if the other spelling is at least this many times as frequent.
TYPO_FREQUENCY_RATIO = 3


def get_album_credits(catalog: DataFrame, documents: DataFrame) -> DataFrame:
    """Return distinct ``album_id`` and non-empty ``credit`` pairs from the catalog, album info and album details."""
    artist_lists = catalog.selectExpr(
        "id AS album_id", "artists.name AS names"
    ).unionByName(
        documents.selectExpr(
            "album_id",
            "explode(array(album_info.artists, album_details.artists.name)) AS names",
        )
    )
    return (
        artist_lists.selectExpr("album_id", "explode(names) AS credit")
        .filter("credit != ''")
        .distinct()
    )


def find_typo_links(
    names: DataFrame, min_typo_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Link each rare ``name`` to the most credited name at edit distance 1.

    Each name has at most one outgoing edge, always to a more common name, so a typo that is close to two
    established names does not merge them.
    """
    long_names = names.filter(length("name") >= min_typo_length)
    candidate_pairs = (
        edit_distance_join(
            long_names.select("name"), long_names.select("name"), max_edits=1
        )
        .join(names.selectExpr("name AS probe", "albums AS probe_albums"), "probe")
        .join(names.selectExpr("name AS target", "albums AS target_albums"), "target")
        .filter(
            f"target_albums >= {TYPO_FREQUENCY_RATIO} * probe_albums"
            " OR (probe_albums = 1 AND (target_albums > 1 OR target < probe))"
        )
        # Digits must match because they distinguish ensembles: "Orchestra 1" is not a typo of "Orchestra 2".
        .filter(
            "regexp_replace(probe, '[^0-9]', '') = regexp_replace(target, '[^0-9]', '')"
        )
    )
    return candidate_pairs.groupBy(col("probe").alias("source")).agg(
        expr("min_by(target, struct(-target_albums, target)) AS target")
    )


def resolve_identities(
    catalog: DataFrame, documents: DataFrame, min_typo_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Map every ``credit`` to a canonical ``composer``, the most credited spelling of the same person.

    ``variant`` describes how the credit differs from the canonical name: ``same``, ``spelling`` (case, accents,
    spacing or punctuation), ``suffix`` or ``typo``. ``credit_albums`` counts the albums with this exact credit
    and ``composer_albums`` counts the composer's distinct albums.
    """
    credits = checkpoint(get_album_credits(catalog, documents))
    credit_counts = credits.groupBy("credit").agg(count("*").alias("credit_albums"))
    # A credit without letters or digits normalizes to an empty string, so fall back to the raw credit.
    spellings = checkpoint(
        credit_counts.withColumn(
            "name", plain_form(regexp_replace("credit", NAME_SUFFIX_PATTERN, ""))
        )
        .withColumn("name", expr("IF(name = '', credit, name)"))
        .withColumn("has_suffix", col("credit").rlike(NAME_SUFFIX_PATTERN))
    )
    names = spellings.groupBy("name").agg(F.sum("credit_albums").alias("albums"))
    components = connected_components(
        find_typo_links(names, min_typo_length)
    ).withColumnRenamed("node", "name")
    resolved = spellings.join(components, "name", "left").withColumn(
        "person", coalesce("component", "name")
    )

    canonical = expr(
        "min(struct(-credit_albums, length(credit), credit, name, has_suffix)) AS usual"
    )
    identities = (
        lookup_join(credits, resolved, "credit", salt_by="album_id")
        .groupBy("person")
        .agg(canonical, count_distinct("album_id").alias("composer_albums"))
    )
    variant = """
        CASE WHEN credit = usual.credit THEN 'same'
             WHEN name != usual.name THEN 'typo'
             WHEN has_suffix != usual.has_suffix THEN 'suffix'
             ELSE 'spelling'
        END AS variant"""
    return lookup_join(resolved, identities, "person").selectExpr(
        "credit",
        "usual.credit AS composer",
        variant,
        "credit_albums",
        "composer_albums",
    )


def rank_resolved_composers(
    movies: DataFrame,
    documents: DataFrame,
    identities: DataFrame,
    composer_count: int = COMPOSER_COUNT,
) -> DataFrame:
    """Rank each genre's top composers by movie count across all spellings, counting a movie once per composer."""
    composers = identities.filter(col("composer") != VARIOUS_ARTISTS)
    credits = explode_title_credits(documents).withColumnRenamed("composer", "credit")
    titles = (
        lookup_join(credits, composers, "credit", salt_by="title_lower")
        .select("title_lower", "composer")
        .distinct()
    )
    counts = (
        lookup_join(
            checkpoint(titles),
            count_movies_by_title_genre(movies),
            "title_lower",
            salt_by="composer",
        )
        .groupBy("genre_id", "composer")
        .agg(F.sum("movies").alias("movie_count"))
    )
    ranked = top_k_per_group(
        counts, ["genre_id"], [desc("movie_count"), "composer"], composer_count
    )
    return ranked.select("genre_id", "rank", "composer", "movie_count")


def resolve_composer_identities(
    spark: SparkSession, data_dir: DataDir, min_typo_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Merge the spelling, typo and suffix variants of artist credits, so that rankings count each person once.

    Names shorter than ``min_typo_length`` are excluded from typo matching.
    """
    return resolve_identities(
        *read_tables(spark, data_dir, "album_catalog", "soundtracks_raw"),
        min_typo_length,
    )


def top_composer_identities(
    spark: SparkSession, data_dir: DataDir, composer_count: int = COMPOSER_COUNT
) -> DataFrame:
    """Rank each genre's composers by resolved identity, whereas ``top_composers`` ranks raw credit strings."""
    movies, catalog, documents = read_tables(
        spark, data_dir, "movies", "album_catalog", "soundtracks_raw"
    )
    return rank_resolved_composers(
        movies, documents, resolve_identities(catalog, documents), composer_count
    )
