"""Genre listing and lookup by name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, inline, lit, lower

from reelscore.operators.ordered import add_row_number
from reelscore.sources.inputs import DataDir, read_table

# A mixed-case name and an unknown name, to demonstrate both a match and a miss.
EXAMPLE_NAMES = ("aDVENTURE", "Nope")


def explode_genre_entries(genres: DataFrame) -> DataFrame:
    """Explode the stored genre lists into one row per entry, with ``doc_id``, ``id`` and ``name``."""
    return genres.select("doc_id", inline("genres"))


def get_listed_genre_ids(genres: DataFrame, genre_id: int | None = None) -> DataFrame:
    """Return the non-null ``genre_id`` of every entry, including duplicates, optionally filtered to one genre."""
    ids = explode_genre_entries(genres).selectExpr("id AS genre_id")
    return ids.filter(
        "genre_id IS NOT NULL" if genre_id is None else col("genre_id") == genre_id
    )


def get_distinct_genre_names(genres: DataFrame) -> DataFrame:
    """Return the distinct ``name`` values. The comparison is sensitive to case and whitespace."""
    return explode_genre_entries(genres).select("name").distinct()


def resolve_genre_names(genres: DataFrame, names: DataFrame) -> DataFrame:
    """Map each ``name`` to the lowest matching ``genre_id``, ignoring case. Unmatched names are dropped."""
    entries = explode_genre_entries(genres).filter("id IS NOT NULL")
    ids_by_name = entries.groupBy(lower("name").alias("name_lower")).agg(
        F.min("id").alias("genre_id")
    )
    return names.join(ids_by_name, expr("lower(name) = name_lower")).select(
        "name", "genre_id"
    )


def filter_entries_by_name(genres: DataFrame, name: str) -> DataFrame:
    """Return the genre entries that match ``name``, ignoring case."""
    return explode_genre_entries(genres).filter(lower("name") == lower(lit(name)))


def find_genre_id(genres: DataFrame, name: str) -> int | None:
    """Return the lowest id for ``name``, ignoring case, or None if not found. Zero is a valid id."""
    return filter_entries_by_name(genres, name).agg(F.min("id")).first()[0]


def genre_names(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the distinct genre names in sorted order, as options for a user to select from."""
    names = add_row_number(
        get_distinct_genre_names(read_table(spark, data_dir, "genres")),
        ["name"],
        "position",
    )
    return names.selectExpr("int(position) AS position", "name")


def genre_lookup(
    spark: SparkSession,
    data_dir: DataDir,
    names: Sequence[str] = EXAMPLE_NAMES,
    include_listed: bool = True,
) -> DataFrame:
    """Resolve ``names`` to genre ids, ignoring case. By default, all listed genre names are resolved too."""
    genres = read_table(spark, data_dir, "genres")
    requested_names = spark.range(1).select(
        explode(lit(list(names)).cast("array<string>")).alias("name")
    )
    if include_listed:
        requested_names = requested_names.unionByName(
            explode_genre_entries(genres).select("name")
        )
    return resolve_genre_names(genres, requested_names.distinct()).withColumnRenamed(
        "name", "asked_name"
    )
