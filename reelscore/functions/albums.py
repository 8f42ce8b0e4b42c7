"""Column expressions for building nested album documents and extracting their fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_remove,
    array_size,
    coalesce,
    concat_ws,
    expr,
    lit,
    split,
    struct,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType, VariantType

from reelscore.functions.columns import ColumnLike, as_column
from reelscore.functions.documents import get_artist_names

# Placeholder title for search hits logged without a search term.
UNKNOWN_TITLE = "UNKNOWN TITLE"
# Placeholder artist name used on compilation albums.
VARIOUS_ARTISTS = "Various Artists"

# Maps each album_details field to its source column in the catalog.
DETAIL_SOURCES = {
    "id": "id",
    "name": "name",
    "release_date": "release_date",
    "total_tracks": "total_tracks",
    "type": "album_type",
    "uri": "uri",
    "artists": "artists",
    "tracks": "tracks",
    "popularity": "popularity",
    "label": "label",
    "copyrights": "copyrights",
}


def owner_title(search_term: ColumnLike = "search_term") -> Column:
    """Return the title an album is stored under: the search term, or ``UNKNOWN_TITLE`` if it is null."""
    return coalesce(search_term, lit(UNKNOWN_TITLE))


def credited_names(artists: ColumnLike) -> Column:
    """Extract names from an array of artist structs, preserving order and nulls. A null array becomes empty."""
    return coalesce(as_column(artists)["name"], array())


def album_info(summary: ColumnLike) -> Column:
    """Build the ``album_info`` struct from a search hit's album summary."""
    summary = as_column(summary)
    return struct(
        summary["id"].alias("album_id"),
        summary["name"].alias("album_name"),
        summary["release_date"].alias("release_date"),
        summary["total_tracks"].alias("total_tracks"),
        summary["external_urls"]["spotify"].alias("spotify_url"),
        credited_names(summary["artists"]).alias("artists"),
    ).alias("album_info")


def album_details() -> Column:
    """Build the ``album_details`` struct from the album's catalog row."""
    fields = ", ".join(
        f"{source} AS {field}" for field, source in DETAIL_SOURCES.items()
    )
    return expr(f"struct({fields})").alias("album_details")


def artist_names(artists: ColumnLike, data_type: DataType) -> Column:
    """Return an array of names from a column holding a string, a struct with a name, or an array of either.

    The schema varies by collection. Collections with mixed types are read as a variant.
    """
    artists = as_column(artists)
    if isinstance(data_type, VariantType):
        return get_artist_names(artists, "$")
    if not isinstance(data_type, ArrayType):
        return artist_names(array(artists), ArrayType(data_type))
    element_type = data_type.elementType
    if isinstance(element_type, StructType) and "name" in element_type.names:
        return artist_names(artists["name"], ArrayType(element_type["name"].dataType))
    return (
        artists
        if isinstance(element_type, StringType)
        else lit(None).cast("array<string>")
    )


def joined_names(names: ColumnLike) -> Column:
    """Join the non-empty names into a comma-separated string, in order and untrimmed. Never returns null."""
    return concat_ws(", ", array_remove(names, ""))


def distinct_names(names: ColumnLike, *excluded: str) -> Column:
    """Deduplicate the names and remove nulls, empty strings and any in ``excluded``."""
    return array_except(names, lit([None, "", *excluded]))


def credit_pieces(artists: ColumnLike) -> Column:
    """Split a string of artist names on every comma, so ``Cy, Jr.`` yields two elements and ``''`` yields one."""
    return split(artists, ",")


def total_duration(durations: ColumnLike) -> Column:
    """Sum an array of track durations, treating null elements and a null array as 0."""
    zero = lit(0).cast("bigint")
    return coalesce(
        aggregate(durations, zero, lambda acc, ms: acc + coalesce(ms, zero)), zero
    )


def valid_durations(durations: ColumnLike) -> Column:
    """Keep only non-null, positive durations."""
    return F.filter(durations, lambda ms: ms > 0)


def array_size_or_zero(items: ColumnLike) -> Column:
    """Return the array size, or 0 for a null array."""
    return coalesce(array_size(items), lit(0))
