"""Text normalisation for searching and matching titles and names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    length,
    lit,
    lower,
    octet_length,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    when,
)

from reelscore.functions.columns import ColumnLike, as_column

# Appended to the title in queries to the album search service.
SEARCH_SUFFIX = " Movie Sound Track"


def has_text(text: ColumnLike) -> Column:
    """Check that the text is neither null nor empty. Whitespace-only strings count as non-empty."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def title_key(title: ColumnLike) -> Column:
    """Return the join key for movies and soundtracks: the lowercased title, with whitespace and accents preserved."""
    return lower(title).alias("title_lower")


def search_query(title: ColumnLike, suffix: str = SEARCH_SUFFIX) -> Column:
    """Build the soundtrack search query for a title."""
    return concat(title, lit(suffix)).alias("query")


def words(text: ColumnLike) -> Column:
    """Split text into distinct lowercase alphanumeric tokens, in order of first appearance."""
    return array_distinct(regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0))


def plain_form(text: ColumnLike) -> Column:
    """Normalise text to lowercase NFKD and strip accents, whitespace and punctuation, leaving letters and numbers."""
    text = as_column(text)
    # Spark has no built-in Unicode normalisation. ASCII needs none, so only non-ASCII values are sent to the UDF.
    normalize_udf = pandas_udf(lambda texts: texts.str.normalize("NFKD"), "string")
    normalized = normalize_udf(when(octet_length(text) > length(text), text))
    return regexp_replace(lower(coalesce(normalized, text)), r"[^\p{L}\p{N}]+", "")
