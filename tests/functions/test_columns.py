import datetime

import pytest

from reelscore.functions.albums import (
    artist_names,
    credit_pieces,
    credited_names,
    distinct_names,
    joined_names,
    total_duration,
)
from reelscore.functions.dates import (
    album_year,
    parse_date_param,
    decade,
    release_year,
    utc_day,
    utc_hour,
)
from reelscore.functions.numbers import format_fixed_point, rounded_mean
from reelscore.functions.text import (
    has_text,
    plain_form,
    search_query,
    title_key,
    words,
)
from tests.support import assert_column_function, at


def test_release_year_requires_valid_iso_date(spark):
    malformed = [
        "",
        "TBA",
        "1999",
        "1999-2-3",
        "1999-02-30",
        "0000-01-01",
        "1999-02-03T00:00",
        "1999-02-03\n",
        None,
    ]
    cases = [
        ("2004-02-29", 2004),
        ("1582-10-10", 1582),
        *((text, None) for text in malformed),
    ]
    assert_column_function(spark, release_year, "string", cases)


def test_album_year_parses_four_leading_digits(spark):
    cases = [
        ("1999", 1999),
        ("1999-13", 1999),
        ("0000", None),
        ("199", None),
        (" 1999", None),
        ("١٩٩٩", None),
    ]
    assert_column_function(spark, album_year, "string", cases)


def test_decade_rounds_down(spark):
    assert_column_function(
        spark, decade, "int", [(1999, 1990), (2000, 2000), (None, None)]
    )


@pytest.mark.parametrize(
    "text",
    ["2025-1-1", "2025-02-30", "20250101", "2025-W01-1", "2025-01-01 ", "", None],
)
def test_parse_date_param_rejects_invalid_dates(text):
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        parse_date_param(text)


def test_utc_day_and_hour_ignore_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    before_epoch = datetime.datetime(1969, 12, 31, 23, 59, tzinfo=datetime.timezone.utc)
    day_cases = [
        (at(hours=23, minutes=59), datetime.date(2025, 1, 6)),
        (before_epoch, datetime.date(1969, 12, 31)),
    ]
    assert_column_function(spark, utc_day, "timestamp", day_cases)
    assert_column_function(
        spark, utc_hour, "timestamp", [(at(hours=3, microseconds=-1), at(hours=2))]
    )


def test_title_key_preserves_spaces_and_accents(spark):
    assert_column_function(
        spark, title_key, "string", [(" ÉPOPÉE ", " épopée "), ("", ""), (None, None)]
    )


def test_has_text_accepts_whitespace_only_strings(spark):
    assert_column_function(
        spark, has_text, "string", [(" ", True), ("", False), (None, False)]
    )


def test_search_query_separates_title_and_suffix(spark):
    assert_column_function(
        spark, search_query, "string", [("Alpha", "Alpha Movie Sound Track")]
    )


def test_plain_form_normalizes_text(spark):
    cases = [
        ("Café!", "cafe"),
        ("Café", "cafe"),
        ("ﬁlm Ⅱ²", "filmii2"),
        ("Łódź", "łodz"),
        ("?", ""),
        (None, None),
    ]
    assert_column_function(spark, plain_form, "string", cases)


def test_words_returns_distinct_alphanumeric_tokens(spark):
    assert_column_function(
        spark,
        words,
        "string",
        [("The Ночь, the_2nd", ["the", "ночь", "2nd"]), ("...", []), (None, None)],
    )


def test_joined_names_drops_only_null_and_empty(spark):
    cases = [([" A", None, "", "B", "B"], " A, B, B"), ([], ""), (None, "")]
    assert_column_function(spark, joined_names, "array<string>", cases)


@pytest.mark.parametrize(
    ("artists", "text"),
    [
        ("array('A', '', NULL, 'B')", "A, B"),
        ("array(struct('A' AS name), NULL)", "A"),
        ("struct('C' AS name, 1 AS id)", "C"),
        ("'D'", "D"),
        ("""parse_json('["A", {"name": "B"}, 7]')""", "A, B"),
        ("struct(1 AS id)", ""),
        ("7", ""),
    ],
)
def test_artist_names_dispatches_on_column_type(spark, artists, text):
    df = spark.sql(f"SELECT {artists} AS artists")
    assert (
        df.select(joined_names(artist_names("artists", df.schema[0].dataType))).first()[
            0
        ]
        == text
    )


def test_distinct_names(spark):
    cases = [(["A", None, "", "X", "A", "a"], ["A", "a"])]
    assert_column_function(
        spark, lambda names: distinct_names(names, "X"), "array<string>", cases
    )


def test_credited_names_preserves_nulls(spark):
    cases = [([{"name": "A"}, None, {"name": None}], ["A", None, None]), (None, [])]
    assert_column_function(spark, credited_names, "array<struct<name:string>>", cases)


def test_credit_pieces_preserves_empty_strings(spark):
    assert_column_function(
        spark,
        credit_pieces,
        "string",
        [("Cy, Jr.", ["Cy", " Jr."]), ("", [""]), ("A,", ["A", ""])],
    )


def test_total_duration_treats_null_as_zero(spark):
    assert_column_function(
        spark, total_duration, "array<bigint>", [([1, None, 2], 3), ([], 0), (None, 0)]
    )


def test_rounded_mean_rounds_half_even_to_two_decimals(spark):
    cases = [([107, 40], 2.68), ([1, 8], 0.12), ([67, 6], 11.17), ([None, 0], 0.0)]
    assert_column_function(
        spark, lambda pair: rounded_mean(pair[0], pair[1]), "array<bigint>", cases
    )


def test_format_fixed_point(spark):
    assert_column_function(
        spark,
        lambda x: format_fixed_point(x, 2),
        "double",
        [(0.125, "0.12"), (1234.5, "1234.50"), (None, None)],
    )
    assert_column_function(
        spark,
        lambda x: format_fixed_point(x, 0),
        "double",
        [(2.5, "2"), (3.5, "4"), (12345678.9, "12345679")],
    )
