import unicodedata

import pytest

from reelscore.plans.matching.franchises import (
    franchise_popularity_trend,
    group_franchises,
)
from reelscore.plans.matching.titles import (
    find_closest_titles,
    fuzzy_title_match,
    classify_match_levels,
    normalized_title_match,
)
from tests.awkward import make_edge_case_tables
from tests.brute_force import edit_distance
from tests.support import (
    assert_same_rows,
    make_df,
    read_records,
    to_sorted_rows,
    count_shuffled_rows,
)


@pytest.fixture(params=["sample", "awkward"])
def data(request, data_root, make_data):
    if request.param == "sample":
        return str(data_root / "sf0.01")
    tables = make_edge_case_tables()
    # Synthetic titles with intentional misspellings.
    titles = [
        "cafe",
        "C-A-F-É",
        "film",
        "xfilm ax",
        "Film  B",
        "ночи",
        "h",
        "😀hot",
        "?",
        "ﬁlm c",
    ]
    tables["soundtracks_raw"] += [
        {"album_id": f"t{n}", "movie_title": title} for n, title in enumerate(titles)
    ]
    return make_data(**tables)


def plain(title: str) -> str | None:
    decomposed = unicodedata.normalize("NFKD", title).lower()
    return (
        "".join(char for char in decomposed if unicodedata.category(char)[0] in "LN")
        or None
    )


def test_normalized_title_match_equals_brute_force(spark, data):
    normalizers = {"exact": str, "case": str.lower, "plain": plain}
    movies = [
        movie for movie in read_records(data, "movies") if movie["title"] is not None
    ]
    keys_by_level = {
        level: [(normalize(m["title"]), m["movie_id"]) for m in movies]
        for level, normalize in normalizers.items()
    }

    def match_title(title):
        for level, normalize in normalizers.items() if title is not None else ():
            match_key = normalize(title)
            if match_key is not None and (
                ids := [id_ for key, id_ in keys_by_level[level] if key == match_key]
            ):
                return level, min(ids), len(ids)
        return "none", None, 0

    expected = [
        (row["album_id"], *match_title(row["movie_title"]))
        for row in read_records(data, "soundtracks_raw")
    ]
    assert {row[1] for row in expected} >= {"exact", "plain", "none"}
    assert_same_rows(normalized_title_match(spark, data), expected)


def test_match_levels_handle_missing_titles_and_duplicate_ids(spark):
    movies = make_df(
        spark,
        "movie_id bigint, title string",
        [
            (2, "Heat"),
            (2, "Heat"),
            (1, "HEAT"),
            (0, "heat!"),
            (3, None),
            (4, ""),
            (5, "?"),
            (None, "Up"),
        ],
    )
    albums = [
        ("twice", "Heat"),
        ("twice", "Heat"),
        ("two titles", "H-eat"),
        ("two titles", "heat"),
        (None, "h.e.a.t"),
    ]
    albums += [
        (None, "Cold"),
        ("null", None),
        ("empty", ""),
        ("sign", "!"),
        ("no id", "up"),
        ("unknown", "cold"),
    ]
    soundtracks = make_df(spark, "album_id string, Movie_Title string", albums)
    expected = [
        ("twice", "exact", 2, 2),
        ("two titles", "case", 1, 3),
        (None, "plain", 0, 4),
        ("null", "none", None, 0),
        ("empty", "exact", 4, 1),
        ("sign", "none", None, 0),
        ("no id", "case", None, 1),
        ("unknown", "none", None, 0),
    ]
    assert_same_rows(classify_match_levels(movies, soundtracks), expected)
    assert_same_rows(
        classify_match_levels(movies.limit(0), soundtracks),
        [(row[0], "none", None, 0) for row in expected],
    )
    assert classify_match_levels(movies, soundtracks.limit(0)).isEmpty()


def test_every_unicode_uppercase_character_matches_its_lowercase(spark):
    characters = make_df(
        spark, "sign string", zip(map(chr, [*range(0xD800), *range(0xE000, 0x20000)]))
    )
    # The trademark sign decomposes into letters, so the preceding sigma no longer lowercases to its word-final form.
    movies = characters.filter("sign != lower(sign)").selectExpr(
        "1L AS movie_id", "explode(array(sign, sign || 'Σ™'))"
    )
    movies = movies.toDF("movie_id", "title")
    soundtracks = movies.selectExpr("title AS album_id", "lower(title) AS Movie_Title")
    assert to_sorted_rows(
        classify_match_levels(movies, soundtracks).select("match_level").distinct()
    ) == [("case",)]


@pytest.mark.usefixtures("cluster_like")
def test_titles_are_not_shuffled_once_per_match_level(spark):
    movies = spark.range(1000).selectExpr("id AS movie_id", "'Film ' || id AS title")
    soundtracks = spark.range(100).selectExpr(
        "string(id) AS album_id", "'FILM ' || id AS Movie_Title"
    )
    assert count_shuffled_rows(classify_match_levels(movies, soundtracks)) < 3 * 1000


def test_fuzzy_title_match_equals_brute_force(spark, data):
    movies = [
        (m["title"].lower(), m["movie_id"], m["title"])
        for m in read_records(data, "movies")
        if m["title"]
    ]
    known_titles = {movie[0] for movie in movies}
    expected = []
    for row in read_records(data, "soundtracks_raw"):
        title_key = (row["movie_title"] or "").lower()
        if title_key and title_key not in known_titles:
            candidates = [
                (edit_distance(title_key, key), *movie)
                for key, *movie in movies
                if len(set(key) ^ set(title_key)) <= 4
            ]
            distance, movie_id, title = min(
                (match for match in candidates if match[0] <= 2), default=(None,) * 3
            )
            expected.append((row["album_id"], movie_id, title, distance))
    assert {row[3] for row in expected} == {1, 2, None}
    assert_same_rows(fuzzy_title_match(spark, data), expected)


def test_fuzzy_title_match_keeps_duplicate_albums_and_skips_missing_titles(
    spark, make_data
):
    # Synthetic titles with intentional misspellings.
    movies = [
        (2, "Heat"),
        (2, "Heat"),
        (1, "HEAT"),
        (3, None),
        (4, ""),
        (5, "A Long Way From Anywhere"),
    ]
    albums = [
        ("a", "heap"),
        ("a", "heap"),
        ("a", "x"),
        (None, "long way from anywhere"),
        ("b", None),
        ("c", ""),
    ]
    data = make_data(
        movies=[{"movie_id": id_, "title": title} for id_, title in movies],
        soundtracks_raw=[
            {"album_id": id_, "movie_title": title} for id_, title in albums
        ],
    )
    assert_same_rows(
        fuzzy_title_match(spark, data),
        [
            ("a", 1, "HEAT", 1),
            ("a", 1, "HEAT", 1),
            ("a", None, None, None),
            (None, 5, "A Long Way From Anywhere", 2),
        ],
    )
    assert fuzzy_title_match(spark, make_data()).isEmpty()


@pytest.mark.usefixtures("cluster_like")
def test_fuzzy_match_shuffles_two_rows_plus_six_signatures_per_title(spark):
    movies = spark.range(1000).selectExpr("id AS movie_id", "md5(string(id)) AS title")
    soundtracks = spark.range(1).selectExpr(
        "string(id) AS album_id", "md5(string(id)) || 'x' AS Movie_Title"
    )
    matches = find_closest_titles(movies, soundtracks)
    assert count_shuffled_rows(matches) // 1000 == 2 + 6
    assert to_sorted_rows(matches.drop("title")) == [("0", 0, 1)]


def make_movies(specs) -> list[dict]:
    """Build movie records from (title, year) or (title, year, genre_id) tuples."""
    return [
        {
            "movie_id": movie_id,
            "title": title,
            "release_date": year and f"{year}-01-01",
            "genre_ids": genres,
        }
        for movie_id, (title, year, *genres) in enumerate(specs)
    ]


@pytest.fixture
def series(make_data):
    movies = [
        ("Élan", 2000),
        ("Élan", 2000),
        ("ELAN II", 2002),
        ("Élan: Part 3", 2004),
        ("Élan", 2020),
        ("Solo", 2000),
    ]
    movies += [
        ("Untitled", 2000),
        ("Untitled", 2001),
        ("Blade 2049", 2017),
        ("Blade", 1998),
        (None, 2000),
    ]
    movies += [
        ("The Debt", 1950 + 10 * n, genre)
        for n, genre in enumerate([1, 2, 3, 4, None, None])
    ]
    albums = [("Élan", 2000, "Ann", 50), ("élan: part 3", 2004, "Bob", 42)]
    albums += [
        ("The Debt", 1950, "Cy", 10),
        ("The Debt", 1970, "Dee", 20),
        ("The Debt", 1990, "Cy", 30),
    ]
    return make_data(
        movies=make_movies(movies),
        soundtracks_raw=[
            (
                f"a{n}",
                title,
                {"release_date": str(year), "artists": [composer]},
                {"popularity": popularity},
                None,
            )
            for n, (title, year, composer, popularity) in enumerate(albums)
        ],
    )


def test_group_franchises(spark, series):
    columns = (
        "franchise",
        "installment",
        "movie_id",
        "relation",
        "Soundtrack_Popularity",
        "popularity_change",
    )
    assert to_sorted_rows(group_franchises(spark, series).select(*columns)) == [
        ("The Debt", 1, 11, "original", 10, None),
        ("The Debt", 2, 15, "remake", 30, 20),
        ("Élan", 1, 0, "original", 50, None),
        ("Élan", 2, 2, "sequel", None, None),
        ("Élan", 3, 3, "sequel", 42, -8),
        ("Élan", 4, 4, "remake", None, None),
    ]


def test_franchise_popularity_trend(spark, series):
    assert to_sorted_rows(
        franchise_popularity_trend(spark, series).filter("avg_popularity IS NOT NULL")
    ) == [
        ("original", 1, 2, 30.0, 0, None),
        ("remake", 2, 1, 30.0, 1, 20.0),
        ("sequel", 3, 1, 42.0, 1, -8.0),
    ]


def test_group_franchises_handles_many_remakes_subtitles_and_undated_originals(
    spark, make_data
):
    many_remakes = [
        *(("Comet", year) for year in range(1950, 2010, 10)),
        ("Comet 2", 2012),
        ("Comet 3", 2014),
    ]
    undated_original = [
        ("Tide", None, 5),
        ("Tide: Low Water", 2001, 5),
        ("After Tide", 2003, 5),
        ("Tide: Low Water II", 2005),
    ]
    dated_original = [("Moss", 1990), ("Moss - The Thaw", 1993)]
    unrelated = [
        ("Tide: A Life", 2002, 9),
        ("Moss: Origins", 1960),
        ("Ash: Low Water", 2001, 5),
        ("Ash: Embers", 2002, 5),
    ]
    result = group_franchises(
        spark,
        make_data(
            movies=make_movies(
                many_remakes + undated_original + dated_original + unrelated
            )
        ),
    )
    relations = {}
    for row in result.orderBy("installment").collect():
        relations.setdefault(row.franchise, []).append(row.relation)
    assert relations == {
        "Comet": ["original", *["remake"] * 5, "sequel", "sequel"],
        "Tide": ["original", "sequel", "sequel", "sequel"],
        "Moss": ["original", "sequel"],
    }


def test_franchises_agree_with_human_labels(spark, data_root):
    data = str(data_root / "sf0.1")
    members = group_franchises(spark, data).collect()
    movie_keys = {
        m["movie_id"]: (plain(m["title"] or ""), m["release_date"])
        for m in read_records(data, "movies")
    }
    members_by_key = {movie_keys[row.movie_id]: row for row in members}

    def is_same_franchise(label):
        first, second = (
            members_by_key.get(movie_keys.get(label[id_col]))
            for id_col in ("movie_id_a", "movie_id_b")
        )
        return bool(first and second and first.franchise_id == second.franchise_id)

    labels = read_records(data, "franchise_labels")
    for expected in (True, False):
        is_correct = [
            is_same_franchise(label) == expected
            for label in labels
            if label["same_franchise"] is expected
        ]
        assert sum(is_correct) > 0.93 * len(is_correct)

    franchise_ids_by_relation = {
        relation: {row.franchise_id for row in members if row.relation == relation}
        for relation in ("original", "remake")
    }
    assert franchise_ids_by_relation["remake"] <= franchise_ids_by_relation["original"]
    titles = {title for title, _ in movie_keys.values()}
    subtitled = [
        key
        for key in set(movie_keys.values())
        if (key[0] or "").endswith("secondwind") and key[0][:-10] in titles
    ]
    assert (
        sum(
            key in members_by_key and members_by_key[key].relation == "sequel"
            for key in subtitled
        )
        > 0.9 * len(subtitled)
        > 200
    )
