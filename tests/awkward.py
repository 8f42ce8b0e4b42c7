"""Synthetic input tables with frequent nulls, ties, duplicates, hot keys and malformed JSON."""

import json
import random

from tests.support import at

TITLES = [
    None,
    "",
    " ",
    "Hot",
    "Hot",
    "Hot",
    "hot",
    "HOT",
    "Café",
    "Café",
    'Say "Hi"\n',
    "Ночь",
    "A \\ B",
]
TITLES += [f"Film {letter}" for letter in "ABCDEFGHIJKLMNOP"]
DATES = [
    None,
    "",
    "TBA",
    "1999",
    "1999-2-3",
    "1999-02-30",
    "0000-01-01",
    "2025-01-01T00:00:00",
    "2001-05-01\n",
]
DATES += [
    "1989-12-31",
    "1990-01-01",
    "2001-05-01",
    "2004-02-29",
    "2025-01-01",
    "2025-01-02",
    "2025-01-03",
] * 2
ALBUM_DATES = [None, "", "0000", "199", "1988", "1992-03", "2001-05-01", "2003", "2005"]
ARTISTS = [
    None,
    "",
    " Ann ",
    "Ann",
    "Ann",
    "ann",
    "Bob",
    "Cy, Jr.",
    "Dee\t",
    "Éva",
    "Various Artists",
    "😀",
    "～",
]
ALBUM_IDS = [f"{prefix}{i}" for prefix in "aA" for i in range(30)]


def make_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_list(values, max_size=4):
        return (
            None
            if rng.random() < 0.1
            else rng.choices(values, k=rng.randint(0, max_size))
        )

    def nullable(value):
        return None if rng.random() < 0.1 else value

    def skewed_album_id():
        return "a0" if rng.random() < 1 / 3 else choice(ALBUM_IDS)

    def make_artists():
        return random_list([None, *({"name": name} for name in ARTISTS)])

    def make_summary():
        # Non-random fields are derived from the random ones, so rows that tie on every sort key are identical.
        name = choice(TITLES)
        track_count = choice([None, 1, 2, 15])
        credits = [{"name": artist} for artist in ARTISTS[len(name or "") :][:3]]
        urls = {1: {}, 2: {"spotify": "https://albums.example/x"}}.get(track_count)
        album = {
            "id": nullable(skewed_album_id()),
            "name": name,
            "total_tracks": track_count,
            "external_urls": urls,
        }
        return nullable({**album, "artists": credits if track_count else None})

    def make_details():
        items = random_list(
            [None, *({"duration_ms": ms} for ms in [None, 0] + [1000, 2000] * 8)]
        )
        if rng.random() < 0.2:
            items = rng.sample(
                [{"duration_ms": ms} for ms in (1000, 2000, choice([1000, 2000]))], 3
            )
        return {
            "name": choice(TITLES[:6] + ["Film A (Score)", "film b [live]"]),
            "release_date": choice(ALBUM_DATES),
            "total_tracks": choice([None, 3]),
            "artists": make_artists(),
            "tracks": nullable({"items": items}),
            "popularity": choice([None, 0, 19, 20, 50, 50, 80, 100]),
            "label": choice(
                [None, "", " ", "Big", " big ", "Small", "C", "D", "E", "F"]
            ),
            "copyrights": random_list([None, {"text": "©", "type": None}], 1),
        }

    def to_fuzzed_json(document):
        text = json.dumps(document, ensure_ascii=choice([True, False]))
        return choice(
            [text] * 14
            + [
                f"  {text} ",
                text[:-1],
                text + "{}",
                text + " x",
                f"[{text}]",
                "",
                "null",
                "{}",
            ]
        )

    def make_fuzzed_details():
        return {
            **make_details(),
            **choice(
                [
                    {},
                    {},
                    {},
                    {"popularity": "12"},
                    {"popularity": 1.5, "name": 7},
                    {"tracks": []},
                ]
            ),
        }

    def make_json_line():
        credit = choice(
            [
                ["A", {"name": "B"}, {}, 7, "", None, ["x"]],
                {"name": "C"},
                {"name": 1},
                "D",
                "",
                7,
                None,
                [],
            ]
        )
        info = {
            "album_id": choice([skewed_album_id()] * 5 + ["", 5]),
            "total_tracks": choice([3, "3", None]),
            "artists": credit,
        }
        title = choice([*TITLES, 12])
        return to_fuzzed_json(
            {
                "movie_title": title,
                "album_info": nullable(info),
                "album_details": nullable(make_fuzzed_details()),
            }
        )

    def make_response(response_id):
        request_minute = choice(
            [0, 5, 10, 20, 31, 60, 61, 120, 1439, 1440, 1441, 3000, 6000]
        )
        status = choice([200] * 7 + [404, 429, 500, None])
        logged_at = at(minutes=request_minute + choice([0, 10, 11, 4000]))
        return (
            response_id,
            skewed_album_id(),
            at(minutes=request_minute),
            logged_at,
            status,
            nullable(to_fuzzed_json(make_fuzzed_details())),
        )

    def make_movie(movie_id):
        rating = choice([None, 0.0, 5.5, 7.1, 7.1, 10.0])
        votes = choice([None, 0, 10_000] + [10_001] * 4)
        popularity = choice([None, 0.1, 2.5, 9.0])
        fetched_at = at(days=choice([0, 26, 40]))
        return (
            movie_id,
            choice(TITLES),
            random_list([None, 0, 12, 12, 18, 777]),
            choice(DATES),
            rating,
            votes,
            popularity,
            fetched_at,
        )

    def make_soundtrack(album_id):
        info = {
            "release_date": choice(ALBUM_DATES),
            "total_tracks": choice([None, 1, 3, 3, 20]),
            "artists": random_list(ARTISTS),
        }
        return (
            album_id,
            choice(TITLES + ["Orphan"]),
            nullable(info),
            nullable(make_details()),
            choice([None, "keep me"]),
        )

    genres = [
        (12, "Adventure"),
        (30, "ADVENTURE"),
        (0, "Zero"),
        (18, "Drama"),
        (99, ""),
        (None, "Lost"),
        (5, None),
    ]
    responses = [make_response(i) for i in range(250)]
    return {
        "genres": [
            (1, [None, *({"id": id_, "name": name} for id_, name in genres)]),
            (2, []),
            (3, None),
        ],
        "movies": [make_movie(3 * i - 10) for i in range(200)],
        "search_results": [
            (
                f"{choice(TITLES[1:-3])} Movie Sound Track",
                choice([1, 1, 3]),
                make_summary(),
            )
            for _ in range(90)
        ],
        "movie_albums": [
            (
                2 * i,
                choice(TITLES[:-8]),
                make_summary(),
                at(minutes=choice([0, 1, 60, 1440])),
            )
            for i in range(90)
        ],
        "album_catalog": [
            {"id": id_, "album_type": choice([None, "album"]), **make_details()}
            for id_ in ALBUM_IDS[:50]
        ],
        "album_responses": responses + responses[:30],
        "soundtracks_raw": [make_soundtrack(id_) for id_ in ALBUM_IDS[10:]],
        "soundtrack_lines": [(i, make_json_line()) for i in range(150)],
        "hit_labels": [
            (rng.randrange(200), choice([True, False, None])) for _ in range(80)
        ],
    }
