"""Declared schemas of the input tables, as Spark DDL."""

ARTISTS = "array<struct<name:string>>"
TRACKS = "struct<items:array<struct<duration_ms:bigint>>>"
COPYRIGHTS = "array<struct<text:string,type:string>>"

ALBUM_SUMMARY = (
    "struct<id:string,name:string,release_date:string,total_tracks:int,"
    f"external_urls:map<string,string>,artists:{ARTISTS}>"
)
ALBUM_INFO = (
    "struct<album_id:string,album_name:string,release_date:string,total_tracks:int,"
    "spotify_url:string,artists:array<string>>"
)
ALBUM_DETAILS = (
    "struct<id:string,name:string,release_date:string,total_tracks:int,type:string,uri:string,"
    f"artists:{ARTISTS},tracks:{TRACKS},popularity:int,label:string,copyrights:{COPYRIGHTS}>"
)

GENRES = "doc_id bigint, genres array<struct<id:int,name:string>>"
MOVIES = (
    "movie_id bigint, title string, genre_ids array<int>, release_date string, "
    "vote_average double, vote_count bigint, popularity double, fetched_at timestamp"
)
SEARCH_RESULTS = f"query string, rank int, album {ALBUM_SUMMARY}"
MOVIE_ALBUMS = (
    f"seq bigint, search_term string, raw_data {ALBUM_SUMMARY}, searched_at timestamp"
)
ALBUM_CATALOG = (
    "id string, name string, release_date string, total_tracks int, album_type string, uri string, "
    f"artists {ARTISTS}, tracks {TRACKS}, popularity int, label string, copyrights {COPYRIGHTS}"
)
ALBUM_RESPONSES = (
    "response_id bigint, album_id string, requested_at timestamp, logged_at timestamp, "
    "http_status int, body string"
)
SOUNDTRACKS_RAW = (
    f"album_id string, movie_title string, album_info {ALBUM_INFO}, "
    f"album_details {ALBUM_DETAILS}, note string"
)
SOUNDTRACK_LINES = "line_no bigint, line string"
HIT_LABELS = "seq bigint, is_soundtrack boolean"

TABLES = {
    "genres": GENRES,
    "movies": MOVIES,
    "search_results": SEARCH_RESULTS,
    "movie_albums": MOVIE_ALBUMS,
    "album_catalog": ALBUM_CATALOG,
    "album_responses": ALBUM_RESPONSES,
    "soundtracks_raw": SOUNDTRACKS_RAW,
    "soundtrack_lines": SOUNDTRACK_LINES,
    "hit_labels": HIT_LABELS,
}
