"""Views of the steps that turn a search hit into a stored document."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, posexplode, to_json

from reelscore.functions.albums import (
    album_details,
    album_info,
    credited_names,
    array_size_or_zero,
    owner_title,
)
from reelscore.plans.ingest.batches import BATCH_SIZE, assign_batches
from reelscore.plans.ingest.enrich import (
    build_documents,
    get_catalog_details,
    get_first_hit_per_album,
)
from reelscore.plans.ingest.search import get_search_terms, search_titles
from reelscore.plans.ingest.service import get_logged_album_ids
from reelscore.plans.relations import with_album_id
from reelscore.sources.inputs import DataDir, read_table, read_tables


def title_top_hits(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the top search hit for each distinct title that has one."""
    movies, search_results = read_tables(spark, data_dir, "movies", "search_results")
    searches = search_titles(
        get_search_terms(movies).select("search_term").distinct(), search_results
    )
    top_hits = searches.filter("status != 'no_hit'")
    return top_hits.selectExpr(
        "search_term", "rank", "album.id AS album_id", "album.name AS album_name"
    )


def hit_album_ids(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the album id of every logged hit, including duplicates; no other album field is read."""
    return with_album_id(read_table(spark, data_dir, "movie_albums")).select(
        "seq", "album_id"
    )


def hit_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the logged hits, the hits with an album id, and the distinct albums."""
    return hit_album_ids(spark, data_dir).selectExpr(
        "count(*) AS hit_count",
        "count(album_id) AS id_count",
        "count(DISTINCT album_id) AS album_count",
    )


def hit_batches(
    spark: SparkSession,
    data_dir: DataDir,
    offset: int = 0,
    batch_size: int = BATCH_SIZE,
    end: int | None = None,
) -> DataFrame:
    """Return the log position and enrichment batch of each hit after ``offset``, up to position ``end`` inclusive."""
    batched = assign_batches(hit_album_ids(spark, data_dir), offset, batch_size)
    return batched if end is None else batched.filter(f"position <= {end:d}")


def hit_links(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each hit's title and URL, with defaults for missing values."""
    link = coalesce(album_info("raw_data")["spotify_url"], lit(""))
    return read_table(spark, data_dir, "movie_albums").select(
        "seq", owner_title().alias("title"), link.alias("link")
    )


def hit_artists(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List each hit's artist names in credit order, including nulls."""
    names = posexplode(credited_names("raw_data.artists")).alias("index", "artist")
    credits = read_table(spark, data_dir, "movie_albums").select("seq", names)
    return credits.selectExpr("seq", "index + 1 AS position", "artist")


def hit_album_infos(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Preview the ``album_info`` that would be stored for each hit, with artists serialized as JSON."""
    infos = read_table(spark, data_dir, "movie_albums").select(
        "seq", album_info("raw_data")
    )
    return infos.select("seq", "album_info.*").withColumn("artists", to_json("artists"))


def catalog_album_details(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Preview the ``album_details`` that would be stored for each catalog album, with arrays shown as sizes."""
    details = (
        read_table(spark, data_dir, "album_catalog")
        .select(album_details())
        .select("album_details.*")
    )
    array_paths = {
        "artists": "artists",
        "tracks": "tracks.items",
        "copyrights": "copyrights",
    }
    return details.withColumns(
        {name: array_size_or_zero(path) for name, path in array_paths.items()}
    )


def logged_album_details(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Left join the logged albums to the catalog; albums removed from the catalog have null details."""
    hits, catalog = read_tables(spark, data_dir, "movie_albums", "album_catalog")
    joined = get_logged_album_ids(hits).join(
        get_catalog_details(catalog), "album_id", "left"
    )
    fields = ("name", "release_date", "total_tracks", "type", "popularity", "label")
    return joined.select("album_id", *(f"album_details.{field}" for field in fields))


def album_owners(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the earliest logged hit for each stored album."""
    hits, documents = read_tables(spark, data_dir, "movie_albums", "soundtracks_raw")
    return documents.join(get_first_hit_per_album(hits), "album_id").select(
        "album_id", "movie_title", "seq", "search_term"
    )


def albums_without_hit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the stored albums with no matching hit in the log."""
    hits, documents = read_tables(spark, data_dir, "movie_albums", "soundtracks_raw")
    return documents.join(get_logged_album_ids(hits), "album_id", "left_anti").select(
        "album_id", "movie_title"
    )


def assembled_documents(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Preview the documents that enrichment would write, with hit and catalog fields side by side."""
    hits, catalog = read_tables(spark, data_dir, "movie_albums", "album_catalog")
    return build_documents(hits, get_catalog_details(catalog)).selectExpr(
        "album_id",
        "movie_title",
        "album_info.album_name AS hit_name",
        "album_details.name AS catalog_name",
        "album_info.total_tracks AS hit_tracks",
        "album_details.total_tracks AS catalog_tracks",
    )
