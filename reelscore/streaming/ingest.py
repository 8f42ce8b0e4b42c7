"""Streaming jobs for album search, enrichment, cleaning and catalog updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc, expr

from reelscore.operators.joins import prefilter_by_keys
from reelscore.plans.cleaning.lines import clean_fields, get_rejected_lines, parse_lines
from reelscore.plans.ingest.enrich import (
    build_documents,
    get_catalog_details,
    find_rejected_hits,
)
from reelscore.plans.ingest.search import (
    failed_searches,
    get_search_terms,
    search_titles,
)
from reelscore.plans.relations import with_album_id
from reelscore.plans.responses.parsing import catalog_fields, with_document
from reelscore.scratch import checkpoint
from reelscore.sources.inputs import DataDir, read_table
from reelscore.sources.tables import Warehouse
from reelscore.streaming.job import StreamJob


class AlbumCollector(StreamJob):
    """Searches for an album for each incoming movie and appends the top hit to a log."""

    name = "album_collector"
    inputs = ("movies",)
    static_inputs = ("search_results",)

    def __init__(self, warehouse: Warehouse, search_results: DataFrame):
        super().__init__(warehouse)
        self.search_results = search_results
        self.hits = self.tables.log("hits")
        self.rejects = self.tables.log("rejects")

    def transform(self, movies_df: DataFrame) -> DataFrame:
        return get_search_terms(movies_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        searches_df = checkpoint(search_titles(batch_df, self.search_results))
        hits_df = searches_df.filter("status = 'stored'").selectExpr(
            "movie_id",
            "search_term",
            "rank AS hit_rank",
            "album AS raw_data",
            "current_timestamp() AS searched_at",
        )
        self.hits.append(hits_df, batch_id)
        self.rejects.append(failed_searches(searches_df), batch_id)

    def result(self) -> DataFrame:
        return with_album_id(self.hits.read()).select(
            "movie_id", "search_term", "album_id", "hit_rank"
        )


class AlbumEnricher(StreamJob):
    """Upserts enriched hits into the document store, keeping the lowest ``seq`` per album even if it arrives last."""

    name = "album_enricher"
    inputs = ("movie_albums",)
    static_inputs = ("album_catalog",)

    def __init__(self, warehouse: Warehouse, catalog_df: DataFrame):
        super().__init__(warehouse)
        self.details = get_catalog_details(catalog_df)
        self.documents = self.tables.keyed("documents", ["album_id"], asc("seq"))
        self.rejects = self.tables.log("rejects")

    def transform(self, hits_df: DataFrame) -> DataFrame:
        return with_album_id(hits_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        details_df = prefilter_by_keys(self.details, batch_df, "album_id")
        self.documents.upsert(build_documents(batch_df, details_df), batch_id)
        self.rejects.append(find_rejected_hits(batch_df, details_df), batch_id)

    def result(self) -> DataFrame:
        return self.documents.read().selectExpr(
            "album_id",
            "seq AS first_seq",
            "movie_title",
            "album_info.album_name",
            "album_info.total_tracks",
            "album_details.popularity",
            "album_details.label",
        )


class SoundtrackCleaner(StreamJob):
    """Cleans incoming JSON documents and deduplicates by album, keeping the row with the highest line number."""

    name = "line_cleaner"
    inputs = ("soundtrack_lines",)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.soundtracks = self.tables.keyed(
            "soundtracks", ["album_id"], desc("line_no")
        )
        self.quarantine = self.tables.log("quarantine")

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return parse_lines(lines_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        cleaned_df = batch_df.filter("album_id IS NOT NULL").select(
            "album_id", "line_no", *clean_fields()
        )
        self.soundtracks.upsert(self.soundtracks.winners(cleaned_df), batch_id)
        self.quarantine.append(get_rejected_lines(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.soundtracks.read()


class CatalogUpdater(StreamJob):
    """Upserts the latest response per album. A 404 deletes the album, and older responses cannot restore it."""

    name = "catalog_updater"
    inputs = ("album_responses",)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.albums = self.tables.keyed(
            "albums", ["album_id"], desc("requested_at"), desc("response_id")
        )
        self.quarantine = self.tables.keyed("quarantine", ["response_id"])
        self.fields = catalog_fields()

    def transform(self, responses_df: DataFrame) -> DataFrame:
        return with_document(responses_df.filter("http_status IN (200, 404)"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_malformed = expr("http_status = 200 AND document IS NULL")
        latest_df = self.albums.winners(batch_df.filter(~is_malformed))
        changes_df = latest_df.select(
            "album_id", "response_id", "requested_at", "http_status", *self.fields
        )
        self.albums.upsert(changes_df, batch_id, deleted=expr("http_status = 404"))
        self.quarantine.upsert(
            batch_df.filter(is_malformed)
            .drop("document")
            .dropDuplicates(["response_id"]),
            batch_id,
        )

    def result(self) -> DataFrame:
        columns = (
            "album_id",
            "response_id",
            "requested_at",
            "name",
            "label",
            "total_tracks",
            "popularity",
        )
        return self.albums.read().select(*columns)


def stream_collect_albums(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Stream the movies, appending the top hit for each movie to a log exactly once."""
    search_results = read_table(spark, data_dir, "search_results")
    return AlbumCollector(Warehouse(spark, out_dir), search_results).replay(data_dir)


def stream_enrich_albums(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Stream the search hits into the document store, keeping the first movie title matched to each album."""
    return AlbumEnricher(
        Warehouse(spark, out_dir), read_table(spark, data_dir, "album_catalog")
    ).replay(data_dir)


def stream_clean_soundtracks(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Stream the JSON soundtrack documents into a cleaned table with the latest row per album."""
    return SoundtrackCleaner(Warehouse(spark, out_dir)).replay(data_dir)


def stream_catalog_upsert(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Stream the service log into a current-state album table, handling updates, deletes and late responses."""
    return CatalogUpdater(Warehouse(spark, out_dir)).replay(data_dir)
