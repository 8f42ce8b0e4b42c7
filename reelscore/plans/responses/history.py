"""Album popularity history, rebuilt from the response log because document store upserts overwrite it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelscore.operators.ordered import asof_join, prefix_scan_by_group
from reelscore.plans.relations import with_album_id
from reelscore.plans.responses.parsing import extract_popularity_readings
from reelscore.sources.inputs import DataDir, read_responses, read_table
from reelscore.sources.tables import Warehouse


def build_popularity_periods(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of an album's consecutive equal popularity readings.

    Each period is valid until the next one starts; the current period has a null ``valid_to``.
    """
    readings = (
        extract_popularity_readings(responses).distinct().withColumn("readings", lit(1))
    )
    with_previous = prefix_scan_by_group(
        readings,
        ["album_id"],
        ["requested_at", "response_id"],
        sums=["readings"],
        carried=["popularity"],
    )
    period_starts = with_previous.filter(
        "popularity IS DISTINCT FROM popularity_before"
    ).selectExpr(
        "album_id",
        "popularity",
        "readings_total",
        "struct(requested_at AS at, readings_before AS position) AS start",
        "-readings_before AS newest_first",
        "1 AS periods",
    )
    # Scan newest first so that the lagged value, start_before, is the start of the next period.
    periods = prefix_scan_by_group(
        period_starts,
        ["album_id"],
        ["newest_first"],
        sums=["periods"],
        carried=["start"],
    )
    return periods.selectExpr(
        "album_id",
        "int(periods_total - periods_before) AS version",
        "popularity",
        "start.at AS valid_from",
        "start_before.at AS valid_to",
        "coalesce(start_before.position, readings_total) - start.position AS reading_count",
    )


def join_popularity_asof(hits: DataFrame, responses: DataFrame) -> DataFrame:
    """As-of join each hit to its album's latest reading at or before the search, with no lookback limit."""
    searches = with_album_id(hits).select("seq", "album_id", "searched_at")
    readings = extract_popularity_readings(responses).distinct()
    joined = asof_join(
        searches,
        readings,
        "album_id",
        "searched_at",
        "requested_at",
        tiebreak="response_id",
    )
    return joined.selectExpr(
        "seq", "album_id", "response_id", "requested_at AS read_at", "popularity"
    )


def album_popularity_history(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write the periods during which each album's popularity stayed the same."""
    periods = build_popularity_periods(read_responses(spark, data_dir))
    return Warehouse(spark, out_dir).snapshot("album_popularity_history").write(periods)


def hit_popularity_asof(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Enrich each search hit with its album's popularity as of the search time."""
    return join_popularity_asof(
        read_table(spark, data_dir, "movie_albums"), read_responses(spark, data_dir)
    )
