"""Jobs that publish the clean soundtrack table for analytics and downstream systems."""

from pyspark.sql import DataFrame, SparkSession

from reelscore.functions.text import title_key
from reelscore.plans.stores import read_current_soundtracks
from reelscore.sources.inputs import DataDir
from reelscore.sources.jsonlines import export_json_lines
from reelscore.sources.tables import Warehouse


def clean_soundtracks(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Flatten the nested documents into the clean table, replacing its previous version."""
    warehouse = Warehouse(spark, out_dir)
    return warehouse.snapshot("soundtracks").write(
        read_current_soundtracks(warehouse, data_dir)
    )


def soundtracks_by_title(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write the clean table sorted by title key, so that single-title lookups can skip nearly every file."""
    warehouse = Warehouse(spark, out_dir)
    keyed = read_current_soundtracks(warehouse, data_dir).select(
        title_key("Movie_Title"), "*"
    )
    return warehouse.snapshot("soundtracks_by_title").write(
        keyed.orderBy("title_lower", "album_id")
    )


def export_soundtrack_records(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Export the clean soundtracks as JSON Lines with explicit nulls, and return each exported line."""
    warehouse = Warehouse(spark, out_dir)
    soundtracks = read_current_soundtracks(warehouse, data_dir)
    export = export_json_lines(soundtracks, warehouse, "soundtrack_records")
    lines = spark.read.text(export.current_path())
    return lines.selectExpr(
        "get_json_object(value, '$.album_id') AS album_id", "value AS record"
    )
