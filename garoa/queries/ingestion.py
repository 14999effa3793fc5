"""Ingestion queries for archives, station files, API responses and CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from garoa.operators.relational import spread
from garoa.operators.stations import with_station_attributes
from garoa.plans import ingestion
from garoa.plans.lake import Lake
from garoa.schemas import SILVER, STATION
from garoa.session import materialize
from garoa.sources import archives, locale_csv, station_files, weather_api
from garoa.sources.tables import read_table


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of readable archives with their matching stations and selection status."""
    members = materialize(
        archives.list_members(read_table(spark, data_dir, "station_archives"))
    )
    Lake.temporary(spark).list_rejected(
        "archives", archives.unreadable_archives(members)
    )
    return archives.member_inventory(members, read_table(spark, data_dir, "stations"))


def archive_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the catalog stations' files into bronze and list them with size and checksum."""
    bronze = ingestion.ingest_archives(
        read_table(spark, data_dir, "station_archives"),
        read_table(spark, data_dir, "stations"),
        Lake.temporary(spark),
    )
    return bronze.drop("content")


def bronze_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station file's validation status: ``ok`` or the rejection reason."""
    return station_files.audit_files(read_table(spark, data_dir, "station_files"))


def preamble_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the key-value metadata in the first eight lines of each station file."""
    return station_files.preamble_entries(read_table(spark, data_dir, "station_files"))


def resolve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the column positions of the date and the eight measures in each station file."""
    return station_files.resolve_columns(read_table(spark, data_dir, "station_files"))


def station_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each valid file's station attributes from its metadata, the catalog or defaults."""
    file_metadata = station_files.declared_stations(
        read_table(spark, data_dir, "station_files")
    )
    enriched = with_station_attributes(
        file_metadata, read_table(spark, data_dir, "stations")
    )
    return enriched.select("file_name", *STATION.names)


def hourly_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid station files into one typed table of hourly observations."""
    files = read_table(spark, data_dir, "station_files")
    return ingestion.load_hourly_files(files, Lake.temporary(spark))


def api_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit weather API responses for failed calls and incomplete data."""
    return weather_api.audit_responses(read_table(spark, data_dir, "api_responses"))


def weather_api_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly records of all valid API responses to bronze as CSV and return them."""
    responses = read_table(spark, data_dir, "api_responses")
    return ingestion.ingest_api_responses(responses, Lake.temporary(spark))


def api_to_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest API record per station and hour, in the station schema and units."""
    api_readings = weather_api.station_hours(
        read_table(spark, data_dir, "api_responses")
    )
    return api_readings.drop("fetched_at", "position")


def read_locale_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse legacy decimal-comma exports into typed silver rows, using each file's own header."""
    return locale_csv.parse_locale_files(
        read_table(spark, data_dir, "daily_csv_files"), SILVER
    )


def write_locale_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily table as decimal-comma CSV and return each record's line as written."""
    history = read_table(spark, data_dir, "weather_daily")
    path = Lake.temporary(spark).silver.csv
    locale_csv.write_locale_csv(spread(history), path)
    record_id = substring_index("csv_line", locale_csv.SEPARATOR, 1).try_cast("long")
    lines = locale_csv.read_data_lines(spark, path, history.columns)
    return lines.select(record_id.alias("record_id"), "csv_line")
