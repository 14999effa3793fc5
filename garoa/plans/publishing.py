"""Publish gold as a catalog table for SQL users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from garoa.functions.weather import WET_DAY_MM
from garoa.plans.lake import Lake
from garoa.schemas import PUBLISHED_GOLD
from garoa.sources import storage

NAMESPACE = "weather"
TABLE = "gold_features_rain_d1"
# Version directories, used in rotation. Two are retained, and after an interrupted run the table
# may point at a third, so the fourth is rarely needed.
_VERSIONS = ("v0", "v1", "v2", "v3")

_MONTHLY_CLIMATE_SQL = """
SELECT codigo_ibge,
       left(date, 7) AS month,
       count(DISTINCT station_id) AS station_count,
       count(*) AS row_count,
       sum(precip_mm) AS precip_total_mm,
       count_if(precip_mm >= :wet_mm) AS rain_days,
       avg(temp_avg) AS temp_avg,
       avg(solar_radiation) AS solar_rad_avg
FROM IDENTIFIER(:table)
GROUP BY codigo_ibge, month
"""


def publish_gold(gold: DataFrame, lake: Lake, namespace: str = NAMESPACE) -> str:
    """Write gold in its published schema, register it as an external table and return its name.

    Data is written to an unused directory before the table location is switched to it, so a failed
    run leaves the previous version readable and in-flight queries are unaffected. The table is
    registered in the session's catalog, so other sessions see it only if they share a metastore.
    Dropping the table does not delete the files.
    """
    spark = gold.sparkSession
    name = f"{namespace}.{TABLE}"
    with lake.writing(spark, "publishing"):
        retained_versions = _get_published_versions(spark, lake, name)
        current_location = _get_table_location(spark, name)
        reserved_versions = {*retained_versions, current_location.rpartition("/")[2]}
        version = next(
            candidate for candidate in _VERSIONS if candidate not in reserved_versions
        )
        columns = [col(field.name).cast(field.dataType) for field in PUBLISHED_GOLD]
        writer = gold.select(columns).write.option("compression", "snappy")
        writer.parquet(f"{lake.published}/{name}/{version}", mode="overwrite")
        return _switch_table_version(
            spark, lake, namespace, [version, *retained_versions[:1]]
        )


def rollback_publication(
    spark: SparkSession, lake: Lake, namespace: str = NAMESPACE
) -> str:
    """Roll the table back to the previously published version and return its name."""
    name = f"{namespace}.{TABLE}"
    with lake.writing(spark, "publishing"):
        if len(retained_versions := _get_published_versions(spark, lake, name)) < 2:
            raise FileNotFoundError(
                f"no earlier publication of {name} in {lake.published}"
            )
        return _switch_table_version(spark, lake, namespace, retained_versions[::-1])


def _get_published_versions(spark: SparkSession, lake: Lake, name: str) -> list[str]:
    """Return the current and previous published versions, if they exist."""
    return (
        storage.read_latest_manifest(spark, f"{lake.published}/{name}/_current")
        or {"kept": []}
    )["kept"]


def _get_table_location(spark: SparkSession, name: str) -> str:
    """Where an earlier publication's table points; empty if the catalog has none."""
    if not spark.catalog.tableExists(name):
        return ""
    _check_replaceable(spark, name)
    details = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name})
    return details.filter(col("col_name") == "Location").first()["data_type"]


def _switch_table_version(
    spark: SparkSession, lake: Lake, namespace: str, versions: list[str]
) -> str:
    # Qualify the path because the catalog resolves relative paths against its warehouse directory.
    base_path = storage.qualify_path(spark, lake.published)
    name = f"{namespace}.{TABLE}"
    location = f"{base_path}/{name}/{versions[0]}"
    # Give the namespace its own directory, because dropping a namespace deletes its directory.
    spark.sql(
        "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:namespace) LOCATION :folder",
        {"namespace": namespace, "folder": f"{base_path}/{namespace}.db"},
    )
    if _get_table_location(spark, name):
        spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder",
            {"name": name, "folder": location},
        )
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(
            name, location, "parquet", PUBLISHED_GOLD, compression="snappy"
        )
    storage.publish_manifest(
        spark, f"{lake.published}/{name}/_current", {"kept": versions}
    )
    return name


def _check_replaceable(spark: SparkSession, name: str) -> None:
    """Refuse to repoint a table that is not an earlier publication of gold."""
    schema_matches = (
        spark.table(name).schema.simpleString() == PUBLISHED_GOLD.simpleString()
    )
    if spark.catalog.getTable(name).tableType != "EXTERNAL" or not schema_matches:
        raise ValueError(
            f"{name} exists, but is not an external table with the gold schema"
        )


def query_monthly_climate(
    spark: SparkSession, table: str = f"{NAMESPACE}.{TABLE}"
) -> DataFrame:
    """Query the published table for monthly climate aggregates per municipality."""
    return spark.sql(_MONTHLY_CLIMATE_SQL, {"table": table, "wet_mm": WET_DAY_MM})
