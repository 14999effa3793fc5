"""Column lists and declared schemas of every table in the data lake."""

from collections.abc import Collection

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BYTES = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIME = DateType(), TimestampNTZType()


def build_schema(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``schemas`` followed by nullable ``columns``."""
    base_fields = [field for schema in schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def select_fields(schema: StructType, columns: Collection[str]) -> StructType:
    """Return a schema with only the fields of ``schema`` that are named in ``columns``."""
    return StructType([field for field in schema if field.name in columns])


def double_schema(*names: str) -> StructType:
    """Build a schema with a double column for each name."""
    return build_schema(**dict.fromkeys(names, DOUBLE))


HOURLY_MEASURES = (
    "precip",
    "pressure",
    "radiation",
    "temp",
    "temp_hi",
    "temp_lo",
    "humidity",
    "wind",
)
DAILY_MEASURES = (
    "precip_mm",
    "temp_min",
    "temp_max",
    "temp_avg",
    "humidity_avg",
    "pressure_avg",
    "wind_speed",
    "solar_radiation",
)
STATION_DAY_KEY = ("station_id", "date")
STATION_TIME_KEY = ("station_id", "ts")
HOURS_PER_DAY = 24

LABEL = "rain_tomorrow"
# Model inputs, in vector order. precip_tomorrow defines the label and must never be listed here.
FEATURES = (
    "precip_mm",
    "precip_lag_1d",
    "precip_lag_2d",
    "precip_sum_3d",
    "precip_sum_7d",
    "rain_days_7d",
    "dry_days",
    "temp_min",
    "temp_max",
    "temp_avg",
    "temp_avg_3d",
    "humidity_avg",
    "humidity_avg_3d",
    "pressure_avg",
    "pressure_change_24h",
    "wind_speed",
    "solar_radiation",
    "day_of_year_sin",
    "day_of_year_cos",
    "altitude",
    "lat",
    "lon",
)

EMPTY_SCHEMA = build_schema()

CATALOG = build_schema(
    station_id=TEXT, codigo_ibge=LONG, municipio=TEXT, lat=DOUBLE, lon=DOUBLE
)
STATION = build_schema(CATALOG, altitude=DOUBLE)

ARCHIVES = build_schema(archive_name=TEXT, content=BYTES)
RAW_FILES = build_schema(file_name=TEXT, content=BYTES)
TEXT_FILES = build_schema(file_name=TEXT, content=TEXT)

READINGS = build_schema(
    build_schema(station_id=TEXT, ts=TIME, reading_id=LONG, received_at=TIME),
    double_schema(*HOURLY_MEASURES),
)
API_REQUESTS = build_schema(
    station_id=TEXT, lat=DOUBLE, lon=DOUBLE, start_date=DATE, end_date=DATE
)
API_RESPONSES = build_schema(
    build_schema(response_id=LONG),
    API_REQUESTS,
    fetched_at=TIME,
    http_status=INT,
    body=TEXT,
)

SILVER = build_schema(build_schema(date=DATE), double_schema(*DAILY_MEASURES), STATION)
# Silver load history: a station-day may have duplicates, and record_id gives the load order.
SILVER_HISTORY = build_schema(build_schema(record_id=LONG), SILVER)
# Optional lineage columns that precede the silver columns, listed in the order used to rank rows
# with the same station and date.
LINEAGE = build_schema(record_id=LONG, archive_name=TEXT, file_name=TEXT)

DERIVED = build_schema(
    build_schema(precip_tomorrow=DOUBLE, rain_tomorrow=INT),
    double_schema(
        "precip_lag_1d",
        "precip_lag_2d",
        "precip_sum_3d",
        "precip_sum_7d",
        "rain_days_7d",
        "pressure_change_24h",
        "dry_days",
        "temp_avg_3d",
        "humidity_avg_3d",
        "day_of_year_sin",
        "day_of_year_cos",
    ),
)
GOLD = build_schema(SILVER, DERIVED)
# Gold schema exposed to SQL users: station columns come first and the date is a string.
PUBLISHED_GOLD = build_schema(
    STATION, build_schema(date=TEXT), double_schema(*DAILY_MEASURES), DERIVED
)

CROPS = build_schema(
    build_schema(codigo_ibge=LONG, municipio=TEXT, year=INT, crop=TEXT),
    double_schema(
        "area_planted_ha", "area_harvested_ha", "production_t", "yield_kg_ha"
    ),
)
FORECAST_REQUESTS = build_schema(request_id=LONG, station_id=TEXT, date=DATE)
MODEL_SCORES = build_schema(
    score_id=LONG, model=TEXT, station_id=TEXT, date=DATE, probability=DOUBLE, label=INT
)
