"""Enrich station data with municipality and location attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from garoa.schemas import CATALOG

# Defaults for attributes missing from both the catalog and the station file: the state-wide IBGE
# code of Rio Grande do Sul, a placeholder name, and a lowland point in the south of the state.
UNMAPPED_MUNICIPALITY = 4300000
UNKNOWN_NAME = "N/A"
DEFAULT_LAT = -31.0
DEFAULT_LON = -52.0
DEFAULT_ALTITUDE = 50.0

# Metadata declared in the station file; null when not provided.
DECLARED_COLUMNS = (
    "declared_name",
    "declared_lat",
    "declared_lon",
    "declared_altitude",
)


def with_station_attributes(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add municipality and location by left-joining the catalog on exact ``station_id``.

    Any ``DECLARED_COLUMNS`` in ``df`` are coalesced into the attributes and dropped. The catalog
    takes precedence for the name, and the station file for the location. There is no broadcast
    hint because the catalog grows with the station network, so Spark decides based on its size.
    """

    def col_or_null(name: str) -> Column:
        return col(name) if name in df.columns else lit(None)

    name, lat, lon, altitude = map(col_or_null, DECLARED_COLUMNS)
    attributes = {
        "codigo_ibge": coalesce("codigo_ibge", lit(UNMAPPED_MUNICIPALITY)),
        "municipio": coalesce("municipio", name, lit(UNKNOWN_NAME)),
        "lat": coalesce(lat, "lat", lit(DEFAULT_LAT)),
        "lon": coalesce(lon, "lon", lit(DEFAULT_LON)),
        "altitude": coalesce(altitude, lit(DEFAULT_ALTITUDE)),
    }
    joined = df.join(catalog.select(*CATALOG.names), "station_id", "left")
    return joined.withColumns(attributes).drop(*DECLARED_COLUMNS)
