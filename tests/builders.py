"""Builders for small test inputs. All stations, places and values here are synthetic."""

import io
import json
import random
import zipfile
from datetime import date, datetime, timedelta
from pathlib import Path

from garoa import schemas
from garoa.session import create_small_df
from garoa.sources.weather_api import VARIABLES

# The only real catalog, which the repository ships as an example.
EXAMPLE_CATALOG = str(Path(__file__).parents[1] / "examples" / "southern_stations.csv")
CATALOG_ROWS = [
    ("T001", 4300101, "Vila Alta / Sul", -31.5, -52.5),
    ("T002", 4300202, "Campo Novo", -32.0, -53.0),
]
PREAMBLE = {
    "REGIAO": "S",
    "UF": "RS",
    "ESTACAO": "VILA ALTA",
    "CODIGO (WMO)": "T001",
    "LATITUDE": "-31,75",
    "LONGITUDE": "-52,25",
    "ALTITUDE": "13,5",
    "FUNDACAO": "01/01/20",
}
HEADER = (
    "Data;Hora;PRECIPITAÇÃO (mm);PRESSAO ATMOSFERICA (mB);RADIACAO (kJ/m²);TEMPERATURA DO AR (°C);"
    "TEMPERATURA MÁXIMA (°C);TEMPERATURA MÍNIMA (°C);UMIDADE RELATIVA (%);VENTO, VELOCIDADE (m/s);"
)
DATA_LINES = (
    "2026/01/01;0000;,4;1010,0;-9999;20,0;21,0;19,0;80;2,0;",
    "2026/01/01;1200;0,6;1012,0;1250,0;24,0;25,5;23,0;60;4,0;",
    "2026/01/02;0000;-9999;;-9999;-9999;;;;;",
)
_DEFAULT_SILVER_ROW = {
    **dict.fromkeys(schemas.DAILY_MEASURES, 10.0),
    **{"station_id": "T001", "codigo_ibge": 4300101, "municipio": "Vila Alta / Sul"},
    **{
        "lat": -31.5,
        "lon": -52.5,
        "altitude": 50.0,
        "precip_mm": 0.0,
        "pressure_avg": 1010.0,
    },
}


def table(spark, schema, rows):
    """Build a DataFrame from dictionaries, filling missing columns with null."""
    return create_small_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def catalog(spark):
    return create_small_df(spark, CATALOG_ROWS, schemas.CATALOG)


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 2026-01-01."""
    return date(2026, 1, 1) + timedelta(day_number - 1)


def at(day_number: int, hour: float = 0) -> datetime:
    return datetime(2026, 1, 1) + timedelta(day_number - 1, hours=hour)


def station_file(lines=DATA_LINES, header=HEADER, newline="\n", preamble=None) -> bytes:
    """Build a station file. A ``None`` in ``preamble`` replaces that line with a placeholder."""
    entries = {**PREAMBLE, **(preamble or {})}.items()
    preamble_lines = [
        "sem registro" if value is None else f"{key}:;{value}" for key, value in entries
    ]
    return "".join(line + newline for line in (*preamble_lines, header, *lines)).encode(
        "latin-1"
    )


def daily_data_lines(days, rain="0,0") -> list[str]:
    """Build one data line per day number."""
    return [f"{day(n)};1200;{rain};{1000 + n},0;900;20;21;19;70;2;" for n in days]


def files(spark, contents: dict):
    is_binary = all(isinstance(content, bytes) for content in contents.values())
    schema = schemas.RAW_FILES if is_binary else schemas.TEXT_FILES
    return create_small_df(spark, contents.items(), schema)


def build_zip(members: dict[str, bytes], compression=zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def silver_rows(days, **columns) -> list[dict]:
    """Build a silver row per day number. Each column takes a scalar or a list of daily values."""

    def get_value(override, index):
        return override[index] if isinstance(override, list) else override

    return [
        {
            **_DEFAULT_SILVER_ROW,
            "date": day(day_number),
            **{k: get_value(v, index) for k, v in columns.items()},
        }
        for index, day_number in enumerate(days)
    ]


def history(spark, rows):
    """Build a silver history whose load order is the order of ``rows``."""
    rows_with_ids = [
        {"record_id": index, **row} for index, row in enumerate(rows, start=1)
    ]
    return table(spark, schemas.SILVER_HISTORY, rows_with_ids)


def messy_silver_rows(seed: int, sizes: dict[str, int], span: int = 60) -> list[dict]:
    """Generate shuffled time series with gaps, duplicate dates, nulls and long dry spells."""
    rng = random.Random(seed)
    rows = []
    for station, size in sizes.items():
        rows += silver_rows(
            [rng.randint(1, span) for _ in range(size)],
            station_id=station,
            precip_mm=rng.choices([0.0, 0.4, 1.0, 7.3, None], [30, 8, 2, 2, 1], k=size),
            pressure_avg=rng.choices(
                [1004.5, 1010.25, 1013.0, None], [8, 8, 8, 1], k=size
            ),
            temp_avg=rng.choices([18.1, 22.7, None], [8, 8, 1], k=size),
        )
    rng.shuffle(rows)
    return rows


def synthetic_gold(spark):
    """Generate random gold rows where rain follows a pressure drop over 2 hPa (5% label noise)."""
    rng = random.Random(42)
    rows = []
    for index in range(1800):
        row = {name: rng.gauss(0, 4) for name in schemas.FEATURES}
        will_rain = (row["pressure_change_24h"] < -2) != (rng.random() < 0.05)
        row["temp_avg"] = None if index % 9 == 0 else row["temp_avg"]
        station_day = {"station_id": f"S{index % 10}", "date": day(1 + index // 10)}
        rows.append(
            {"record_id": index, **station_day, **row, schemas.LABEL: int(will_rain)}
        )
    return table(
        spark, schemas.build_schema(schemas.SILVER_HISTORY, schemas.DERIVED), rows
    )


def reading(reading_id, ts, station_id="T001", received_at=None, **measures) -> dict:
    """Build a feed row with defaults for all eight measures, overridden by ``measures``."""
    return {
        **dict.fromkeys(schemas.HOURLY_MEASURES, 1.0),
        **{"reading_id": reading_id, "station_id": station_id, "ts": ts, "precip": 0.0},
        "received_at": received_at or ts or at(1),
        **measures,
    }


def feed(spark, rows):
    return table(spark, schemas.READINGS, rows)


def api_body(times, **values) -> str:
    """Build an API response body for ``times``. Variables not in ``values`` default to 1.0."""
    hourly = {"time": [f"{time:%Y-%m-%dT%H:%M}" for time in times]}
    defaults = {name: [1.0] * len(times) for name in VARIABLES}
    return json.dumps({"hourly": hourly | defaults | values})


def response(response_id, body, status=200, fetched_at=None, **columns) -> dict:
    return {
        **{
            "response_id": response_id,
            "station_id": "T001",
            "lat": -31.5,
            "lon": -52.5,
        },
        **{"start_date": day(1), "end_date": day(1), "fetched_at": fetched_at or at(9)},
        **{"http_status": status, "body": body, **columns},
    }


def responses(spark, rows):
    return table(spark, schemas.API_RESPONSES, rows)
