"""Test report queries on a small synthetic dataset against hand-calculated expected values.

Station B covers 23 June to 2 July 2026 (days 174 to 183), with two records for 1 July.
Station a covers days 170 to 175 and 179 to 182. The gold layer retains B's last five rows
(records 7 to 11) and a's last row (record 21): a has null precipitation on its first day and
null pressure on day 180.
"""

import pytest

from garoa.queries import climate, gold, models, reports, silver
from tests import builders
from tests.builders import api_body, at, day, reading, response, silver_rows
from tests.compare import tuples

HISTORY = silver_rows(
    [*range(174, 183), 182, 183],
    station_id="B",
    precip_mm=[0, 0, 5, 0, 0, 0, 0.5, 2, 0, 4, 0],
    temp_avg=[10] * 10 + [None],
) + silver_rows(
    [*range(170, 176), *range(179, 183)],
    station_id="a",
    precip_mm=[None] + [0] * 9,
    pressure_avg=[1010] * 7 + [None, 1010, 1010],
    temp_avg=16,
    wind_speed=None,
)


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    """Write the test tables to Parquet and return a function that runs a query on them.

    The function returns sorted row tuples, optionally limited to the given columns.
    """
    data_dir = tmp_path_factory.mktemp("worked")
    revisions = [
        reading(1, at(1), precip=9.0),
        reading(2, at(1), precip=2.0, radiation=1500.0),
    ]
    payload = api_body(
        [at(1), at(1, 1)], precipitation=[0.1, 0.2], wind_speed_10m=[3.6, 10.8]
    )
    tables = {
        "weather_daily": builders.history(spark, HISTORY),
        "stations": builders.catalog(spark),
        "hourly_readings": builders.feed(spark, [*revisions, reading(3, at(2), "X9")]),
        "api_responses": builders.responses(spark, [response(1, payload)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return lambda query, *columns: tuples(query(spark, str(data_dir)), *columns)


def test_station_coverage(result):
    assert result(reports.station_coverage) == [
        ("B", "Vila Alta / Sul", day(180), day(183), 5),
        ("a", "Vila Alta / Sul", day(182), day(182), 1),
    ]


def test_missing_report(result):
    assert result(reports.missing_report) == [
        ("precip_tomorrow", 2, 33.33, 1),
        ("temp_avg", 1, 16.67, 2),
        ("temp_avg_3d", 1, 16.67, 3),
        ("wind_speed", 1, 16.67, 4),
    ]


def test_quality_summary(result):
    assert dict(result(reports.quality_summary)) == {
        "linhas": "6",
        "colunas": "28",
        "estações": "2",
        "municípios": "1",
        "data inicial": "29/06/2026",
        "data final": "02/07/2026",
        "duplicidades station_id + date": "1",
        "valores ausentes totais": "5",
    }


def test_time_split(result):
    assert result(models.time_split) == [
        ("test", 4, 1, 2, day(182), day(183)),
        ("train", 2, 1, 1, day(180), day(181)),
    ]


def test_monthly_climate(result):
    assert result(climate.monthly_climate_sql) == [
        (4300101, "2026-06", 1, 2, 2.5, 1, 10.0, 10.0),
        (4300101, "2026-07", 2, 4, 4.0, 1, 12.0, 10.0),
    ]


def test_multi_source_silver(result):
    columns = (
        "source",
        "station_id",
        "codigo_ibge",
        "precip_mm",
        "wind_speed",
        "solar_radiation",
    )
    assert result(silver.multi_source_silver, *columns) == [
        ("api", "T001", 4300101, 0.3, 2.0, 0.0),
        ("station", "T001", 4300101, 2.0, 1.0, 1.5),
        ("station", "X9", 4300000, 0.0, 1.0, 0.0),
    ]


def test_gold_preview(result):
    assert result(
        gold.gold_preview, "position", "record_id", "precip_sum_7d", "dry_days"
    ) == [
        (1, 7, 5.5, 4.0),
        (2, 8, 7.5, 0.0),
        (3, 9, 7.5, 1.0),
        (4, 10, 6.5, 0.0),
        (5, 11, 6.5, 1.0),
    ]


def test_latest_observation(result):
    latest = result(gold.latest_observation, "station_id", "record_id", "dry_days")
    assert latest == [("B", 11, 1.0), ("a", 21, 9.0)]


def test_series_gaps(result):
    assert result(silver.series_gaps) == [("a", day(176), day(178), 3)]


def test_dry_spells(result):
    assert result(silver.dry_spells) == [
        ("B", 1, day(174), day(175), 2, False),
        ("B", 4, day(177), day(180), 4, False),
        ("B", 9, day(182), day(182), 1, False),
        ("B", 11, day(183), day(183), 1, True),
        ("a", 13, day(171), day(182), 9, True),
    ]


def test_gold_drop_audit(result):
    assert result(gold.gold_drop_audit) == [
        ("B", 11, 6, 0, 0, 5, 1),
        ("a", 10, 6, 1, 2, 1, 1),
    ]
