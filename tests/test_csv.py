"""Tests for decimal-comma CSV, crop files and the Parquet fallback. Corrupt input is synthetic."""

import csv
import logging
from pathlib import Path

import pytest

from garoa.plans.ingestion import load_crops
from garoa.queries import ingestion
from garoa.schemas import (
    CATALOG,
    CROPS,
    DATE,
    DOUBLE,
    LONG,
    SILVER_HISTORY,
    TEXT,
    build_schema,
)
from garoa.session import create_small_df
from garoa.sources import crop_files, locale_csv
from garoa.sources.catalog import read_catalog
from garoa.sources.tables import read_table
from tests.builders import (
    EXAMPLE_CATALOG,
    CATALOG_ROWS,
    catalog,
    day,
    files,
    history,
    messy_silver_rows,
)
from tests.compare import tuples

SAMPLE = build_schema(id=LONG, name=TEXT, value=DOUBLE, date=DATE)
EDGE_CASE_ROWS = [
    (1, " São José, 1.º ", 0.1 + 0.2, day(1)),
    (2, 'a;"b"', -3.7e-17, None),
    (3, "", 1e21, day(2)),
    (4, None, None, day(3)),
    (5, "N/A \\", 5e-324, day(4)),
]
MULTILINE_ROWS = [(6, "two\nlines", 1.0, None), (7, 'a "b"\r\n\nc\r', 2.0, None)]


def test_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    path = str(tmp_path / "export")
    rows = EDGE_CASE_ROWS + MULTILINE_ROWS
    for batch in (rows[:2], rows):
        locale_csv.write_locale_csv(create_small_df(spark, batch, SAMPLE), path)
    assert tuples(locale_csv.read_locale_csv(spark, path, SAMPLE)) == rows
    parts = list(Path(path).glob("*.csv"))
    assert parts and all(
        part.read_bytes().startswith(b"id;name;value;date\n") for part in parts
    )


@pytest.mark.parametrize("with_line_breaks", [False, True])
def test_quotes_text_only_when_required(spark, tmp_path, with_line_breaks):
    rows = EDGE_CASE_ROWS[:4] + MULTILINE_ROWS * with_line_breaks
    locale_csv.write_locale_csv(
        create_small_df(spark, rows, SAMPLE), str(tmp_path / "export")
    )
    lines = locale_csv.read_data_lines(spark, str(tmp_path / "export"), SAMPLE.names)
    expected = [
        "1; São José, 1.º ;0,30000000000000004;2026-01-01",
        '2;"a;""b""";-3,7E-17;',
        '3;"";1,0E21;2026-01-02',
        "4;;;2026-01-03",
        '6;"two\nlines";1,0;',
        '7;"a ""b""\r\n\nc\r";2,0;',
    ]
    assert [line for (line,) in tuples(lines)] == expected[: len(rows)]


def test_daily_export_preserves_precision_for_stdlib_csv_reader(spark, data_dir):
    exported = tuples(ingestion.write_locale_csv(spark, data_dir))
    stored = tuples(read_table(spark, data_dir, "weather_daily"))
    for (record_id, line), row in zip(exported, stored, strict=True):
        assert record_id == row[0]
        for field, value in zip(
            next(csv.reader([line], delimiter=";")), row, strict=True
        ):
            if isinstance(value, float):
                assert "." not in field and float(field.replace(",", ".")) == value
            else:
                assert field == ("" if value is None else str(value))


def test_missing_export_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        locale_csv.read_locale_csv(spark, str(tmp_path / "absent"), SAMPLE)


def test_columns_are_resolved_by_header_per_file(spark):
    contents = {
        "a": 'value;extra;name;id\r\n"1,5";x;"a;""b""";7\r\n\r\nNaN;x;"";-7\r\n1e999',
        "b": "date;id\n 2026-01-02 ; 8 ;surplus\n2026/01/02;8,0\n",
        "c": "id\n",
        "d": "",
    }
    assert tuples(locale_csv.parse_locale_files(files(spark, contents), SAMPLE)) == [
        ("a", 2, 7, 'a;"b"', 1.5, None),
        ("a", 4, None, None, None, None),
        ("a", 5, None, None, None, None),
        ("b", 2, 8, None, None, day(2)),
        ("b", 3, None, None, None, None),
    ]


CROP_FILES = {
    "comma": 'year,crop,codigo_ibge,yield_kg_ha,production_t\n2025,"aveia, grão",1,"2,5",3.5\n',
    "empty": "",
    "shouting": "CROP|year |codigo_ibge|production_t\na\n\nb",
    "tab": (
        "\N{BYTE ORDER MARK}codigo_ibge\tyear\tcrop\tproduction_t\tyield_kg_ha\r\n"
        "2\t-\tsoja \t...\r\n"
    ),
    "tie": "a,b|c",
}


def test_crop_file_check_detects_delimiters_and_missing_columns(spark):
    required_columns = "codigo_ibge,crop,production_t,year,yield_kg_ha"
    assert tuples(crop_files.check_crop_files(files(spark, CROP_FILES))) == [
        ("comma", ",", "", True, 1),
        ("empty", ";", required_columns, False, 0),
        ("shouting", "|", "crop,year,yield_kg_ha", False, 2),
        ("tab", "\t", "", True, 1),
        ("tie", "|", required_columns, False, 0),
    ]


def test_loads_crops_from_first_existing_path(spark, lake, tmp_path):
    crops_dir = tmp_path / "crops"
    crops_dir.mkdir()
    for name in ("comma", "shouting", "tab"):
        (crops_dir / name).write_bytes(CROP_FILES[name].encode())
    crops = load_crops(spark, [str(tmp_path / "absent"), str(crops_dir)], lake)
    assert tuples(crops) == [
        ("comma", 2, 1, None, 2025, "aveia, grão", None, None, 3.5, 2.5),
        ("tab", 2, 2, None, None, "soja ", None, None, None, None),
    ]
    rejected = spark.read.parquet(lake.rejected("crop_files"))
    assert tuples(rejected) == [("shouting", "crop,year,yield_kg_ha")]


def test_crops_are_optional(spark, lake, tmp_path):
    crops = load_crops(spark, [str(tmp_path / "absent")], lake)
    assert crops.isEmpty() and crops.columns == ["file_name", "line_no", *CROPS.names]


def test_reads_catalog_from_parquet_csv_and_example_file(spark, lake):
    lake.silver.write(catalog(spark).select(CATALOG.names[::-1]))
    assert tuples(read_catalog(spark, lake.silver.parquet)) == CATALOG_ROWS
    assert tuples(read_catalog(spark, lake.silver.csv)) == CATALOG_ROWS
    assert (
        read_catalog(spark, EXAMPLE_CATALOG).filter("codigo_ibge > 4300000").count()
        == 10
    )


def cut_off(content):
    return content[: len(content) // 2]


def garble_pages(content):
    return content[:4] + b"\xff" * 200 + content[204:]


@pytest.mark.parametrize("damage", [None, cut_off, garble_pages])
def test_corrupt_parquet_falls_back_to_csv_with_warning(spark, lake, caplog, damage):
    silver = history(spark, messy_silver_rows(1, {"A": 40})).coalesce(2)
    lake.silver.write(silver)
    if damage:
        part = max(Path(lake.silver.parquet).glob("*.parquet"))
        part.with_name("part-99999.parquet").write_bytes(damage(part.read_bytes()))
    with caplog.at_level(logging.WARNING, "garoa"):
        loaded, source = lake.silver.read_with_fallback(spark, SILVER_HISTORY)
    assert source == ("csv" if damage else "parquet")
    assert ("Cannot read" in caplog.text) == bool(damage)
    assert loaded.dtypes == silver.dtypes and tuples(loaded) == tuples(silver)


def test_fallback_requires_at_least_one_readable_copy(spark, lake):
    with pytest.raises(FileNotFoundError, match="no readable copy"):
        lake.silver.read_with_fallback(spark, CATALOG)
    locale_csv.write_locale_csv(catalog(spark), lake.silver.csv)
    assert lake.silver.read_with_fallback(spark, CATALOG)[1] == "csv"
