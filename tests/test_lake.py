"""End-to-end lake builds and publishing of the gold table."""

import os
from collections import defaultdict
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from garoa.models.preparation import HOLDOUT_START
from garoa.operators.features import build_gold
from garoa.plans import layers, publishing
from garoa.plans.lake import Lake
from garoa.queries import gold as gold_queries
from garoa.queries import ingestion
from garoa.queries.gold_sql import SILVER_WITH_API_SQL
from garoa.queries.ingestion_sql import HOURLY_PARSE_SQL, READ_LOCALE_CSV_SQL
from garoa.queries.models import lake_update_and_serve
from garoa.queries.silver_sql import BRONZE_TO_SILVER_SQL
from garoa.schemas import HOURLY_MEASURES, LABEL, LINEAGE, PUBLISHED_GOLD, SILVER
from garoa.session import materialize
from garoa.sources.bronze import read_bronze
from garoa.sources.locale_csv import read_locale_csv, write_locale_csv
from garoa.sources.tables import read_table
from tests import by_hand
from tests.builders import (
    catalog,
    day,
    history,
    daily_data_lines,
    silver_rows,
    station_file,
    build_zip,
)
from tests.compare import assert_same_rows, exchanged_columns, records, run_sql, tuples


@pytest.fixture
def archives(tmp_path):
    """Two yearly archives with five days each, on either side of the year boundary."""
    folder = tmp_path / "downloads"
    folder.mkdir()
    for name, days in {"2025.zip": range(-4, 1), "2026.zip": range(1, 6)}.items():
        members = {
            "x_T001_.CSV": station_file(daily_data_lines(days)),
            "x_T002_.CSV": b"too short",
        }
        (folder / name).write_bytes(build_zip(members))
    return str(folder)


def test_build_spans_years_and_is_idempotent_with_or_without_archives(
    spark, lake, archives
):
    for source in (archives, archives, f"{archives}/absent.zip"):
        row_counts = layers.build_lake(spark, lake, catalog(spark), archives=source)
        assert dict(tuples(row_counts)) == {"bronze": 4, "silver": 10, "gold": 4}
    gold = lake.gold.read(spark)
    assert tuples(gold, "date", "dry_days") == [(day(n), n + 5) for n in range(2, 6)]
    assert_same_rows(read_locale_csv(spark, lake.gold.csv, gold.schema), gold)


def test_build_from_raw_files_ignores_previous_run_output(spark, lake, tmp_path):
    layers.write_gold(lake.silver.write(history(spark, silver_rows(range(30)))), lake)
    folder = tmp_path / "bronze"
    folder.mkdir()
    for name in ("T001_a.csv", "T001_b.txt"):
        (folder / name).write_bytes(station_file())
    row_counts = layers.build_lake(spark, lake, catalog(spark), bronze=str(folder))
    assert dict(tuples(row_counts)) == {"bronze": 1, "silver": 2, "gold": 0}


def test_build_requires_archives_or_bronze(spark, lake, tmp_path):
    with pytest.raises(FileNotFoundError, match="bronze"):
        layers.build_lake(
            spark, lake, catalog(spark), archives=str(tmp_path / "absent.zip")
        )


def test_write_failure_fails_the_job(spark, tmp_path):
    (tmp_path / "occupied").write_text("a file, not a folder")
    with pytest.raises(Py4JJavaError):
        layers.write_gold(
            history(spark, silver_rows(range(9))), Lake(str(tmp_path / "occupied"))
        )


def test_rebuilds_gold_from_silver_csv(spark, lake):
    silver = history(
        spark, silver_rows([*range(9), 8], precip_mm=list(map(float, range(10))))
    )
    write_locale_csv(silver, lake.silver.csv)
    assert_same_rows(layers.rebuild_gold(spark, lake), by_hand.gold(records(silver)))


def test_rebuild_gold_rejects_stale_csv_after_failed_write(spark, lake):
    silver = history(spark, silver_rows(range(9))).repartition(2)
    lake.silver.write(silver)
    with pytest.raises(PySparkException, match="disk full"):
        lake.silver.write(
            silver.selectExpr("*", "int(raise_error('disk full')) AS broken")
        )
    with pytest.raises(FileNotFoundError, match="out of date"):
        layers.rebuild_gold(spark, lake)


def test_quality_gate_aggregates_across_files_and_excludes_failing_stations(
    spark, lake, tmp_path
):
    def build_file(code, valid_days, null_days):
        lines = daily_data_lines(valid_days, rain="2,0") + [
            f"{day(n)};1300;;;;;;;;;" for n in null_days
        ]
        return station_file([*lines, "no date;;;"], preamble={"CODIGO (WMO)": code})

    folder = tmp_path / "downloads"
    folder.mkdir()
    members = {
        f"x_{code}_": build_file(code, range(1, 15), range(1, 7))
        for code in ("T001", "T002")
    }
    (folder / "a.zip").write_bytes(build_zip(members))
    (folder / "b.zip").write_bytes(build_zip({"x_T002_": build_file("T002", [], [20])}))
    layers.build_lake(spark, lake, catalog(spark), str(folder))

    assert tuples(
        layers.build_gated_lake(spark, lake, catalog(spark), str(folder))
    ) == [
        ("T001", 160, 48, 0.3, True, 14, 8, 7),
        ("T002", 168, 56, 1 / 3, False, 0, 0, 0),
    ]
    assert tuples(spark.read.parquet(lake.rejected("stations"))) == [
        ("T002", 168, 56, 1 / 3)
    ]
    assert (
        read_locale_csv(spark, lake.silver.csv, lake.silver.read(spark).schema).count()
        == 14
    )
    assert read_bronze(spark, lake.bronze).count() == 3


@pytest.fixture(scope="module")
def archived_files(spark, data_dir):
    """Station files extracted by the reference code, with the archive name in each file name."""
    contents = dict(tuples(read_table(spark, data_dir, "station_archives")))
    files = [
        {
            "file_name": f"{row['file_name']}|{row['archive_name']}|.csv",
            "content": dict(by_hand.zip_members(contents[row["archive_name"]]))[
                row["member_name"]
            ],
        }
        for row in records(ingestion.archive_to_bronze(spark, data_dir))
    ]
    return pa.Table.from_pylist(files)


@pytest.fixture(scope="module")
def archived_days(data_dir, archived_files):
    silver = []
    for row in records(
        run_sql(BRONZE_TO_SILVER_SQL, data_dir, station_files=archived_files)
    ):
        file_name, archive_name, _ = row.pop("file_name").rsplit("|", 2)
        silver.append({"archive_name": archive_name, "file_name": file_name, **row})
    return silver


def test_gold_from_archives_matches_reference(spark, data_dir, archived_days):
    expected = by_hand.gold(archived_days, ["archive_name", "file_name"])
    assert expected
    assert_same_rows(gold_queries.lake_build_from_archives(spark, data_dir), expected)


def test_quality_gated_build_matches_reference(
    spark, data_dir, archived_files, archived_days
):
    hourly_rows = records(
        run_sql(HOURLY_PARSE_SQL, data_dir, station_files=archived_files)
    )
    values_by_station = defaultdict(list)
    for reading in hourly_rows:
        values_by_station[reading["station_id"]] += [
            reading[name] for name in HOURLY_MEASURES
        ]
    expected = []
    for station, values in values_by_station.items():
        total, missing = len(values), values.count(None)
        passes_gate = 10 * missing <= 3 * total
        silver = [
            row for row in archived_days if passes_gate and row["station_id"] == station
        ]
        labels = [
            row[LABEL] for row in by_hand.gold(silver, ["archive_name", "file_name"])
        ]
        row_counts = len(silver), len(labels), sum(labels)
        expected.append(
            (station, total, missing, missing / total, passes_gate, *row_counts)
        )
    assert tuples(gold_queries.quality_gated_lake_build(spark, data_dir)) == sorted(
        expected
    )


@pytest.fixture(scope="module")
def backfilled_days(spark, data_dir, archived_days):
    sources_by_ascending_priority = {
        "export": (
            records(run_sql(READ_LOCALE_CSV_SQL, data_dir)),
            "file_name",
            "line_no",
        ),
        "file": (records(run_sql(BRONZE_TO_SILVER_SQL, data_dir)), "file_name"),
        "archive": (archived_days, "archive_name", "file_name"),
        "history": (records(read_table(spark, data_dir, "weather_daily")), "record_id"),
    }
    return {
        (row["station_id"], row["date"]): {
            **{n: row[n] for n in SILVER.names},
            "source": source,
        }
        for source, (rows, *sort_keys) in sources_by_ascending_priority.items()
        for row in sorted(rows, key=itemgetter(*sort_keys))
        if row["station_id"] is not None and row["date"]
    }


def test_backfilled_gold_matches_reference_source_merge(
    spark, data_dir, backfilled_days
):
    expected = by_hand.gold(list(backfilled_days.values()), [])
    assert {row["source"] for row in expected} == {
        "export",
        "file",
        "archive",
        "history",
    }
    result = gold_queries.lake_history_backfill(spark, data_dir)
    assert_same_rows(result.select(*expected[0]), expected)


def test_served_rows_match_refresh_upserted_into_backfill(
    spark, data_dir, backfilled_days
):
    refreshed = records(run_sql(SILVER_WITH_API_SQL, data_dir))
    silver = backfilled_days | {
        (row["station_id"], row["date"]): row for row in refreshed
    }
    rows_by_station = defaultdict(list)
    for row in by_hand.gold(list(silver.values()), []):
        rows_by_station[row["station_id"]].append(row)
    expected = []
    for station, rows in rows_by_station.items():
        latest = max(rows, key=itemgetter("date"))
        n_train = sum(row["date"] < HOLDOUT_START for row in rows)
        counts = {
            "published_rows": len(rows),
            "train_rows": n_train,
            "test_rows": len(rows) - n_train,
        }
        precip = sum(row["precip_mm"] for row in rows)
        latest_values = {name: latest[name] for name in ("date", "source", "dry_days")}
        expected.append(
            {
                "station_id": station,
                "precip_total_mm": precip,
                **counts,
                **latest_values,
            }
        )
    served = lake_update_and_serve(spark, data_dir)
    assert_same_rows(served.select(*expected[0]), expected)
    assert all(
        pred == (prob >= 0.3)
        for prob, pred in tuples(served, "probability", "will_rain")
    )


def test_republish_replaces_rows_and_drop_keeps_data_files(spark, lake):
    gold = build_gold(history(spark, silver_rows(range(1, 10))), ["record_id"])
    other_lake = Lake(os.path.relpath(f"{lake.root} it's elsewhere"))
    for df, target_lake in (
        (gold.limit(1), other_lake),
        (gold.limit(2), other_lake),
        (gold, lake),
    ):
        name = publishing.publish_gold(
            df.select(sorted(gold.columns)), target_lake, "republished"
        )
        assert spark.table(name).count() == df.count()
    assert spark.table(name).schema == PUBLISHED_GOLD
    published = tuples(spark.table(name), "date", "dry_days")
    assert published == [(f"2026-01-0{n}", n) for n in (7, 8, 9)]

    spark.sql("DROP NAMESPACE republished CASCADE")
    assert list(Path(lake.published, name).glob("*/*.snappy.parquet"))


def test_publish_preserves_rows_on_failure_and_supports_rollback(spark, lake):
    gold = build_gold(history(spark, silver_rows(range(1, 12))), ["record_id"])
    name = publishing.publish_gold(gold.limit(1), lake, "switched")
    with pytest.raises(FileNotFoundError, match="no earlier publication"):
        publishing.rollback_publication(spark, lake, "switched")
    for count in (2, 3, 4):
        in_flight_df = spark.table(name).select("date")
        publishing.publish_gold(gold.limit(count), lake, "switched")
        assert (in_flight_df.count(), spark.table(name).count()) == (count - 1, count)

    failing_df = gold.withColumn("lat", raise_error(lit("disk full")).cast("double"))
    with pytest.raises(PySparkException, match="disk full"):
        publishing.publish_gold(failing_df, lake, "switched")
    assert spark.table(name).count() == 4
    assert (
        spark.table(publishing.rollback_publication(spark, lake, "switched")).count()
        == 3
    )
    assert len(list(Path(lake.published, name).glob("v*"))) == 3


def test_gold_from_stored_silver_requires_no_shuffle(spark, data_dir, lake):
    sources = (
        read_table(spark, data_dir, name) for name in ("station_files", "stations")
    )
    written_df = layers.write_silver(*sources, lake)
    expected = records(build_gold(lake.silver.read(spark), ["file_name"]))
    assert not exchanged_columns(build_gold(written_df, ["file_name"]))

    lake.silver.write_parquet(materialize(written_df), buckets=5)
    reloaded_df, _ = lake.silver.read_with_fallback(
        spark.newSession(), SILVER, optional=LINEAGE
    )
    gold = build_gold(reloaded_df, ["file_name"])
    assert not exchanged_columns(gold) and len(reloaded_df.inputFiles()) == 5
    assert_same_rows(gold, expected)
    assert not [
        table for table in spark.catalog.listTables() if table.name.startswith("garoa_")
    ]

    unbucketed_df = lake.silver.write_parquet(materialize(lake.silver.read(spark)))
    assert_same_rows(build_gold(unbucketed_df, ["file_name"]), expected)


def test_publish_does_not_overwrite_managed_table_with_same_name(spark, lake):
    spark.sql("CREATE NAMESPACE taken")
    spark.range(3).write.saveAsTable(f"taken.{publishing.TABLE}")
    with pytest.raises(ValueError, match="not an external table"):
        publishing.publish_gold(build_gold(history(spark, [])), lake, "taken")
    assert spark.table(f"taken.{publishing.TABLE}").count() == 3
