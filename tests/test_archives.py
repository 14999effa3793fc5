"""Tests for ingesting ZIP archives into the bronze layer. All corrupt archives are synthetic."""

import hashlib
import random
import zipfile

import pytest
from pyspark.sql import DataFrameWriter

from garoa.operators import relational
from garoa.plans.ingestion import ingest_archives
from garoa.plans.lake import Lake
from garoa.queries import ingestion
from garoa.schemas import ARCHIVES
from garoa.session import create_small_df
from garoa.sources import archives, task_files
from garoa.sources import bronze as bronze_table
from garoa.sources.tables import read_table
from tests import by_hand
from tests.builders import catalog, build_zip
from tests.compare import exchanged_columns, records, tuples


@pytest.fixture
def lake(tmp_path) -> Lake:
    """Return a lake whose path contains characters that must be percent-encoded in URIs."""
    return Lake(str(tmp_path / "the lake 100%"))


def ingest(spark, lake, contents, station_filter="true"):
    stations_df = catalog(spark).filter(station_filter)
    return ingest_archives(
        create_small_df(spark, contents.items(), ARCHIVES), stations_df, lake
    )


def test_first_member_per_station_is_stored_unchanged(spark, lake):
    names = [
        "X_T0011_a.CSV",
        "X_t001_a.CSV",
        "T001_a.CSV",
        "X_T001_b.CSV",
        "X_T001_a.CSV",
    ]
    members = {name: name.encode() + b"\xe7" for name in names}
    bronze = ingest(spark, lake, {"y.zip": build_zip(members)})
    assert tuples(bronze, "member_name", "file_name", "content") == [
        ("X_T001_b.CSV", "T001_Vila_Alta___Sul_raw.csv", b"X_T001_b.CSV\xe7")
    ]


def test_member_can_match_multiple_stations(spark):
    content = build_zip(
        {"2026/": b"", "a_T002_x": b"1", "a_T002_T001_T002_x": b"22", "a_T001_y": b""}
    )
    members_df = archives.list_members(
        create_small_df(spark, [("y.zip", content)], ARCHIVES)
    )
    assert tuples(archives.member_inventory(members_df, catalog(spark))) == [
        ("y.zip", 1, "2026/", 0, "", False),
        ("y.zip", 2, "a_T002_x", 1, "T002", True),
        ("y.zip", 3, "a_T002_T001_T002_x", 2, "T001,T002", True),
        ("y.zip", 4, "a_T001_y", 0, "T001", False),
    ]


def test_unreadable_archives_are_rejected_without_failing_ingestion(
    spark, lake, caplog
):
    valid_zip = build_zip({"a_T001_x": b"payload"}, zipfile.ZIP_STORED)
    corrupt = {
        "cut.zip": valid_zip[:-30],
        "flipped.zip": valid_zip.replace(b"payload", b"pAyload"),
        "nothing.zip": b"",
        "page.zip": b"<html>busy</html>",
    }
    bronze = ingest(
        spark, lake, {"sound.zip": valid_zip, "empty.zip": build_zip({}), **corrupt}
    )
    assert tuples(bronze, "archive_name") == [("sound.zip",)]
    rejected_df = spark.read.parquet(lake.rejected("archives"))
    assert tuples(rejected_df, "archive_name") == [(name,) for name in corrupt]
    assert "Rejected archives: 4" in caplog.text


def test_rerun_is_idempotent_and_new_version_supersedes_old(spark, lake):
    initial = {
        "2025.zip": build_zip({"a_T001_x": b"old"}),
        "2026.zip": build_zip({"a_T001_x": b"jan"}),
    }
    ingest(spark, lake, initial)
    ingest(spark, lake, initial)
    assert spark.read.parquet(lake.bronze).filter("content IS NOT NULL").count() == 2

    for content in (b"jan+feb", b"jan"):
        bronze = ingest(spark, lake, {"2026.zip": build_zip({"a_T001_x": content})})
        stored = tuples(bronze, "archive_name", "content")
        assert stored == [("2025.zip", b"old"), ("2026.zip", content)]


def test_archive_is_reprocessed_only_for_newly_requested_station(spark, lake):
    contents = {
        "both.zip": build_zip({"a_T001_x": b"1", "a_T002_x": b"2"}),
        "one.zip": build_zip({"a_T001_x": b"1"}),
        "page.zip": b"<html>busy</html>",
    }
    for station_filter in ("station_id = 'T001'", "station_id = 'T001'", "true"):
        bronze = ingest(spark, lake, contents, station_filter)
    assert bronze.count() == 3
    processed_df = spark.read.parquet(lake.bronze).filter("station_id IS NULL")
    assert tuples(processed_df, "archive_name") == [
        ("both.zip",),
        *((name,) for name in contents),
    ]
    assert tuples(spark.read.parquet(lake.rejected("archives")), "archive_name") == [
        ("page.zip",)
    ]


def test_content_is_not_shuffled_when_broadcast_is_disabled(
    spark, lake, spark_settings, monkeypatch, capsys
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(relational, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(relational, "MAX_BROADCAST_HASHES", 0)
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path, **options):
        if path == lake.bronze:
            writer._df.explain()
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    for content in (b"jan", b"jan+feb"):
        bronze = ingest(
            spark,
            lake,
            {"2026.zip": build_zip({"a_T001_x": content, "a_T002_x": b"2"})},
        )
    assert tuples(bronze, "content") == [(b"2",), (b"jan+feb",)]
    plans = capsys.readouterr().out
    assert plans.count("MapInArrow") == 2 and "Exchange" not in plans


@pytest.fixture(params=["table", "folder"])
def deliver(request, spark, lake, tmp_path):
    """Return a function that ingests archives as table rows or as files in 100-byte splits."""

    def ingest_files(contents, station_filter="true"):
        folder = tmp_path / "down loads 100%"
        folder.mkdir(exist_ok=True)
        for name, content in contents.items():
            (folder / name).write_bytes(content)
        return ingest_archives(
            str(folder), catalog(spark).filter(station_filter), lake, range_bytes=100
        )

    return (
        ingest_files
        if request.param == "folder"
        else lambda *args: ingest(spark, lake, *args)
    )


def test_no_duplicate_writes_or_content_shuffle_on_read_when_broadcast_is_disabled(
    spark, lake, deliver, spark_settings, monkeypatch
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(relational, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(relational, "MAX_BROADCAST_HASHES", 0)
    monkeypatch.setattr(bronze_table, "VERSIONS_PER_PASS", 3)
    contents = {"2025.zip": build_zip({"a_T001_x": b"old", "a_T002_x": b"older"})}
    for payload, station_filter in (
        (b"jan", "station_id = 'T001'"),
        (b"jan+feb", "true"),
    ):
        contents["2026.zip"] = build_zip({"a_T001_x": payload, "a_T002_x": b"2"})
        bronze = deliver(contents, station_filter)
    current = [(b"2",), (b"jan+feb",), (b"old",), (b"older",)]
    assert tuples(bronze, "content") == current
    stored = spark.read.parquet(lake.bronze).filter("content IS NOT NULL")
    assert tuples(stored, "content") == sorted([*current, (b"jan",)])
    assert exchanged_columns(bronze) and "content" not in exchanged_columns(bronze)

    monkeypatch.setattr(task_files, "can_open", lambda uri: False)
    assert tuples(bronze_table.read_bronze(spark, lake.bronze)) == tuples(bronze)


def test_archive_with_corrupt_member_is_rejected_until_redownloaded(
    spark, lake, deliver
):
    members = {"a_T001_x": b"1" * 200, "notes": b"payload", "b_T001_T002_": b"2" * 200}
    valid_zip = build_zip(members, zipfile.ZIP_STORED)
    corrupt = {
        "cut.zip": valid_zip[:-30],
        "y.zip": valid_zip.replace(b"payload", b"pAyload"),
    }
    assert deliver({**corrupt, "empty.zip": build_zip({})}).isEmpty()
    assert tuples(spark.read.parquet(lake.rejected("archives")), "archive_name") == [
        *zip(corrupt)
    ]
    bronze = deliver({"y.zip": valid_zip})
    assert tuples(bronze, "station_id", "content") == [
        ("T001", b"1" * 200),
        ("T002", b"2" * 200),
    ]
    assert tuples(spark.read.parquet(lake.rejected("archives")), "archive_name") == [
        ("cut.zip",)
    ]


def test_archive_over_2gb_is_split_across_tasks(spark, lake, tmp_path):
    contents = {
        station_id: random.Random(station_id).randbytes(3000)
        for station_id in ("T001", "T002")
    }
    with zipfile.ZipFile(tmp_path / "huge.zip", "w") as archive:
        for station_id, content in contents.items():
            # Leave a hole before each member to get a large sparse file that uses little disk.
            archive.start_dir += 3 << 29
            archive.writestr(f"a_{station_id}_x", content)
    assert (tmp_path / "huge.zip").stat().st_size > 3 << 30
    bronze = ingest_archives(
        str(tmp_path / "huge.zip"), catalog(spark), lake, range_bytes=2000
    )
    assert dict(tuples(bronze, "station_id", "content")) == contents
    assert (
        bronze_table.stored_versions(spark, lake.bronze)
        .select("part")
        .distinct()
        .count()
        == 2
    )


def test_multi_pass_extraction_with_small_buffer_matches_single_pass(
    spark, monkeypatch
):
    content = build_zip({"a_T001_x": b"1" * 50, "a_T002_x": b"2" * 50})
    archives_df = create_small_df(spark, [("y.zip", content)], ARCHIVES)
    (single_pass,) = map(
        tuples, archives.extract_in_passes(archives_df, catalog(spark))
    )
    monkeypatch.setattr(archives, "_HELD_BYTES", 10)
    first, second = archives.extract_in_passes(
        archives_df, catalog(spark), stations_per_pass=1
    )
    assert tuples(first.union(second)) == single_pass and len(single_pass) == 3


def test_ingestion_queries_match_reference_implementation(
    spark, data_dir, lake, tmp_path
):
    stations = records(read_table(spark, data_dir, "stations"))
    expected_inventory, expected_bronze = [], []
    for archive in records(read_table(spark, data_dir, "station_archives")):
        (tmp_path / archive["archive_name"]).write_bytes(archive["content"])
        seen_ids = set()
        for position, (name, content) in enumerate(
            by_hand.zip_members(archive["content"]), 1
        ):
            matched = {
                s["station_id"]: s for s in stations if f"_{s['station_id']}_" in name
            }
            new_ids = matched.keys() - seen_ids
            seen_ids |= new_ids
            station_ids = ",".join(sorted(matched))
            entry = (position, name, len(content), station_ids, bool(new_ids))
            expected_inventory.append((archive["archive_name"], *entry))
            for station_id in new_ids:
                municipality = matched[station_id]["municipio"].translate(
                    str.maketrans(" /", "__")
                )
                checksum = hashlib.sha256(content).hexdigest()
                file_metadata = (
                    f"{station_id}_{municipality}_raw.csv",
                    len(content),
                    checksum,
                )
                expected_bronze.append(
                    (archive["archive_name"], station_id, name, *file_metadata)
                )
    assert tuples(ingestion.archive_inventory(spark, data_dir)) == sorted(
        expected_inventory
    )
    assert tuples(ingestion.archive_to_bronze(spark, data_dir)) == sorted(
        expected_bronze
    )
    range_read_df = ingest_archives(
        str(tmp_path), read_table(spark, data_dir, "stations"), lake, 50_000
    )
    assert tuples(range_read_df.drop("content")) == sorted(expected_bronze)
