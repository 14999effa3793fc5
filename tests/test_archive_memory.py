"""Tests for the batch size limits that bound Python worker memory during archive extraction."""

from garoa.plans.ingestion import ingest_archives
from garoa.schemas import ARCHIVES
from garoa.session import create_small_df
from garoa.sources import archives, bronze
from tests.builders import catalog, build_zip


def test_worker_output_batches_are_size_limited():
    files = ({"content": bytes(1 << 20)} for _ in range(20))
    batch_sizes = [
        len(batch) for batch in archives.to_record_batches(files, archives.EXTRACTED)
    ]
    assert sum(batch_sizes) == 20 and max(batch_sizes) <= 4


def test_worker_input_batches_are_size_limited(spark, lake, monkeypatch):
    batch_counts = []
    original_append = bronze.append_to_bronze

    def spy_append(extracted_df, path):
        df = spark.range(0, 20, 1, 1).selectExpr("repeat('x', 1048576 + int(id)) AS id")
        first_rows = df.mapInArrow(
            lambda batches: (batch[:1] for batch in batches), "id string"
        )
        batch_counts.append(first_rows.count())
        original_append(extracted_df, path)

    monkeypatch.setattr(bronze, "append_to_bronze", spy_append)
    archives_df = create_small_df(
        spark, [("a.zip", build_zip({"x_T001_": b"made up"}))], ARCHIVES
    )
    assert ingest_archives(archives_df, catalog(spark), lake).count() == 1
    assert batch_counts[0] >= 4
