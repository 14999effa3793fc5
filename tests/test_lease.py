"""The writer lease serializes concurrent writes to a lake."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest

from garoa.cli import main
from garoa.plans import live, refresh
from garoa.sources import storage
from garoa.sources.lease import LeaseError, writer_lease
from tests.builders import (
    EXAMPLE_CATALOG,
    api_body,
    at,
    catalog,
    feed,
    reading,
    response,
    responses,
)
from tests.compare import tuples


def run_in_thread(func, *args):
    """Run ``func`` in a thread that holds none of the caller's leases and return its result."""
    with ThreadPoolExecutor(1) as pool:
        return pool.submit(func, *args).result()


def test_lease_is_mutually_exclusive(spark, tmp_path):
    holders = []
    holder_counts = []
    folder = str(tmp_path)

    def hold_lease(writer_id):
        with writer_lease(spark, folder, wait_seconds=60), writer_lease(spark, folder):
            holders.append(writer_id)
            time.sleep(0.05)
            holder_counts.append(len(holders))
            holders.remove(writer_id)

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(hold_lease, range(12)))
    assert holder_counts == [1] * 12 and not list(tmp_path.glob("draft-*"))


def test_lease_is_renewed_while_held_and_released_on_failure(spark, tmp_path):
    def acquire_lease():
        with writer_lease(spark, str(tmp_path)):
            return True

    with pytest.raises(InterruptedError), writer_lease(
        spark, str(tmp_path), term_seconds=2
    ):
        time.sleep(3)
        with pytest.raises(LeaseError, match=r"process \d+ on .* is writing"):
            run_in_thread(acquire_lease)
        raise InterruptedError
    assert run_in_thread(acquire_lease)


def test_lease_expires_after_writer_crash(spark, tmp_path):
    expiry = time.time() + 1
    storage.publish_manifest(
        spark, str(tmp_path), {"holder": "a process that died", "until": expiry}
    )
    with writer_lease(spark, str(tmp_path), wait_seconds=60):
        assert time.time() >= expiry


def test_write_is_rejected_after_lease_is_lost(spark, lake, tmp_path):
    table = live.live_readings(spark, lake)
    folder = str(tmp_path / "lease")
    with writer_lease(spark, folder, term_seconds=2):
        storage.publish_manifest(
            spark, folder, {"holder": "a rival", "until": time.time() + 60}
        )
        time.sleep(2)
        with pytest.raises(LeaseError, match="ran out"):
            table.upsert(feed(spark, [reading(1, at(1))]))
    assert (
        not table.is_loaded()
        and storage.read_latest_manifest(spark, folder)["holder"] == "a rival"
    )


def test_second_writer_fails_with_clear_error_when_wait_is_zero(spark, lake, capsys):
    readings = feed(spark, [reading(1, at(1))])
    no_wait_lake = replace(lake, wait_seconds=0)
    with lake.writing(spark):
        with pytest.raises(LeaseError):
            run_in_thread(refresh.fold_hours, catalog(spark), no_wait_lake, readings)
        command = [
            "build-lake",
            "--lake",
            lake.root,
            "--catalog",
            EXAMPLE_CATALOG,
            "--wait",
            "0",
        ]
        assert run_in_thread(main, command) == 1
    assert "is writing" in capsys.readouterr().err


def test_concurrent_feed_and_api_refreshes_lose_no_updates(spark, lake):
    responses_df = responses(
        spark, [response(1, api_body([at(1), at(2)]), station_id="T002")]
    )
    with ThreadPoolExecutor(2) as pool:
        futures = [
            pool.submit(
                refresh.fold_hours,
                catalog(spark),
                lake,
                feed(spark, [reading(1, at(1))]),
            ),
            pool.submit(refresh.refresh_with_api, responses_df, catalog(spark), lake),
        ]
    assert [future.exception() for future in futures] == [None, None]
    stored = tuples(live.live_silver(spark, lake).read(), "station_id", "source")
    assert stored == [("T001", "station"), ("T002", "api"), ("T002", "api")]
