"""A single-writer lock for processes that share only a file system.

A lease is a folder of versioned manifests. A writer acquires it by publishing the next version,
which only one competing writer can do. The holder renews it in the background, so the lease of a
crashed process expires automatically. Clock skew must be well below the lease TTL.
"""

import logging
import os
import socket
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from garoa.sources import storage

logger = logging.getLogger(__name__)

LEASE_TTL_SECONDS = 300.0
_MAX_POLL_SECONDS = 2.0

_held: ContextVar[tuple["_Lease", ...]] = ContextVar("held", default=())


class LeaseError(RuntimeError):
    """The lease is held by another writer or has expired."""


@contextmanager
def writer_lease(
    spark: SparkSession,
    folder: str,
    wait_seconds: float = 0,
    term_seconds: float = LEASE_TTL_SECONDS,
) -> Iterator[None]:
    """Hold the lease in ``folder`` for the duration of the block. Reentrant within a thread.

    Raises :class:`LeaseError`, naming the holder, if it is not acquired within ``wait_seconds``.
    """
    if any(lease.folder == folder for lease in _held.get()):
        yield
        return
    lease = _Lease(spark, folder, term_seconds)
    lease.take(wait_seconds)
    stop_event = threading.Event()
    token = _held.set((*_held.get(), lease))
    renewal_thread = threading.Thread(
        target=lease.renew_until, args=[stop_event], daemon=True
    )
    renewal_thread.start()
    try:
        yield
    finally:
        _held.reset(token)
        stop_event.set()
        renewal_thread.join()
        lease.extend_to(0)


def check_leases() -> None:
    """Raise :class:`LeaseError` if any of this thread's leases expired, e.g. in a long pause."""
    for lease in _held.get():
        if time.time() >= lease.until:
            raise LeaseError(
                f"the lease in {lease.folder} ran out, so nothing more is written"
            )


class _Lease:
    def __init__(self, spark: SparkSession, folder: str, term_seconds: float) -> None:
        self._spark = spark
        self.folder = folder
        self._term = term_seconds
        self._holder = f"process {os.getpid()} on {socket.gethostname()}"
        self._number, self.until = 0, 0.0

    def take(self, wait_seconds: float) -> None:
        deadline = time.monotonic() + wait_seconds
        backoff = 0.1
        while True:
            self._number, manifest = storage.read_latest_manifest_with_version(
                self._spark, self.folder
            )
            if manifest is None or manifest["until"] <= time.time():
                if self.extend_to(time.time() + self._term):
                    return
            elif time.monotonic() >= deadline:
                raise LeaseError(
                    f"{manifest['holder']} is writing, under the lease in {self.folder}"
                )
            else:
                if backoff < 0.2:
                    logger.info("Waiting for %s to finish writing", manifest["holder"])
                time.sleep(backoff)
                backoff = min(2 * backoff, _MAX_POLL_SECONDS)

    def extend_to(self, expires_at: float) -> bool:
        """Try to set the lease's expiry time. Return False if another writer published first."""
        manifest = {"holder": self._holder, "until": expires_at}
        try:
            storage.publish_manifest(
                self._spark, self.folder, manifest, after=self._number
            )
        except FileExistsError:
            self.until = 0.0
            return False
        self._number, self.until = self._number + 1, expires_at
        return True

    def renew_until(self, stop_event: threading.Event) -> None:
        while self.until and not stop_event.wait(self._term / 4):
            try:
                self.extend_to(time.time() + self._term)
            except (OSError, Py4JError) as error:
                logger.warning(
                    "Could not renew the lease in %s: %s", self.folder, error
                )
