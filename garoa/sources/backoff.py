"""Retries and backoff for rate-limited HTTP services."""

import random
import sys
import threading
import time
from collections.abc import Collection
from dataclasses import dataclass
from email.utils import mktime_tz, parsedate_tz

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOO_MANY_REQUESTS = 429
# No response (None), rate limiting, and transient server or gateway errors.
RETRYABLE_STATUSES = (None, TOO_MANY_REQUESTS, 500, 502, 503, 504)


@dataclass(frozen=True)
class RetryPolicy:
    """Retry conditions, maximum attempts and exponential backoff for HTTP requests.

    A request is retried on any of the ``statuses``, and on any error with a ``Retry-After`` header.
    The delay is the larger of that header's value and ``first_seconds`` doubled on each attempt,
    capped at ``longest_seconds``.
    """

    attempts: int = 4
    statuses: Collection[int | None] = (TOO_MANY_REQUESTS,)
    first_seconds: float = 1.0
    longest_seconds: float = 900.0

    def pause_after(
        self, attempt: int, status: int | None, retry_after: str | None = None
    ) -> float | None:
        """Return the retry delay in seconds, or ``None`` if the response is not retryable."""
        requested_delay = (
            parse_retry_after(retry_after) if status and status >= 400 else None
        )
        if requested_delay is None and status not in self.statuses:
            return None
        # Jitter keeps tasks that were throttled together from retrying at the same time.
        min_delay = self.first_seconds * 2**attempt * random.uniform(1, 1.25)
        return min(max(requested_delay or 0, min_delay), self.longest_seconds)


NO_RETRY = RetryPolicy(attempts=1, longest_seconds=0)


def parse_retry_after(retry_after: str | None) -> float | None:
    """Parse ``Retry-After`` (seconds or HTTP date) into seconds to wait, or ``None`` if invalid."""
    text = (retry_after or "").strip()
    if text.isdecimal():
        return float(text)
    retry_at = parsedate_tz(text)
    return retry_at and max(mktime_tz(retry_at) - time.time(), 0)


class SharedBackoff:
    """Backoff shared by a task's threads, since a rate limit applies to all of their requests."""

    def __init__(self) -> None:
        self._lock, self._until = threading.Lock(), 0.0

    def hold(self, seconds: float) -> None:
        """Delay new requests for at least ``seconds``."""
        with self._lock:
            self._until = max(self._until, time.monotonic() + seconds)

    def wait(self) -> None:
        """Block until the backoff has expired."""
        while (remaining := self._until - time.monotonic()) > 0:
            time.sleep(remaining)
