"""A lease-based lock that serializes writers across threads and applications."""

import logging
import random
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError

from tripstar.files import Folder

logger = logging.getLogger(__name__)

LEASE_SECONDS = 300.0


class LeaseLost(RuntimeError):
    """Raised when a lease was not renewed in time, so another writer may have acquired the lock."""


class Lease:
    """A lease backed by a lock file. If it is not renewed within ``seconds``, its holder is presumed dead."""

    def __init__(self, folder: Folder, seconds: float):
        self._folder, self._seconds = folder, seconds
        self._claim = uuid.uuid4().hex
        self._expires = 0.0

    def try_to_acquire(self) -> bool:
        """Create a lock file, and keep it only if a subsequent listing shows no other active lease.

        This requires consistent listings but not atomic file creation, which object stores often lack.
        """
        self._expires = time.monotonic() + self._seconds
        self._folder.touch(self._claim)
        renewal_times = self._folder.modification_times()
        now = renewal_times.pop(self._claim)
        acquired = all(
            now - renewed_at > self._seconds for renewed_at in renewal_times.values()
        )
        if not acquired:
            self.release()
        return acquired

    def renew_until(self, stop_event: threading.Event) -> None:
        while (
            not stop_event.wait(self._seconds / 5)
            and (now := time.monotonic()) < self._expires
        ):
            try:
                self._folder.touch(self._claim)
                self._expires = now + self._seconds
            except Py4JJavaError as error:
                logger.warning(
                    "Could not renew the lease on %s: %s", self._folder.path, error
                )

    def confirm(self) -> None:
        """Raise ``LeaseLost`` if the lease has expired. Call this before committing a change."""
        if time.monotonic() >= self._expires:
            raise LeaseLost(f"the lease on {self._folder.path} has expired")

    def release(self) -> None:
        self._folder.remove(self._claim)


@contextmanager
def exclusive(folder: Folder, lease_seconds: float = LEASE_SECONDS) -> Iterator[Lease]:
    """Wait for an exclusive lock on ``folder`` and hold it for the duration of the block."""
    lease = Lease(folder, lease_seconds)
    backoff_seconds = 0.05
    while not lease.try_to_acquire():
        time.sleep(random.uniform(0, backoff_seconds))
        backoff_seconds = min(backoff_seconds * 1.1, 10.0)

    stop_event = threading.Event()
    renewal_thread = threading.Thread(
        target=lease.renew_until, args=[stop_event], daemon=True
    )
    renewal_thread.start()
    try:
        yield lease
    finally:
        stop_event.set()
        renewal_thread.join()
        lease.release()
