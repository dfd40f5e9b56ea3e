"""Supervision and automatic restart of multiple streaming jobs in one application."""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

log = logging.getLogger(__name__)

_MAX_RESTART_BACKOFF_S = 300


@dataclass
class SupervisedJob:
    """A job and its restart state. ``start`` takes the trigger interval, or ``None`` to run only once.

    A timer job has no input of its own, so it has no backlog to wait for.
    """

    start: Callable[[str | None], StreamingQuery | None]
    interval_s: float
    is_timer: bool = False
    query: StreamingQuery | None = None
    n_starts: int = 0
    n_fruitless_starts: int = 0
    not_before: float = 0.0

    @property
    def is_running(self) -> bool:
        """Whether the job has an active query."""
        return self.query is not None and self.query.isActive


class Supervisor:
    """Runs jobs concurrently and restarts any that stop; exiting a ``with`` block stops them all.

    Jobs are listed in dependency order, upstream first. A job that repeatedly stops before completing
    a micro-batch is restarted with exponential backoff. If ``max_failures`` is set, the supervisor
    raises after that many consecutive failures.
    """

    def __init__(
        self, jobs: Mapping[str, SupervisedJob], max_failures: int | None = None
    ) -> None:
        self.jobs = jobs
        self.max_failures = max_failures

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        for job in self.jobs.values():
            if job.query:
                job.query.stop()

    def run(
        self, until: Callable[[], bool] = lambda: False, check_s: float = 1.0
    ) -> None:
        """Keep all jobs running at their trigger intervals until ``until`` returns true (forever by default)."""
        while True:
            for name, job in self.jobs.items():
                if not job.is_running and time.monotonic() >= job.not_before:
                    self._restart(name, job)
            if until():
                return
            time.sleep(check_s)

    def run_once(self) -> None:
        """Run the jobs sequentially over their available input. Failures are raised, not retried."""
        for job in self.jobs.values():
            job.n_starts += 1
            job.query = job.start(None)
            if job.query:
                job.query.awaitTermination()

    def has_caught_up(self) -> bool:
        """Block until all available input is processed; return ``False`` if a job is not running or fails."""
        for job in self.jobs.values():
            if not job.is_running:
                return False
            try:
                if not job.is_timer:
                    job.query.processAllAvailable()
            except StreamingQueryException:
                return False
        return True

    def _restart(self, name: str, job: SupervisedJob) -> None:
        cause = job.query.exception() if job.query else None
        if job.query:
            log.warning("job %s has stopped: %s", name, cause or "no error")
            if any(progress.numInputRows for progress in job.query.recentProgress):
                job.n_fruitless_starts = 0
        if job.n_fruitless_starts == self.max_failures:
            raise RuntimeError(
                f"job {name} has failed {self.max_failures} times in a row"
            ) from cause
        job.not_before = time.monotonic() + min(
            2**job.n_fruitless_starts - 1, _MAX_RESTART_BACKOFF_S
        )
        job.n_fruitless_starts += 1
        job.n_starts += 1
        try:
            job.query = job.start(f"{round(job.interval_s * 1000)} milliseconds")
        except (PySparkException, Py4JJavaError, OSError):
            job.query = None
            log.exception("job %s could not be started", name)
