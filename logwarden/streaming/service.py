"""Monitoring service that runs the streaming jobs concurrently from a single configuration."""

import posixpath
import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from logwarden.functions.metrics import (
    CPU_NORMAL_RANGE,
    HIGH_ACTIVITY_THRESHOLD,
    NormalRange,
)
from logwarden.jobs.cpu_monitor import CpuMonitor
from logwarden.jobs.forecaster import Forecaster
from logwarden.jobs.quarantine import load_or_fit_model
from logwarden.operators.frames import union_with_tag
from logwarden.sinks.outbox import Outbox
from logwarden.sinks.senders import create_sender
from logwarden.sources.files import scan_labelled_corpus, stream_text_dir
from logwarden.storage.catalog import open_table
from logwarden.storage.folders import Folder
from logwarden.streaming.feeds import Feed
from logwarden.streaming.metrics import stream_cpu_monitor, stream_file_forecasts
from logwarden.streaming.runner import start_timer
from logwarden.streaming.security import stream_attack_detection, stream_suspect_fields
from logwarden.streaming.supervisor import SupervisedJob, Supervisor
from logwarden.streaming.traffic import stream_symbol_counts, stream_top_symbol

# Result table for each job.
RESULT_TABLES = {
    "live_counts": "symbol_counts",
    "popularity": "symbol_leaders",
    "cpu_alerts": "cpu_alerts",
    "forecast": "prediction_history",
    "detection": "quarantine",
    "tracking": "tracked_suspects",
}
# Trigger interval in seconds for each job, including the shipping and delivery helpers.
DEFAULT_INTERVALS = {
    "live_counts": 1,
    "popularity": 10,
    "cpu_alerts": 5,
    "forecast": 300,
    "detection": 5,
    "tracking": 5,
    "shipping": 5,
    "delivery": 5,
}


@dataclass(frozen=True)
class ServiceConfig:
    """Service paths and settings. A job runs if it is listed in ``jobs`` and its inputs are configured.

    Detection loads ``model`` or, if that is missing, fits one on ``corpus``. It writes text files to the
    ``quarantine`` directory, from which tracking reads ``tracker_files`` files per micro-batch. Alerts and
    levels are sent to ``receiver``, a base URL or directory; if it is unset, they stay in their outboxes.
    """

    output: str
    access_log: Feed | None = None
    cpu_files: Feed | None = None
    online_files: Feed | None = None
    corpus: str | None = None
    model: str | None = None
    quarantine: str | None = None
    receiver: str | None = None
    jobs: Sequence[str] = tuple(RESULT_TABLES)
    intervals: Mapping[str, float] = field(default_factory=dict)
    band: NormalRange = CPU_NORMAL_RANGE
    threshold: float = HIGH_ACTIVITY_THRESHOLD
    skip_existing: bool = False
    tracker_files: int | None = 1
    print_suspects: bool = True
    max_failures: int | None = None

    def __post_init__(self) -> None:
        if unknown := (set(self.jobs) - set(RESULT_TABLES)) | (
            set(self.intervals) - set(DEFAULT_INTERVALS)
        ):
            raise ValueError(f"unknown jobs: {sorted(unknown)}")
        if any(
            feed and feed.kind == "text" for feed in (self.cpu_files, self.online_files)
        ):
            raise ValueError(
                "metric lines must keep their order: use a growing or a parquet feed"
            )

    @classmethod
    def from_toml(cls, path: str) -> Self:
        """Load the configuration from a TOML file whose keys match the fields of this class."""
        settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        nested_types = {
            "access_log": Feed,
            "cpu_files": Feed,
            "online_files": Feed,
            "band": NormalRange,
        }
        return cls(
            **{
                key: nested_types[key](**value) if key in nested_types else value
                for key, value in settings.items()
            }
        )


class MonitoringService(Supervisor):
    """Supervises the configured jobs, each with its own trigger interval and output subdirectory."""

    def __init__(self, spark: SparkSession, config: ServiceConfig) -> None:
        self.spark = spark
        self.config = config
        main_jobs = self._main_jobs()
        if not main_jobs:
            raise ValueError("the configuration gives no job its inputs")
        super().__init__(
            self._shippers() | main_jobs | self._deliveries(main_jobs),
            config.max_failures,
        )

    def status(self) -> DataFrame:
        """Return the trigger interval, start count, result table and its row count for each ``job``."""

        def summarize_job(name: str) -> DataFrame:
            job = self.jobs[name]
            table_name = RESULT_TABLES[name]
            result_df = open_table(self.spark, self._folder(name), table_name).read()
            return result_df.agg(
                lit(float(job.interval_s)).alias("interval_s"),
                lit(job.n_starts).alias("n_starts"),
                lit(table_name).alias("result_table"),
                count("*").alias("n_rows"),
            )

        summaries = {
            name: summarize_job(name) for name in RESULT_TABLES if name in self.jobs
        }
        return union_with_tag(summaries, "job").select(
            "job", "interval_s", "n_starts", "result_table", "n_rows"
        )

    def _main_jobs(self) -> dict[str, SupervisedJob]:
        config = self.config
        candidates = {
            "live_counts": (config.access_log, self._start_live_counts),
            "popularity": (config.access_log, self._start_popularity),
            "cpu_alerts": (config.cpu_files, self._start_cpu_alerts),
            "forecast": (config.online_files, self._start_forecast),
            "detection": (
                config.access_log and (config.corpus or config.model),
                self._start_detection,
            ),
            "tracking": (config.quarantine, self._start_tracking),
        }
        return {
            name: self._job(name, partial(start_fn, self._folder(name)))
            for name, (has_inputs, start_fn) in candidates.items()
            if has_inputs and name in config.jobs
        }

    def _shippers(self) -> dict[str, SupervisedJob]:
        feeds = {
            name: getattr(self.config, name)
            for name in ("access_log", "cpu_files", "online_files")
        }
        return {
            f"{name}_shipping": self._job(
                "shipping", partial(feed.start_shipping, self.spark, self._folder(name))
            )
            for name, feed in feeds.items()
            if feed and feed.kind == "growing"
        }

    def _deliveries(
        self, main_jobs: Mapping[str, SupervisedJob]
    ) -> dict[str, SupervisedJob]:
        return {
            f"{name}_delivery": self._job(
                "delivery", partial(self._start_delivery, self._folder(name))
            )
            for name in ("cpu_alerts", "forecast")
            if self.config.receiver and name in main_jobs
        }

    def _job(
        self, job_type: str, start_fn: Callable[[str | None], StreamingQuery | None]
    ) -> SupervisedJob:
        interval_s = self.config.intervals.get(job_type, DEFAULT_INTERVALS[job_type])
        return SupervisedJob(
            start_fn, interval_s, is_timer=job_type not in RESULT_TABLES
        )

    def _folder(self, name: str) -> str:
        return posixpath.join(self.config.output, name)

    def _lines(self, feed_name: str, key: str = "host") -> DataFrame:
        return getattr(self.config, feed_name).stream(
            self.spark, self._folder(feed_name), key
        )

    def _start_live_counts(self, output: str, every: str | None) -> StreamingQuery:
        return stream_symbol_counts(self._lines("access_log"), output, every)

    def _start_popularity(self, output: str, every: str | None) -> StreamingQuery:
        return stream_top_symbol(self._lines("access_log"), output, every)

    def _start_cpu_alerts(self, output: str, every: str | None) -> StreamingQuery:
        monitor = CpuMonitor(self.spark, output, self.config.band)
        return stream_cpu_monitor(
            self._lines("cpu_files"), monitor, every, self.config.skip_existing
        )

    def _start_forecast(self, output: str, every: str | None) -> StreamingQuery:
        forecaster = Forecaster(self.spark, output, self.config.threshold)
        return stream_file_forecasts(
            self._lines("online_files", key="site"), forecaster, every
        )

    def _start_detection(self, output: str, every: str | None) -> StreamingQuery:
        model_path = self.config.model or posixpath.join(output, "model")
        if self.config.corpus:
            load_or_fit_model(
                scan_labelled_corpus(self.spark, self.config.corpus), model_path
            )
        return stream_attack_detection(
            self._lines("access_log"), model_path, output, every, self.config.quarantine
        )

    def _start_tracking(self, output: str, every: str | None) -> StreamingQuery:
        quarantine_dir = Folder(self.spark, self.config.quarantine).create()
        lines = stream_text_dir(
            self.spark, quarantine_dir.path, self.config.tracker_files
        )
        return stream_suspect_fields(lines, output, every, self.config.print_suspects)

    def _start_delivery(self, output: str, every: str | None) -> StreamingQuery | None:
        deliver = partial(
            Outbox(self.spark, output).deliver, create_sender(self.config.receiver)
        )
        return start_timer(self.spark, output, "delivery", deliver, every)
