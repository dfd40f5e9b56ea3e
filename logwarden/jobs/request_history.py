"""Log, list and clear the request history of each host."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from logwarden.jobs.appending import append_new_rows, export_load, filter_new_rows
from logwarden.operators.joins import lookup_join
from logwarden.operators.requests import (
    HISTORY_PATH,
    build_listing_responses,
    filter_history_requests,
    request_log_lines,
)
from logwarden.storage.catalog import open_table
from logwarden.storage.tables import MicroBatch

_LOGGING = "logging"


class RequestHistory:
    """Maintains ``request_history``, a delete watermark per host, and an optional folder of raw log files.

    Watermarks are persisted, so a replayed record neither duplicates a line nor restores a deleted one.
    Clearing the history never modifies the log files. Retry an interrupted call to complete it.
    """

    def __init__(
        self, spark: SparkSession, output: str, log_folder: str | None = None
    ) -> None:
        self.table = open_table(spark, output, "request_history")
        self.answers = open_table(spark, output, "history_listings")
        self.log_folder = log_folder
        self._clearings = open_table(spark, output, "history_clears")

    def serve(self, requests: DataFrame) -> None:
        """Log, answer and clear for a batch of requests, with the same result as processing them sequentially."""
        self.log(requests)
        self.answer(requests)
        self.clear(requests)

    def log(self, requests: DataFrame) -> DataFrame:
        """Append a line for each new price request to the history and the log folder, and return those rows."""
        self._finish()
        lines = self._uncleared(request_log_lines(requests))
        batch = MicroBatch(_LOGGING, self.table.next_load())
        appended = append_new_rows(
            self.table, lines, ["request_id"], clustered_by="request_id", cycle=batch
        )
        self._finish()
        return appended

    def answer(self, requests: DataFrame) -> None:
        """Append responses to new listing requests to ``history_listings``. Call after ``log`` and before ``clear``.

        A response can be as large as a host's entire history, so replayed requests are filtered out first
        and responses are written directly to the table, without a shuffle or intermediate materialization.
        """
        history_requests = requests.filter(col("url_path") == HISTORY_PATH).withColumn(
            "listing_id", col("request_id")
        )
        unanswered = filter_new_rows(
            self.answers,
            history_requests,
            ["listing_id"],
            clustered_by="listing_id",
            repeats_keys=True,
        )
        self.answers.append(build_listing_responses(self.table.read(), unanswered))

    def clear(self, requests: DataFrame) -> None:
        """Delete each host's history up to its latest DELETE request in the batch."""
        self._clear_up_to(filter_history_requests(requests, "DELETE"))

    def clear_all(self) -> None:
        """Delete the history of all hosts. The table remains readable and accepts later requests."""
        self._clear_up_to(self.table.read())

    def _uncleared(self, requests: DataFrame) -> DataFrame:
        is_after_watermark = col("cleared_by").isNull() | (
            col("request_id") > col("cleared_by")
        )
        return (
            lookup_join(requests, self._clearings.read(), ["host"])
            .filter(is_after_watermark)
            .drop("cleared_by")
        )

    def _clear_up_to(self, requests: DataFrame) -> None:
        self._clearings.upsert(
            self._uncleared(requests)
            .groupBy("host")
            .agg(F.max("request_id").alias("cleared_by"))
        )
        self._finish()

    def _finish(self) -> None:
        """Export the latest logged lines and rewrite the buckets of newly cleared hosts, if not already done."""
        if (
            self.log_folder
            and (load_number := self.table.last_cycle(_LOGGING)) is not None
        ):
            export_load(self.table, load_number, "line", self.log_folder)
        cleared_hosts, batch = self._clearings.unread_by(self.table)
        if batch.number and not self.table.has(batch):
            buckets = cleared_hosts.agg(collect_set(self.table.partition())).first()[0]
            self.table.replace(
                self._uncleared(self.table.read(buckets)), batch, buckets
            )
            self.table.expire()
