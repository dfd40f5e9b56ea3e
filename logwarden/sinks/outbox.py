"""Outbox with at-least-once delivery: messages are persisted first and marked as sent only on success.

If the job stops between sending a message and recording the result, it is resent with the same ID.
Messages with a ``cycle`` are delivered in order per topic and host: later ones are deferred until
earlier ones have been accepted, so the receiver always ends up with the latest.
"""

import logging
import time
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, xxhash64

from logwarden.operators.messages import (
    build_anomaly_messages,
    build_prediction_messages,
)
from logwarden.sinks.senders import Message, Sender
from logwarden.storage.catalog import open_table
from logwarden.storage.tables import MicroBatch

log = logging.getLogger(__name__)


def _assign_queues(messages: DataFrame) -> DataFrame:
    """Partition messages into one ordered ``queue`` per topic and host; each with a null cycle gets its own queue."""
    queue_id = xxhash64("topic", "host", when(col("cycle").isNull(), col("message_id")))
    return (
        messages.withColumn("queue", queue_id)
        .repartition("queue")
        .sortWithinPartitions("queue", "cycle")
    )


def _try_send(rows: list[dict], sender: Sender) -> list[bool]:
    try:
        return list(
            sender(
                [Message(*(row[field] for field in Message._fields)) for row in rows]
            )
        )
    except OSError as error:
        log.warning("%d messages were not sent: %s", len(rows), error)
        return [False] * len(rows)


def _drain_queues(
    batches: Iterable[pa.RecordBatch], sender: Sender
) -> Iterator[pa.RecordBatch]:
    """Send the heads of all queues in a single call, repeating until each queue is empty or blocked by a failure."""
    blocked_queues = set()
    for batch in batches:
        rows, queues = batch.to_pylist(), defaultdict(deque)
        for row in rows:
            queues[row["queue"]].append(row)
        blocked_queues &= set(queues)
        while heads := [
            queue.popleft()
            for key, queue in queues.items()
            if queue and key not in blocked_queues
        ]:
            for row, is_sent in zip(heads, _try_send(heads, sender), strict=True):
                row["is_sent"] = is_sent
            blocked_queues |= {row["queue"] for row in heads if not row["is_sent"]}
        for deferred_row in (row for queue in queues.values() for row in queue):
            deferred_row["attempt"] -= 1
        yield pa.RecordBatch.from_pylist(rows, batch.schema)


class Outbox:
    """Stores a job's outgoing messages and a log of their delivery attempts."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.messages = open_table(spark, output, "outbox")
        self.deliveries = open_table(spark, output, "deliveries")

    def pending(self) -> DataFrame:
        """Return the unsent messages, each with its next ``attempt`` number.

        These are the last pass's failures plus any messages stored since, so the cost does not
        grow with the delivery history.
        """
        return self._pending_before(self.messages.next_load())

    def _pending_before(self, end_load: int) -> DataFrame:
        last_pass = self.deliveries.read_last_load()
        receipt = last_pass.select("next_outbox_load").first()
        start_load = receipt.next_outbox_load if receipt else 0
        new_messages = (
            self.messages.read_numbered(start_load)
            .filter(col("load") < end_load)
            .drop("load")
        )
        failed = last_pass.filter("not is_sent").withColumn(
            "attempt", col("attempt") + 1
        )
        return new_messages.withColumn("attempt", lit(1)).unionByName(
            failed.select(*Message._fields, "cycle")
        )

    def deliver(self, sender: Sender, max_passes: int = 1, pause_s: float = 1.0) -> int:
        """Send the pending messages in parallel and return how many remain unsent.

        Failures are retried with exponential backoff. Messages still unsent after
        ``max_passes`` stay pending until the next call, in this run or a later one.
        """
        n_unsent = 0
        for pass_index in range(max_passes):
            end_load = self.messages.next_load()
            pending = self._pending_before(end_load)
            if not n_unsent and pending.isEmpty():
                break
            if pass_index:
                time.sleep(pause_s * 2 ** (pass_index - 1))
            queued = _assign_queues(pending).withColumn("is_sent", lit(False))
            receipts = queued.mapInArrow(
                partial(_drain_queues, sender=sender), queued.schema
            )
            stored_receipts = self.deliveries.append(
                receipts.withColumns(
                    {
                        "next_outbox_load": lit(end_load),
                        "body": when(~col("is_sent"), col("body")),
                    }
                )
            )
            n_unsent = stored_receipts.filter("not is_sent").count()
            if not n_unsent:
                break
        return n_unsent


def sink_anomaly_alerts(
    alerts: DataFrame, outbox: Outbox, micro_batch: MicroBatch | None = None
) -> None:
    """Store distinct alerts in the outbox as JSON arrays. Empty input produces no messages."""
    outbox.messages.append(build_anomaly_messages(alerts), micro_batch)


def sink_prediction_publish(
    forecasts: DataFrame, outbox: Outbox, micro_batch: MicroBatch | None = None
) -> None:
    """Store each forecast's level in the outbox as a JSON object."""
    outbox.messages.append(build_prediction_messages(forecasts), micro_batch)
