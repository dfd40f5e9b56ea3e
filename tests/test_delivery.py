"""Tests for the outbox and its senders. The endpoint URL is fake and no network connection is opened."""

import urllib.error
from pathlib import Path
from unittest import mock

import pytest

from logwarden.sinks.outbox import Outbox, sink_prediction_publish
from logwarden.sinks.senders import (
    MESSAGE_SCHEMA,
    FolderSender,
    HttpSender,
    Message,
    FlakySender,
    create_sender,
)
from tests.support import assert_rows, stopping_before


def enqueue_messages(spark, output, *message_ids):
    messages = [(message_id, "topic", "web", "{}") for message_id in message_ids]
    Outbox(spark, output).messages.append(
        spark.createDataFrame(messages, ["message_id", "topic", "host", "body"])
    )


@pytest.fixture
def receiver(tmp_path):
    return FolderSender((tmp_path / "in box").as_uri())


@pytest.fixture
def received(spark, tmp_path):
    return (
        lambda: spark.read.schema(MESSAGE_SCHEMA)
        .json(str(tmp_path / "in box"))
        .select("message_id", "attempt")
    )


def test_retries_failed_messages_after_restart_without_resending_delivered(
    spark, output, receiver, received
):
    def raise_connection_error(messages):
        raise ConnectionError(f"{len(messages)} refused")

    enqueue_messages(spark, output, "a")
    assert (
        Outbox(spark, output).deliver(raise_connection_error, max_passes=2, pause_s=0)
        == 1
    )
    enqueue_messages(spark, output, "b")
    assert Outbox(spark, output).deliver(FlakySender(receiver)) == 1
    assert Outbox(spark, output).deliver(receiver) == 0
    assert Outbox(spark, output).deliver(receiver) == 0
    assert_rows(received(), [("a", 3), ("b", 2)])


def test_crash_before_recording_delivery_resends_with_same_id(
    spark, output, receiver, received
):
    enqueue_messages(spark, output, "a")
    with stopping_before("deliveries"):
        Outbox(spark, output).deliver(receiver)
    Outbox(spark, output).deliver(receiver)
    assert_rows(received(), [("a", 1)] * 2)
    assert Outbox(spark, output).pending().isEmpty()


def test_retries_preserve_prediction_order_per_site(spark, output, tmp_path):
    log_path = str(tmp_path / "journal")

    def log_deliveries(messages):
        with open(log_path, "a") as file:
            file.writelines(
                f"{message.host} {message.body} {message.attempt}\n"
                for message in messages
            )
        return [True] * len(messages)

    outbox = Outbox(spark, output)
    for cycle, level in enumerate(["low", "high"]):
        sink_prediction_publish(
            spark.createDataFrame([(cycle, "web", level)], ["cycle", "site", "level"]),
            outbox,
        )
        assert outbox.deliver(FlakySender(log_deliveries, refusals=2)) == cycle + 1
    assert outbox.deliver(log_deliveries) == 0
    assert Path(log_path).read_text().splitlines() == [
        'web {"prediction":"low"} 3',
        'web {"prediction":"high"} 1',
    ]


def test_http_sender_treats_only_status_200_as_success():
    def make_response(status):
        return mock.MagicMock(**{"__enter__.return_value.status": status})

    sender = create_sender("http://service.invalid/api/")
    message = Message("id", "cpu_anomalies", "web", "[1]", 1)
    responses = [make_response(200), make_response(202), urllib.error.URLError("down")]
    with mock.patch("urllib.request.urlopen", side_effect=responses) as mock_urlopen:
        assert sender([message] * 3) == [True, False, False]
    request = mock_urlopen.call_args.args[0]
    assert isinstance(sender, HttpSender)
    assert (request.get_method(), request.data) == ("POST", b"[1]")
    assert request.full_url == "http://service.invalid/api/cpu_anomalies"
