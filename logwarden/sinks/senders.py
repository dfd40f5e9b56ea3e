"""Senders that deliver messages to a receiver. They run inside Spark tasks."""

import http.client
import json
import logging
import posixpath
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

from logwarden.storage.folders import resolve_arrow_path

log = logging.getLogger(__name__)


class Message(NamedTuple):
    """A delivery attempt for a JSON ``body``. The ID is stable across retries, and ``attempt`` starts at 1."""

    message_id: str
    topic: str
    host: str
    body: str
    attempt: int


MESSAGE_SCHEMA = (
    "message_id string, topic string, host string, body string, attempt int"
)

# A sender returns a success flag for each message. An OSError marks the whole batch as failed.
Sender = Callable[[Sequence[Message]], Sequence[bool]]


@dataclass(frozen=True)
class FolderSender:
    """Writes messages as JSON Lines to the shared folder at ``uri``; no server is needed."""

    uri: str

    def __call__(self, messages: Sequence[Message]) -> list[bool]:
        if messages:
            file_system, folder = resolve_arrow_path(self.uri)
            name = f"messages-{uuid.uuid4().hex}.json"
            temp_path = posixpath.join(folder, f"_{name}")
            file_system.create_dir(folder)
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(
                    "".join(
                        json.dumps(message._asdict()) + "\n" for message in messages
                    ).encode()
                )
            file_system.move(temp_path, posixpath.join(folder, name))
        return [True] * len(messages)


@dataclass(frozen=True)
class HttpSender:
    """Posts each message to ``<base_url>/<topic>``. Only status 200 counts as accepted."""

    base_url: str
    timeout_s: float = 10.0

    def __call__(self, messages: Sequence[Message]) -> list[bool]:
        return [self._post(message) for message in messages]

    def _post(self, message: Message) -> bool:
        headers = {
            "Content-Type": "application/json",
            "Idempotency-Key": message.message_id,
            "X-Origin-Host": urllib.parse.quote(message.host),
        }
        request = urllib.request.Request(
            f"{self.base_url.rstrip('/')}/{message.topic}",
            message.body.encode(),
            headers,
        )
        try:
            with urllib.request.urlopen(request, timeout=self.timeout_s) as response:
                return response.status == http.HTTPStatus.OK
        except (OSError, http.client.HTTPException) as error:
            log.warning("message %s was not accepted: %s", message.message_id, error)
            return False


@dataclass(frozen=True)
class FlakySender:
    """Simulates a receiver outage: fails each message's first ``refusals`` attempts, then delegates to ``sender``."""

    sender: Sender
    refusals: int = 1

    def __call__(self, messages: Sequence[Message]) -> list[bool]:
        results = iter(
            self.sender(
                [message for message in messages if message.attempt > self.refusals]
            )
        )
        return [
            message.attempt > self.refusals and next(results) for message in messages
        ]


def create_sender(target: str) -> Sender:
    """Create a sender for an ``http(s)`` base URL, a folder URI or an absolute folder path."""
    if target.startswith(("http://", "https://")):
        return HttpSender(target)
    return FolderSender(Path(target).as_uri() if target.startswith("/") else target)
