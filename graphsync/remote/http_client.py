"""HTTP client that posts bulk requests to a GraphQL endpoint."""

from __future__ import annotations

import json
import urllib.error
import urllib.request
from collections.abc import Mapping

from graphsync.remote.protocol import TASKS, Client


def graphql_client(
    url: str, *, headers: Mapping[str, str] | None = None, timeout_seconds: float = 60
) -> Client:
    """Create a client for the store at ``url``. It requires only the standard library on executors."""
    documents = {name: json.dumps(task.document) for name, task in TASKS.items()}
    request_headers = {"Content-Type": "application/json", **(headers or {})}

    def send_request(task: str, payload: str, attempt: int) -> tuple[int, str]:
        body = f'{{"query":{documents[task]},"variables":{payload}}}'.encode()
        try:
            response = urllib.request.urlopen(
                urllib.request.Request(url, body, request_headers),
                timeout=timeout_seconds,
            )
        except urllib.error.HTTPError as error_response:
            response = error_response
        with response:
            return response.status, response.read().decode(errors="replace")

    return send_request
