"""Webhook client for posting digests to a chat channel."""

import json
from urllib.request import Request, urlopen

TIMEOUT_SECONDS = 30


def post_text(url: str, text: str) -> None:
    """Post `text` to an incoming webhook. Raises `HTTPError` on an error status."""
    request = Request(url, json.dumps({"text": text}).encode(), method="POST")
    request.add_header("Content-Type", "application/json")
    urlopen(request, timeout=TIMEOUT_SECONDS).close()
