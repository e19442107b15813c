"""HTTP client for the platform source. All code in this module runs inside Spark tasks."""

from __future__ import annotations

import gzip
import json
import logging
import time
import urllib.request
import zlib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException, HTTPResponse
from typing import Protocol
from urllib.error import HTTPError

# Shorter strings are not redacted: they are not real secrets and could match data by chance.
_MIN_SECRET_LENGTH = 12


@dataclass(frozen=True)
class Credentials:
    """The publisher's API credentials. Excluded from ``repr`` and never part of a query plan."""

    secret_key: str = field(repr=False)
    refresh_token: str = field(repr=False)


@dataclass(frozen=True)
class HttpResponse:
    """An HTTP response. ``received_at`` is in UTC and becomes the rows' ``import_time``."""

    status: int
    content: bytes = field(repr=False)
    received_at: datetime

    def text(self) -> str | None:
        """Decode the body, decompressing it if gzipped. Return None if corrupt or not UTF-8."""
        try:
            is_gzipped = self.content.startswith(b"\x1f\x8b")
            return (
                gzip.decompress(self.content) if is_gzipped else self.content
            ).decode("utf-8-sig")
        except (EOFError, gzip.BadGzipFile, zlib.error, UnicodeDecodeError):
            return None


class Transport(Protocol):
    """Sends one GET request. Can be implemented by any picklable callable."""

    def __call__(self, url: str, headers: Mapping[str, str]) -> HttpResponse: ...


@dataclass(frozen=True)
class HttpsTransport:
    """The default transport. Retries 429, 5xx and connection errors with exponential backoff.

    A failed request returns an error response instead of raising, so it fails only the load that
    depends on it.
    """

    timeout_seconds: float = 300
    attempts: int = 4
    first_pause_seconds: float = 2

    def __call__(self, url: str, headers: Mapping[str, str]) -> HttpResponse:
        # Require HTTPS so that URLs from manifests cannot point to a worker's local files.
        if not url.lower().startswith("https://"):
            return _build_response(HTTPStatus.BAD_REQUEST)
        response = self._send(url, headers)
        for retry in range(self.attempts - 1):
            if (
                response.status < 500
                and response.status != HTTPStatus.TOO_MANY_REQUESTS
            ):
                break
            time.sleep(self.first_pause_seconds * 2**retry)
            response = self._send(url, headers)
        return response

    def _send(self, url: str, headers: Mapping[str, str]) -> HttpResponse:
        try:
            with self._open(url, headers) as response:
                return _build_response(response.status, response.read())
        except (OSError, HTTPException, ValueError) as error:
            # Log only the exception type, since the message may contain a signed URL or a header.
            logging.getLogger(__name__).warning(
                "a request failed with %s", type(error).__name__
            )
            return _build_response(HTTPStatus.SERVICE_UNAVAILABLE)

    def _open(self, url: str, headers: Mapping[str, str]) -> HTTPResponse | HTTPError:
        request = urllib.request.Request(url)
        for name, value in headers.items():
            request.add_unredirected_header(name, value)
        try:
            return urllib.request.urlopen(request, timeout=self.timeout_seconds)
        except HTTPError as error_response:
            return error_response


def _build_response(status: int, content: bytes = b"") -> HttpResponse:
    return HttpResponse(
        int(status), content, datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    )


class LoginError(RuntimeError):
    """Raised when the platform does not return a token for the credentials."""


class PlatformClient:
    """Per-task API client that authenticates on first use and again when the token expires."""

    def __init__(
        self, login_url: str, credentials: Credentials, transport: Transport
    ) -> None:
        self._login_url = login_url
        self._credentials = credentials
        self._transport = transport
        self._authorization: dict[str, str] = {}

    def request(self, url: str) -> HttpResponse:
        """Request a report with the bearer token, redacting keys and tokens from the response."""
        response = self._request(url)
        content = response.content
        token = self._authorization["Authorization"].removeprefix("Bearer ")
        for secret in (
            self._credentials.secret_key,
            self._credentials.refresh_token,
            token,
        ):
            if len(secret) >= _MIN_SECRET_LENGTH:
                content = content.replace(secret.encode(), b"[secret]")
        return replace(response, content=content)

    def _request(self, url: str) -> HttpResponse:
        if self._authorization:
            response = self._transport(url, self._authorization)
            if response.status != HTTPStatus.UNAUTHORIZED:
                return response
        self._authorization = {"Authorization": f"Bearer {self._log_in()}"}
        return self._transport(url, self._authorization)

    def download(self, url: str) -> HttpResponse:
        """Download a file. No token is sent, as the URL is signed and may be on another host."""
        return self._transport(url, {})

    def _log_in(self) -> str:
        # These header names are required by the platform API.
        headers = {
            "secretkey": self._credentials.secret_key,
            "refreshToken": self._credentials.refresh_token,
        }
        response = self._transport(self._login_url, headers)
        try:
            token = json.loads(response.text() or "")
        except ValueError:
            token = None
        if response.status != HTTPStatus.OK or not isinstance(token, str):
            raise LoginError(
                f"the platform gave no token (HTTP status {response.status})"
            )
        return token
