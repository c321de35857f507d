"""Chat-completions endpoints: an HTTP client and an echo stub for dry runs."""

import json
import os
import re
from collections.abc import Callable
from contextlib import closing
from functools import partial
from typing import NamedTuple

from scoreloom.functions.replies import DATA_PREFIX
from scoreloom.functions.results import HTTP_OK
from scoreloom.sources.masking import mask_body

try:
    import requests
except ImportError:
    requests = None

BASE_URL_ENV_VAR = "SCORELOOM_BASE_URL"
API_KEY_ENV_VAR = "SCORELOOM_API_KEY"

_SSE_DONE_PATTERN = re.compile(rb"(?<![^\r\n])data: [ \t]*\[DONE\][ \t]*[\r\n]")


class Reply(NamedTuple):
    """Result of one request. An interrupted stream has a status code, partial body and error."""

    http_status: int | None = None
    body: str | None = None
    error_kind: str | None = None
    error_detail: str | None = None


class Endpoint:
    """Base class for chat endpoints. Each task uses its own copy as a context manager."""

    def __enter__(self) -> "Endpoint":
        return self

    def __exit__(self, *_) -> None:
        return None

    def prepare(self, payload: str, streamed: bool) -> None:
        """Prepare the next request without sending it. Calling this before ``post`` is optional."""

    def post(self, payload: str, streamed: bool, timeout_seconds: int) -> Reply:
        """Send one JSON request without retrying and return the response or error."""
        raise NotImplementedError


class HttpEndpoint(Endpoint):
    """HTTP endpoint with bearer authentication, configured by executor environment variables.

    The API key is read only inside tasks, so it never appears in a query plan or task closure, and
    it is masked in responses and error messages. Missing settings fail the job rather than each
    request. Use ``keyless`` for services without authentication, since a placeholder key would be
    masked in answers. ``session_factory`` can supply a ``requests`` session with proxies,
    certificates or adapters.
    """

    def __init__(
        self,
        session_factory: Callable[[], "requests.Session"] | None = None,
        keyless: bool = False,
    ):
        if requests is None:
            raise ImportError("calling a chat service needs the requests package")
        self._new_session = session_factory or requests.Session
        self._keyless = keyless

    def settings(self) -> tuple[str, str | None]:
        """Return the base URL and API key. Override this to load them from a secret store."""
        required_vars = (
            [BASE_URL_ENV_VAR] if self._keyless else [BASE_URL_ENV_VAR, API_KEY_ENV_VAR]
        )
        values = {name: os.getenv(name, "").strip() for name in required_vars}
        if missing_vars := [name for name in required_vars if not values[name]]:
            raise RuntimeError(
                f"set {' and '.join(missing_vars)} in the executors' environment"
            )
        return values[BASE_URL_ENV_VAR], values.get(API_KEY_ENV_VAR)

    def __enter__(self) -> "HttpEndpoint":
        base_url, self._key = self.settings()
        self._url = f"{base_url.rstrip('/')}/chat/completions"
        self._session, self._prepared = self._new_session(), {}
        if self._key:
            self._session.headers["Authorization"] = f"Bearer {self._key}"
        self._session.headers["Content-Type"] = "application/json"
        return self

    def __exit__(self, *_) -> None:
        self._session.close()
        del self._session, self._key, self._prepared

    def prepare(self, payload: str, streamed: bool) -> None:
        session, self._prepared = self._session, {}
        # Session subclasses may override ``post`` or ``request``, which ``send`` would bypass.
        if type(session) is requests.Session:
            request = requests.Request("POST", self._url, data=payload.encode())
            prepared = session.prepare_request(request)
            options = session.merge_environment_settings(
                prepared.url, {}, streamed, None, None
            )
            self._prepared[payload, streamed] = partial(
                session.send, prepared, **options
            )

    def post(self, payload: str, streamed: bool, timeout_seconds: int) -> Reply:
        status = None
        buffer = bytearray()
        error_kind = None
        error_detail = None
        try:
            response = self._send(payload, streamed, timeout_seconds)
            with closing(response):
                status = response.status_code
                for chunk in response.iter_content(chunk_size=1024):
                    search_start = max(len(buffer) - 64, 0)
                    buffer += chunk
                    # The server may keep the connection open after the [DONE] marker.
                    if streamed and _SSE_DONE_PATTERN.search(buffer, search_start):
                        break
        except requests.Timeout as error:
            error_kind, error_detail = "timeout", str(error)
        except requests.ConnectionError as error:
            error_kind, error_detail = "connection", str(error)
        except Exception as error:
            error_kind, error_detail = "unknown", str(error)
        body = None if status is None else buffer.decode(errors="replace")
        return Reply(status, self._mask(body), error_kind, self._mask(error_detail))

    def _send(
        self, payload: str, streamed: bool, timeout_seconds: int
    ) -> "requests.Response":
        if send := self._prepared.pop((payload, streamed), None):
            return send(timeout=timeout_seconds)
        return self._session.post(
            self._url, data=payload.encode(), stream=streamed, timeout=timeout_seconds
        )

    def _mask(self, text: str | None) -> str | None:
        return mask_body(text, self._key) if text and self._key else text


class EchoEndpoint(Endpoint):
    """Stub endpoint that echoes each question, for end-to-end dry runs with no API cost.

    Reported usage is one token per character of the question and the answer.
    """

    _CHUNK_CHARACTERS = 16

    def post(self, payload: str, streamed: bool, timeout_seconds: int) -> Reply:
        request = json.loads(payload)
        text = request["messages"][0]["content"] or ""
        usage = {"total_tokens": 2 * len(text)}
        if not request.get("stream"):
            completion = {"choices": [{"message": {"content": text}}], "usage": usage}
            return Reply(HTTP_OK, json.dumps(completion))
        size = self._CHUNK_CHARACTERS
        deltas = [
            {"content": text[start : start + size]}
            for start in range(0, len(text), size)
        ]
        chunks = [{"choices": [{"delta": delta}]} for delta in deltas]
        events = [
            *map(json.dumps, chunks),
            json.dumps({"choices": [], "usage": usage}),
            "[DONE]",
        ]
        return Reply(HTTP_OK, "".join(f"{DATA_PREFIX}{event}\n\n" for event in events))
