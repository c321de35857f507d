"""Tests for HttpEndpoint. The URL, API key and responses are fake, and no socket is opened."""

import io
import json
import sys
import time
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from scoreloom.sources.endpoint import (
    API_KEY_ENV_VAR,
    BASE_URL_ENV_VAR,
    HttpEndpoint,
    Reply,
)
from tests.support import rows

requests = pytest.importorskip("requests")
cloudpickle.register_pickle_by_value(sys.modules[__name__])

API_KEY = "made-up-key-123"


class FakeTransport(requests.adapters.BaseAdapter):
    """Transport adapter that records requests and returns a canned response or raises an error."""

    def __init__(self, outcome):
        super().__init__()
        self.outcome, self.seen = outcome, []

    def send(self, request, **options):
        self.seen.append((request, options))
        if isinstance(self.outcome, Exception):
            raise self.outcome
        response = requests.Response()
        response.status_code, response.raw = self.outcome
        return response

    def close(self):
        pass

    def session(self):
        session = requests.Session()
        session.mount("https://", self)
        return session

    def endpoint(self) -> HttpEndpoint:
        return HttpEndpoint(self.session)


class BrokenStream(io.BytesIO):
    def read(self, size=None):
        if chunk := super().read(size):
            return chunk
        raise requests.ConnectionError("reset")


@pytest.fixture
def service_settings(monkeypatch):
    monkeypatch.setenv(BASE_URL_ENV_VAR, "https://chat.invalid/v1/")
    monkeypatch.setenv(API_KEY_ENV_VAR, API_KEY)


def test_post_sends_expected_request(service_settings):
    transport = FakeTransport((200, io.BytesIO("答".encode())))
    with transport.endpoint() as endpoint:
        assert endpoint.post('{"q":"问"}', True, 60) == Reply(200, "答")
    ((request, options),) = transport.seen
    assert (request.method, request.url) == (
        "POST",
        "https://chat.invalid/v1/chat/completions",
    )
    assert request.headers["Authorization"] == f"Bearer {API_KEY}"
    assert request.headers["Content-Type"] == "application/json"
    assert request.body.decode() == '{"q":"问"}'
    assert (options["stream"], options["timeout"]) == (True, 60)


@pytest.mark.parametrize(
    ("outcome", "expected"),
    [
        (requests.ReadTimeout("slow"), Reply(None, None, "timeout", "slow")),
        (requests.ConnectTimeout("slow"), Reply(None, None, "timeout", "slow")),
        (requests.ConnectionError("down"), Reply(None, None, "connection", "down")),
        (
            ValueError(f"bad header {API_KEY}"),
            Reply(None, None, "unknown", "bad header ***"),
        ),
        (
            (401, io.BytesIO(f"wrong key {API_KEY}".encode())),
            Reply(401, "wrong key ***"),
        ),
        ((200, BrokenStream(b"data: {")), Reply(200, "data: {", "connection", "reset")),
        ((200, BrokenStream(b"data: [DONE]\n")), Reply(200, "data: [DONE]\n")),
    ],
)
def test_http_failures_return_redacted_replies_without_retry(
    service_settings, outcome, expected
):
    transport = FakeTransport(outcome)
    with transport.endpoint() as endpoint:
        assert endpoint.post("{}", True, 60) == expected
    assert len(transport.seen) == 1


def test_keyless_endpoint_skips_auth_header_and_redaction(service_settings):
    transport = FakeTransport((200, io.BytesIO(b"anything")))
    with HttpEndpoint(transport.session, keyless=True) as endpoint:
        assert endpoint.post("{}", False, 30).body == "anything"
    assert "Authorization" not in transport.seen[0][0].headers


class TaggingSession(requests.Session):
    def request(self, *args, **options):
        return super().request(*args, **options, headers={"X-Tag": "own"})


@pytest.mark.parametrize("streamed", [False, True])
@pytest.mark.parametrize("new_session", [requests.Session, TaggingSession])
def test_prepare_does_not_send_or_alter_request(
    service_settings, new_session, streamed
):
    transport = FakeTransport(requests.ConnectionError("down"))
    session = new_session()
    session.mount("https://", transport)
    session.proxies, session.cert = {"https": "https://proxy.invalid"}, "client.pem"
    with HttpEndpoint(lambda: session) as endpoint:
        for cookie_value in "12":
            session.cookies["visit"], transport.seen = cookie_value, []
            endpoint.prepare('{"q":"问"}', streamed)
            assert not transport.seen
            for _ in range(2):
                endpoint.post('{"q":"问"}', streamed, 60)
            prepared, direct = (
                (req.method, req.url, req.headers, req.body, options)
                for req, options in transport.seen
            )
            assert prepared == direct


def test_api_key_is_not_serialized_with_endpoint(service_settings):
    assert API_KEY.encode() not in cloudpickle.dumps(HttpEndpoint())


def test_missing_settings_raise(monkeypatch):
    monkeypatch.delenv(API_KEY_ENV_VAR, raising=False)
    with pytest.raises(RuntimeError, match=API_KEY_ENV_VAR), HttpEndpoint():
        pass


class RejectedKeyEndpoint(HttpEndpoint):
    def __init__(self):
        super().__init__(
            lambda: FakeTransport(
                (401, io.BytesIO(f"bad key {API_KEY}".encode()))
            ).session()
        )

    def settings(self):
        return "https://chat.invalid/v1", API_KEY


class SigningClient(HttpEndpoint):
    """Endpoint that signs each request and always gets a connection error."""

    def __init__(self, signer):
        def create_session():
            session = FakeTransport(requests.ConnectionError("down")).session()
            session.auth = signer
            return session

        super().__init__(create_session)

    def settings(self):
        return "https://chat.invalid/v1", API_KEY


class KeyEchoingService(HttpEndpoint):
    """Endpoint that echoes the API key: Unicode-escaped, or one character per chunk if streamed."""

    def __init__(self, key: str):
        self.key, self.wire = key, FakeTransport(None)
        super().__init__(lambda: self.wire.session())

    def settings(self):
        return "https://chat.invalid/v1", self.key

    def post(self, payload, streamed, timeout_seconds):
        escaped = "".join(f"\\u{ord(char):04x}" for char in self.key)
        body = f'{{"choices":[{{"message":{{"content":"<{escaped}>"}}}}],"id":"{self.key}"}}'
        if streamed:
            deltas = [
                [{"delta": {"content": text}} for text in (char, "-")]
                for char in f"<{self.key}>"
            ]
            body = "".join(
                f"data: {json.dumps({'choices': choices})}\n\n" for choices in deltas
            )
        self.wire.outcome = 200, io.BytesIO(body.encode())
        return super().post(payload, streamed, timeout_seconds)
