"""Fake HTTP connections backed by a handler function, so the real client runs without a socket."""

import http.client
import io
import json
from dataclasses import dataclass

# Simulate a server that silently closes the connection after this many requests.
_EXCHANGES_PER_CONNECTION = 1


class _FakeSocket:
    def __init__(self, handler):
        self.respond = handler
        self.sent = b""
        self.exchanges = 0

    def sendall(self, data):
        self.sent += data

    def makefile(self, mode):
        head, _, content = self.sent.partition(b"\r\n\r\n")
        self.sent, self.exchanges = b"", self.exchanges + 1
        if self.exchanges > _EXCHANGES_PER_CONNECTION:
            return io.BytesIO()
        status, body = self.respond(head.decode(), content)
        return io.BytesIO(
            f"HTTP/1.1 {status} X\r\nContent-Length: {len(body.encode())}\r\n\r\n{body}".encode()
        )

    def close(self):
        pass


class _FakeConnection(http.client.HTTPConnection):
    def __init__(self, handler):
        super().__init__("gateway.invalid")
        self.respond = handler

    def connect(self):
        self.sock = _FakeSocket(self.respond)


@dataclass(frozen=True)
class ScriptedGateway:
    """Fake gateway that returns a receipt unless a keyword in the request token triggers a failure."""

    key_answer: tuple = (
        200,
        '{"key_id":"remote","algorithm":"rsa","status":"current"}',
    )

    def __call__(self, url, timeout):
        return _FakeConnection(self.respond)

    def respond(self, head, content):
        if head.startswith("GET /base/v1/signing-key/current "):
            return self.key_answer
        assert (
            head.startswith("POST /base/v1/publications ")
            and "Content-Type: application/json" in head
        )
        token = json.loads(content)["request_token"]
        if "silent" in token:
            raise TimeoutError
        if "busy" in token:
            return 503, "<html>"
        response_token = "another" if "confused" in token else token
        return 200, json.dumps(
            {
                "publication_id": f"id of {token}",
                "request_token": response_token,
                "status": "PUBLISHED",
            }
        )
