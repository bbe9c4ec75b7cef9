"""Build and parse WARC 1.1 records (ISO 28500). Two extension fields store the source page IDs."""

import base64
import hashlib
import re
import uuid
from typing import NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MISSING_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")


class Capture(NamedTuple):
    page_id: int | None
    url: str | None

    @property
    def target(self) -> str:
        """The URL, with unsafe characters percent-encoded to prevent header injection."""
        return _UNSAFE_IN_URL.sub(
            lambda match: quote(match[0]), self.url or _MISSING_URL
        )

    def record_id(self, warc_date: str, payload_digest: str) -> str:
        """Return a deterministic ID, so a revisit can reference a record from another task."""
        name = f"{self.target} {self.page_id} {warc_date} {payload_digest}"
        return uuid.uuid5(uuid.NAMESPACE_URL, name).urn


def build_record(
    capture: Capture, payload: bytes, warc_date: str, original: Capture | None = None
) -> tuple[str, bytes]:
    """Return the ID and bytes of a response, or of a revisit of `original` with the same payload."""
    digest = _labelled_digest(payload)
    record_id = capture.record_id(warc_date, digest)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _build_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": capture.target,
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _labelled_digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original.record_id(warc_date, digest)}>",
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": warc_date,
            "WARC-Refers-To-Page-ID": original.page_id,
        }
    return record_id, _build_header("WARC/1.1", fields) + block + _BLANK_LINE


def parse_record(record: bytes) -> dict:
    """Parse a WARC record into a dict. Raise ValueError on a block digest mismatch."""
    fields, body = _split_header(record)
    block = body[: int(fields["Content-Length"])]
    if _labelled_digest(block) != fields["WARC-Block-Digest"]:
        raise ValueError(f"the record {fields['WARC-Record-ID']} is damaged")
    http_headers, payload = _split_header(block)
    page_id = fields.get("WARC-Page-ID")
    original_id = fields.get("WARC-Refers-To-Page-ID")
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": base64.b32decode(
            fields["WARC-Payload-Digest"].split(":")[1]
        ).hex(),
        "payload": payload if fields["WARC-Type"] == "response" else None,
        "refers_to": original_id and int(original_id),
        "refers_to_record": fields.get("WARC-Refers-To", "").strip("<>") or None,
    }


def _labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _build_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _split_header(content: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = content.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body
