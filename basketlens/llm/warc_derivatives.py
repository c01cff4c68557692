"""Deriving metadata and plain-text records from archived web responses.

Each response record of a web archive (WARC 1.1) gives two new records: a
``metadata`` record with what the server said about the page, and, for HTML and
plain text, a ``conversion`` record with the page's text.  Both refer to the
response by its record id and keep its target, date and payload digest.  New
record ids follow from the source id, so a repeated task makes the same ones.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD = (
    "record_id string, warc_type string, refers_to string, target_uri string, warc_date string, "
    "source_digest string, block_digest string, headers map<string,string>, block string"
)
_ARROW = pa.schema([
    *((n, pa.string()) for n in ("record_id", "warc_type", "refers_to", "target_uri", "warc_date", "source_digest", "block_digest")),
    ("headers", pa.map_(pa.string(), pa.string())), ("block", pa.string()),
])
#: Elements whose content is not shown, and comments.
_UNSEEN = ("script", "style", "noscript", "template", "head")
_UNSEEN_START = re.compile(rf"<(?:!--|({'|'.join(_UNSEEN)})\b)", re.I)
_UNSEEN_END = {name: re.compile(rf"</{name}\s*>", re.I) for name in _UNSEEN} | {"!--": re.compile("-->")}
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|nav|header|footer|main|aside|blockquote|pre)\b[^>]*>", re.I)
_TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
_CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.I)


def digest(block: bytes) -> str:
    """A digest as archives write it: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def split_http(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """Status line, headers by lower-case name, and body.  Repeated headers are
    joined by commas.  Without a blank line all of it counts as the head."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            headers[name] = f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
    return status, headers, body


def plain_body(headers: dict[str, str], body: bytes) -> bytes:
    """The body without chunked transfer or gzip and deflate compression.  What
    does not decode is returned as it came."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        parts, rest = [], body
        while match := re.match(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n", rest):
            size = int(match[1], 16)
            parts.append(rest[match.end() : match.end() + size])
            rest = rest[match.end() + size + 2 :]
            if not size:
                break
        body = b"".join(parts) if parts else body
    try:
        match headers.get("content-encoding", "").lower():
            case "gzip" | "x-gzip":
                return gzip.decompress(body)
            case "deflate":
                return zlib.decompress(body)
    except (OSError, EOFError, zlib.error):
        pass
    return body


def page_text(page: str) -> str:
    """The visible text of an HTML page: one line for each block, white space
    within it folded."""
    page = " ".join(_seen(page).split())
    last = page.rfind(">") + 1  # no tag ends after it
    page = _TAG.sub("", _BREAK.sub("\n", page[:last])) + page[last:]
    lines = (" ".join(line.split()) for line in html.unescape(page).split("\n"))
    return "\n".join(line for line in lines if line)


def _seen(page: str) -> str:
    """The page without comments and elements that are not shown, in one forward
    scan.  Where the end of one kind is missing, it is not looked for again."""
    kept, done, at, endless = [], 0, 0, set()
    while start := _UNSEEN_START.search(page, at):
        kind, at = (start[1] or "!--").lower(), start.end()
        if kind in endless:
            continue
        if end := _UNSEEN_END[kind].search(page, at):
            kept += page[done : start.start()], " "
            done = at = end.end()
        else:
            endless.add(kind)
    return "".join(kept) + page[done:]


def _record(kind: str, source: dict, block: str, content_type: str) -> dict:
    raw = block.encode()
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source['record_id']} {kind}')}>"
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": source["record_id"], "WARC-Target-URI": source["target_uri"],
        "WARC-Date": source["warc_date"], "WARC-Block-Digest": digest(raw), "Content-Type": content_type, "Content-Length": str(len(raw)),
    }
    return dict(
        record_id=record_id, warc_type=kind, refers_to=source["record_id"], target_uri=source["target_uri"], warc_date=source["warc_date"],
        source_digest=source["digest"], block_digest=fields["WARC-Block-Digest"], headers=[(k, v) for k, v in fields.items() if v is not None], block=block,
    )


def derive(source: dict) -> Iterator[dict]:
    """The records that follow from one response (``record_id``, ``target_uri``,
    ``warc_date``, ``payload_digest``, ``block``)."""
    status, headers, body = split_http(source["block"] or b"")
    source = source | {"digest": source["payload_digest"] or digest(body)}
    lines = [f"http-status-line: {status}", *(f"http-header-{n}: {v}" for n, v in headers.items()), f"source-payload-digest: {source['digest']}"]
    yield _record("metadata", source, "".join(f"{line}\r\n" for line in lines), "application/warc-fields")
    kind = headers.get("content-type", "").lower()
    if kind.startswith(("text/html", "application/xhtml", "text/plain")):
        raw = plain_body(headers, body)
        charset = _CHARSET.search(kind) or _CHARSET.search(raw[:1024].decode("latin-1"))
        try:
            text = raw.decode(charset[1] if charset else "utf-8", "replace")
        except LookupError:  # a character set that does not exist
            text = raw.decode("utf-8", "replace")
        yield _record("conversion", source, text if kind.startswith("text/plain") else page_text(text), "text/plain; charset=UTF-8")


def build_derivatives(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records for every response record.

    ``responses`` has ``record_id``, ``target_uri``, ``warc_date`` and
    ``payload_digest`` as text, and ``block``, the archived HTTP message, as
    binary; other columns are ignored.  Responses without an id are left out,
    as nothing could refer to them.  A null block is an empty message, which
    gives a metadata record only; a missing digest is computed.  Repeated
    responses give repeated records.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = [record for source in batch.slice(at, 500).to_pylist() for record in derive(source)]
                yield pa.RecordBatch.from_pylist(rows, _ARROW)

    columns = ("record_id", "target_uri", "warc_date", "payload_digest")
    return responses.where("record_id is not null").select(*columns, F.col("block").cast("binary").alias("block")).mapInArrow(run, RECORD)
