"""WARC 1.1 record serialization and Zstandard framing for `.warc.zst` files."""

import base64
import hashlib
import string
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import zstandard

# The header of the skippable dictionary frame is this magic number followed by the dictionary size.
_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER_FORMAT = "<II"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 16 << 10


def build_page_record(page: dict, warc_date: str) -> bytes:
    """Build a WARC record from a page's `page_id`, `url`, `payload`, `is_revisit` and, for revisits, `refers_to`."""
    payload = page["payload"]
    is_revisit = page["is_revisit"]
    digest = _digest(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block += b"" if is_revisit else payload
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or _NO_URL, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(page["refers_to"], digest)
        headers["Refers-To-Page-ID"] = page["refers_to"]
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{header_text}\r\n".encode(), block, _BLANK_LINE])


def parse_record(record: bytes) -> dict:
    """Parse a WARC record into a page dict. Raise `ValueError` on a length or digest mismatch."""
    warc_header, _, body = record.partition(_BLANK_LINE)
    headers = _parse_headers(warc_header)
    if not warc_header.startswith(b"WARC/") or len(body) != int(
        headers["content-length"]
    ) + len(_BLANK_LINE):
        raise ValueError("A frame does not hold exactly one WARC record.")
    http_header, _, payload = body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)
    is_revisit = headers["warc-type"] == "revisit"
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    if not is_revisit and _digest(payload) != digest:
        raise ValueError(
            f"The payload of {headers['warc-record-id']} does not have its digest."
        )
    return {
        "page_id": int(headers["page-id"]) if "page-id" in headers else None,
        "url": headers["warc-target-uri"],
        "record_type": headers["warc-type"],
        "refers_to": int(headers["refers-to-page-id"]) if is_revisit else None,
        "payload_bytes": (
            int(_parse_headers(http_header)["content-length"])
            if is_revisit
            else len(payload)
        ),
        "payload_digest": digest,
        "payload": None if is_revisit else payload,
    }


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the dictionary at the start of an archive."""
    return (
        struct.pack(_FRAME_HEADER_FORMAT, _DICTIONARY_MAGIC, len(dictionary))
        + dictionary
    )


def iter_archive_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield an archive's records one at a time, decompressed with its embedded dictionary."""
    magic, dict_size = struct.unpack(
        _FRAME_HEADER_FORMAT, stream.read(struct.calcsize(_FRAME_HEADER_FORMAT))
    )
    if magic != _DICTIONARY_MAGIC:
        raise ValueError("The archive does not start with a dictionary frame.")
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(stream.read(dict_size))
    )
    buffer = b""
    while buffer := buffer or stream.read(_READ_BYTES):
        frame_decoder = decompressor.decompressobj()
        chunks = [frame_decoder.decompress(buffer)]
        while not frame_decoder.eof:
            if not (buffer := stream.read(_READ_BYTES)):
                raise ValueError("The archive ends inside a record.")
            chunks.append(frame_decoder.decompress(buffer))
        buffer = frame_decoder.unused_data
        yield b"".join(chunks)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in header_bytes.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}
