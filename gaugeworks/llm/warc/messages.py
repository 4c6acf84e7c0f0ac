"""Parse and decode the HTTP messages in WARC response and request records."""

import re
import zlib

# Guard against decompression bombs: a few compressed kilobytes can expand beyond a task's memory.
MAX_INFLATED_BYTES = 2**28

_CHUNK_HEADER = re.compile(rb"(?:\A|\r?\n)([0-9A-Fa-f]{1,15})[ \t]*(?:;.*)?\r?\n")


def split_http(block: bytes) -> tuple[int | None, bytes, bytes]:
    """Split an HTTP message into its status code (responses only), raw head and raw body."""
    status_match = re.match(rb"HTTP/[\d.]+ (\d{3})", block)
    separator = re.search(rb"\r?\n\r?\n", block)
    head_end = separator.end() if separator else len(block)
    return status_match and int(status_match[1]), block[:head_end], block[head_end:]


def decode_body(head: bytes, body: bytes) -> bytes | None:
    """Decode the body according to the chunked, gzip or deflate encodings declared in `head`.

    Return None if an encoding is unsupported, or the body is corrupt or decompresses to more than `MAX_INFLATED_BYTES`.
    """
    header_values = (
        re.findall(rb"(?m)^%b-encoding:(.*)" % kind, head.lower())
        for kind in (b"content", b"transfer")
    )
    encodings = [
        encoding
        for values in header_values
        for encoding in re.findall(rb"[^\s,]+", b",".join(values))
    ]
    decoders = {b"identity": bytes, b"chunked": _dechunk} | dict.fromkeys(
        (b"gzip", b"x-gzip", b"deflate"), _decompress
    )
    try:
        for encoding in reversed(encodings):
            body = decoders[encoding](body)
    except (KeyError, ValueError, zlib.error):
        return None
    return body


def _dechunk(body: bytes) -> bytes:
    chunks, offset = [], 0
    while chunk_header := _CHUNK_HEADER.match(body, offset):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        offset = chunk_header.end() + size
        chunks.append(body[chunk_header.end() : offset])
    raise ValueError("The body ends before its last chunk.")


def _decompress(body: bytes) -> bytes:
    # Adding 32 to wbits auto-detects zlib and gzip headers.
    decompressor = zlib.decompressobj(zlib.MAX_WBITS + 32)
    decompressed = decompressor.decompress(body, MAX_INFLATED_BYTES)
    if body and not decompressor.eof or decompressor.unused_data.strip():
        raise ValueError("The body is not one whole stream of an acceptable size.")
    return decompressed
