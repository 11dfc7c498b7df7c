"""Binary format of token record files and their offset indexes. All values are little-endian.

A ``.records`` file is a sequence of frames in the TFRecord layout::

    u64 payload length | u32 masked CRC-32C of length | payload | u32 masked CRC-32C of payload

    payload:  i64 doc_id | u8 doc_id presence flag | u8 bytes per id (2 or 4) | ids

The ``.index`` sidecar file has one ``INDEX_ENTRY`` per frame, so reading any frame takes one seek.
"""

import struct
from collections.abc import Sequence

import numpy as np

from flagfall.llm.checksums import masked_crc32c
from flagfall.llm.encoding import TOKEN_ID

# A frame's byte offset and size, and the number of tokens that precede it in the file.
INDEX_ENTRY = np.dtype([("offset", "<i8"), ("size", "<i8"), ("tokens_before", "<i8")])
FRAMING_BYTES = 16

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_PAYLOAD_HEADER = struct.Struct("<q?B")


class CorruptRecordError(ValueError):
    """Raised when a file's contents do not match its lengths, checksums or index."""


def serialize(doc_id: int | None, token_bytes: bytes) -> bytes:
    """Serialize a document to a payload, using two bytes per token id if all ids fit."""
    ids = np.frombuffer(token_bytes, TOKEN_ID)
    if ids.max(initial=0) < 2**16:
        ids = ids.astype("<u2")
    return (
        _PAYLOAD_HEADER.pack(doc_id or 0, doc_id is not None, ids.itemsize)
        + ids.tobytes()
    )


def deserialize(payload: bytes) -> tuple[int | None, bytes]:
    """Deserialize a payload into its ``doc_id`` and ``token_bytes``."""
    doc_id, has_id, width = _PAYLOAD_HEADER.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{width}", offset=_PAYLOAD_HEADER.size)
    return doc_id if has_id else None, ids.astype(TOKEN_ID).tobytes()


def frame(payloads: Sequence[bytes]) -> list[bytes]:
    """Wrap each payload in a frame with a length prefix and checksums."""
    lengths = [_LENGTH.pack(len(payload)) for payload in payloads]
    return [
        b"".join(
            [length, _CHECKSUM.pack(length_crc), payload, _CHECKSUM.pack(payload_crc)]
        )
        for length, length_crc, payload, payload_crc in zip(
            lengths, masked_crc32c(lengths), payloads, masked_crc32c(payloads)
        )
    ]


def unframe(frames: Sequence[bytes], source: str) -> list[bytes]:
    """Validate each frame's length and checksums, and return the payloads."""
    payloads = [
        data[_LENGTH.size + _CHECKSUM.size : -_CHECKSUM.size] for data in frames
    ]
    if frame(payloads) != list(frames):
        raise CorruptRecordError(f"A record of {source} fails its length or checksum")
    return payloads
