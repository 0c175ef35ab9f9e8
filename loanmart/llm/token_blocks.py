"""Token file format: a sequence of blocks that can each be validated and decoded independently.

All numbers are little-endian, and documents never span blocks. Block layout:

======================  ==========================================================================
header                  ``TKB1``, vocabulary size, document count, payload bytes, token id CRC-32
document table          document ids (int64), then null flags (uint8), then token counts (uint32)
payload                 compressed token ids, see :mod:`loanmart.llm.range_coder`
trailer                 CRC-32 of all of the above
======================  ==========================================================================
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Sequence

import numpy as np

from loanmart.llm.range_coder import compress, decompress

_MAGIC = b"TKB1"
_HEADER = struct.Struct("<4sIIQI")
_TRAILER = struct.Struct("<I")
_TABLE_DTYPES = ("<i8", "u1", "<u4")

Document = tuple[int | None, np.ndarray]
"""A ``(doc_id, token_ids)`` pair."""


class CorruptBlockError(ValueError):
    """Raised when a block's bytes or decoded token ids fail checksum validation."""


def ids_checksum(token_ids: np.ndarray) -> int:
    """Compute the CRC-32 of token ids encoded as little-endian uint32."""
    return zlib.crc32(token_ids.astype("<u4"))


def pack_block(documents: Sequence[Document], vocab_size: int) -> bytes:
    """Serialize one or more documents into a block."""
    token_ids = np.concatenate([tokens for _, tokens in documents])
    doc_table = zip(
        *((doc_id or 0, doc_id is None, len(tokens)) for doc_id, tokens in documents),
        strict=True,
    )
    columns = (
        np.array(column, dtype).tobytes()
        for column, dtype in zip(doc_table, _TABLE_DTYPES, strict=True)
    )
    payload = compress(token_ids, vocab_size)
    body = b"".join(
        [
            _HEADER.pack(
                _MAGIC,
                vocab_size,
                len(documents),
                len(payload),
                ids_checksum(token_ids),
            ),
            *columns,
            payload,
        ]
    )
    return body + _TRAILER.pack(zlib.crc32(body))


def unpack_block(block: bytes) -> list[Document]:
    """Deserialize a block into documents, validating its checksums."""
    body = block[: -_TRAILER.size]
    trailer = block[-_TRAILER.size :]
    if not body.startswith(_MAGIC) or trailer != _TRAILER.pack(zlib.crc32(body)):
        raise CorruptBlockError("The block does not match its checksum")
    _, vocab_size, doc_count, payload_size, checksum = _HEADER.unpack_from(body)
    columns, offset = [], _HEADER.size
    for dtype in _TABLE_DTYPES:
        columns.append(np.frombuffer(body, dtype, doc_count, offset))
        offset += columns[-1].nbytes
    raw_doc_ids, null_mask, lengths = columns
    token_ids = decompress(
        body[offset : offset + payload_size], int(lengths.sum()), vocab_size
    )
    if ids_checksum(token_ids) != checksum:
        raise CorruptBlockError("The decoded ids do not match their checksum")
    doc_ids = [
        None if is_null else doc_id
        for doc_id, is_null in zip(raw_doc_ids.tolist(), null_mask, strict=True)
    ]
    return list(
        zip(
            doc_ids,
            np.split(token_ids, np.cumsum(lengths[:-1], dtype=np.int64)),
            strict=True,
        )
    )
