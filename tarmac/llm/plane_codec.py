"""Chunk codec that stores token ids as independently compressed bit or byte planes.

Frequent tokens have small ids, so a block's high-order planes have much lower entropy than its
low-order planes and compress better separately. All integers are little-endian. Chunk layout:

    uint32  number of ids
    uint8   bits per plane, 1 or 8
    uint8   number of planes; all-zero high-order planes are omitted
    uint32  compressed size of each plane
    bytes   one checksummed zstandard frame per plane, least significant first
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard

PLANE_BITS = (1, 8)

_HEADER_FORMAT = "<IBB"


def pack_chunk(ids: np.ndarray, plane_bits: int, level: int) -> bytes:
    """Transpose a block of 32-bit ids into planes and compress them."""
    num_planes = -(-int(ids.max(initial=0)).bit_length() // plane_bits)
    byte_planes = np.ascontiguousarray(
        ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    )
    if plane_bits == 8:
        planes = byte_planes[:num_planes]
    else:
        planes = [
            np.packbits(byte_planes[bit // 8] & (1 << bit % 8))
            for bit in range(num_planes)
        ]
    compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
    frames = [compressor.compress(plane) for plane in planes]
    frame_sizes = struct.pack(f"<{num_planes}I", *map(len, frames))
    return b"".join(
        [
            struct.pack(_HEADER_FORMAT, len(ids), plane_bits, num_planes),
            frame_sizes,
            *frames,
        ]
    )


def read_chunk(file: BinaryIO) -> np.ndarray:
    """Read the ids of the chunk at the current file position and advance to the next chunk."""
    num_ids, plane_bits, num_planes = struct.unpack(
        _HEADER_FORMAT, file.read(struct.calcsize(_HEADER_FORMAT))
    )
    ids = np.zeros(num_ids, "<u4")
    for plane_index, size in enumerate(
        struct.unpack(f"<{num_planes}I", file.read(4 * num_planes))
    ):
        plane = np.frombuffer(zstandard.decompress(file.read(size)), np.uint8)
        if plane_bits == 1:
            plane = np.unpackbits(plane, count=num_ids)
        ids |= plane.astype("<u4") << (plane_index * plane_bits)
    return ids
