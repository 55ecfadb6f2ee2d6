"""Read and write the seekable Zstandard format: independent frames followed by a seek table.

The seek table is a skippable frame, so any Zstandard tool can decompress the whole file.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import xxhash
import zstandard

# Struct layouts and magic numbers from the format specification.
_TABLE_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<III"
_FOOTER_FORMAT = "<IBI"
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80


class BundleWriter:
    """Buffers records into frames of about `frame_bytes`. Records never span frames."""

    def __init__(self, frame_bytes: int, level: int) -> None:
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._pending = bytearray()
        self._frames: list[bytes] = []
        self._entries: list[bytes] = []
        self.compressed_bytes = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and uncompressed offset within that frame."""
        location = len(self._frames), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> list[bytes]:
        """Flush pending records and return the complete file as a list of byte chunks."""
        self._end_frame()
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._frames), _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        seek_table = b"".join([*self._entries, footer])
        return [
            *self._frames,
            struct.pack(_TABLE_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table)),
            seek_table,
        ]

    def _end_frame(self) -> None:
        content, self._pending = self._pending, bytearray()
        if content:
            frame = self._compressor.compress(content)
            self._frames.append(frame)
            self._entries.append(
                struct.pack(_ENTRY_FORMAT, len(frame), len(content), _checksum(content))
            )
            self.compressed_bytes += len(frame)


class BundleReader:
    """Reads individual frames using the file's seek table. Raises ValueError on corrupt data."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_offset = max(file.size() - struct.calcsize(_FOOTER_FORMAT), 0)
        footer = file.read_at(file.size() - footer_offset, footer_offset).rjust(
            struct.calcsize(_FOOTER_FORMAT)
        )
        num_frames, *flags_and_magic = struct.unpack(_FOOTER_FORMAT, footer)
        entries_size = num_frames * struct.calcsize(_ENTRY_FORMAT)
        if (
            flags_and_magic != [_CHECKSUM_FLAG, _SEEKABLE_MAGIC]
            or entries_size > footer_offset
        ):
            raise ValueError("the file doesn't end in a seek table with checksums")
        self._file = file
        self._entries = list(
            struct.iter_unpack(
                _ENTRY_FORMAT, file.read_at(entries_size, footer_offset - entries_size)
            )
        )
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _, _ in self._entries),
        ]

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        compressed_size, decompressed_size, checksum = self._entries[index]
        frame = self._file.read_at(compressed_size, self._starts[index])
        try:
            content = zstandard.decompress(frame, decompressed_size)
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {index} is damaged") from error
        if _checksum(content) != checksum:
            raise ValueError(f"frame {index} is damaged")
        return content


def _checksum(content: bytes | bytearray) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
