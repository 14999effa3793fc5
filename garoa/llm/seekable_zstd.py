"""Reader and writer for the Zstandard seekable format: independent frames plus a seek table.

The seek table is a skippable frame, so any Zstandard decoder reads the file as an ordinary stream.
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard

from garoa.llm.arrays import lengths_to_offsets

# Magic numbers, and struct formats for the seek table's header, entries and footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEAD, _ENTRY, _FOOTER = "<II", "<II", "<IBI"
_CHECKSUM_FLAG = 0x80


class FrameWriter:
    """Groups records into frames of about ``frame_bytes``. Records never span frames."""

    def __init__(self, stream: BinaryIO, frame_bytes: int, level: int = 3) -> None:
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._pending, self._entries = bytearray(), []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and uncompressed offset within that frame."""
        if len(self._pending) + len(record) > self._frame_bytes:
            self._flush()
        location = len(self._entries), len(self._pending)
        self._pending += record
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._flush()
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join(self._entries) + footer
        self._stream.write(
            struct.pack(_HEAD, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _flush(self) -> None:
        if self._pending:
            frame = self._compressor.compress(self._pending)
            self._stream.write(frame)
            self._entries.append(struct.pack(_ENTRY, len(frame), len(self._pending)))
            self._pending.clear()


class FrameReader:
    """Provides random access to individual frames."""

    def __init__(self, stream: BinaryIO) -> None:
        footer_offset = stream.seek(0, 2) - struct.calcsize(_FOOTER)
        stream.seek(footer_offset)
        count, flags, magic = struct.unpack(_FOOTER, stream.read())
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the file does not end in a seek table")
        fields = 3 if flags & _CHECKSUM_FLAG else 2
        stream.seek(footer_offset - 4 * fields * count)
        entries = np.frombuffer(stream.read(4 * fields * count), "<u4").reshape(
            count, fields
        )
        self._stream = stream
        self._offsets = lengths_to_offsets(entries[:, 0]).tolist()
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def frame(self, index: int) -> bytes:
        """Decompress the frame at ``index`` and verify its checksum."""
        start, end = self._offsets[index : index + 2]
        self._stream.seek(start)
        return self._decompressor.decompress(self._stream.read(end - start))
