"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table stores the frame sizes in a skippable frame, so any Zstandard tool decompresses the
file to the concatenated frame contents.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from wardbook.llm.support.arrays import offsets_from_sizes

# Magic numbers and binary layouts for the seek table.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_TABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_HAS_CHECKSUMS = 0x80


class SeekableWriter:
    """Buffers whole records into frames, flushing each frame once it reaches `frame_bytes`."""

    def __init__(self, file: pa.NativeFile, frame_bytes: int, level: int):
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._open_frame = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset within the uncompressed frame."""
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        if self._open_frame:
            self._end_frame()
        table = b"".join(
            [*self._entries, _FOOTER.pack(len(self._entries), 0, _SEEKABLE_MAGIC)]
        )
        self._file.write(_TABLE_HEADER.pack(_SKIPPABLE_MAGIC, len(table)) + table)

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._open_frame)
        self._file.write(compressed)
        self._entries.append(_ENTRY.pack(len(compressed), len(self._open_frame)))
        self._open_frame.clear()


class SeekableReader:
    """Provides random access to frames using the seek table at the end of the file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = max(file.size() - _FOOTER.size, 0)
        footer = file.read_at(_FOOTER.size, footer_offset).rjust(_FOOTER.size)
        num_frames, descriptor, magic = _FOOTER.unpack(footer)
        if magic != _SEEKABLE_MAGIC:
            raise ValueError(
                "the file has no seek table; it is cut short or of another format"
            )
        fields_per_entry = 3 if descriptor & _HAS_CHECKSUMS else 2
        table_bytes = 4 * fields_per_entry * num_frames
        table = np.frombuffer(
            file.read_at(table_bytes, footer_offset - table_bytes), "<u4"
        )
        self._offsets = offsets_from_sizes(table[::fields_per_entry]).tolist()

    def frame(self, index: int) -> bytes:
        start, stop = self._offsets[index : index + 2]
        return self._decompressor.decompress(self._file.read_at(stop - start, start))
