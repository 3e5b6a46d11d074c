"""WARC 1.1 records and the Zstandard WARC format: a dictionary in a leading skippable frame, then one frame per record."""

from __future__ import annotations

import base64
import hashlib
import io
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

_DICTIONARY_FRAME_MAGIC = (0x184D2A5D).to_bytes(4, "little")

# Dictionary training fails with too few samples and gains nothing from the tail of a very long sample.
_MIN_SAMPLES = 16
_SAMPLE_BYTES = 128 << 10


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def labelled_sha1(content: bytes) -> str:
    return f"sha1:{base32(hashlib.sha1(content).digest())}"


class Record(NamedTuple):
    headers: Mapping[str, str]
    block: bytes

    def __bytes__(self) -> bytes:
        headers = {
            **self.headers,
            "WARC-Block-Digest": labelled_sha1(self.block),
            "Content-Length": len(self.block),
        }
        header_text = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
        return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), self.block)


def train_dictionary(
    records: Sequence[bytes], max_bytes: int
) -> zstandard.ZstdCompressionDict:
    """Train a Zstandard dictionary, capped at ``max_bytes`` and a tenth of the sample size (with a 1 KiB floor)."""
    samples = [record[:_SAMPLE_BYTES] for record in records]
    size = max(min(max_bytes, sum(map(len, samples)) // 10), 1024)
    return zstandard.train_dictionary(
        size, samples * -(-_MIN_SAMPLES // len(samples)), k=256, d=8, split_point=1.0
    )


class ArchiveWriter:
    """Writes the dictionary frame, then compresses each record as a separate frame to allow random access."""

    def __init__(
        self, stream: BinaryIO, dictionary: zstandard.ZstdCompressionDict, level: int
    ):
        compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
            dictionary.as_bytes()
        )
        self._stream = stream
        self._size = stream.write(
            _DICTIONARY_FRAME_MAGIC
            + len(compressed_dict).to_bytes(4, "little")
            + compressed_dict
        )
        dictionary.precompute_compress(level=level)
        self._compressor = zstandard.ZstdCompressor(
            level, dictionary, write_checksum=True
        )

    def write(self, record: bytes) -> tuple[int, int]:
        """Write a record and return the offset and length of its frame."""
        length = self._stream.write(self._compressor.compress(record))
        self._size += length
        return self._size - length, length


def _create_decompressor(source: BinaryIO) -> zstandard.ZstdDecompressor:
    """Create a decompressor using the file's dictionary, if any, and position the file at its first record."""
    source.seek(0)
    if source.read(4) != _DICTIONARY_FRAME_MAGIC:
        source.seek(0)
        return zstandard.ZstdDecompressor()
    frame_data = source.read(int.from_bytes(source.read(4), "little"))
    dict_data = (
        zstandard.decompress(frame_data)
        if frame_data.startswith(zstandard.FRAME_HEADER)
        else frame_data
    )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dict_data))


def read_records(source: BinaryIO, offset: int | None = None) -> Iterator[Record]:
    """Stream records from the start of the file or from the frame at ``offset``. Raises on a corrupt record."""
    decompressor = _create_decompressor(source)
    if offset is not None:
        source.seek(offset)
    stream = io.BufferedReader(
        decompressor.stream_reader(source, read_across_frames=True, closefd=False)
    )
    while version := stream.readline():
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers.get("Content-Length", 0)))
        if not version.startswith(b"WARC/") or stream.read(4) != b"\r\n\r\n":
            raise ValueError("A WARC record is cut short or malformed")
        yield Record(headers, block)
