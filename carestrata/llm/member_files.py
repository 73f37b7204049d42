"""Multi-member gzip files that tasks write sequentially and read by byte range."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from contextlib import AbstractContextManager

from carestrata.lake.files import resolve_uri

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_WRITE_BUFFER_BYTES = 1 << 20
_MAX_OPEN_FILES = 16


class MemberWriter:
    """Writes gzip members to a hidden temporary file, then publishes it under a content-addressed name.

    A failed task therefore leaves no visible partial file, and a retry cannot change bytes that are already referenced.
    """

    def __init__(self, folder_uri: str, level: int):
        self._files, self._folder = resolve_uri(folder_uri)
        self._files.create_dir(self._folder)
        self._draft = f"{self._folder}/.{uuid.uuid4().hex}.draft"
        self._sink = self._files.open_output_stream(
            self._draft, compression=None, buffer_size=_WRITE_BUFFER_BYTES
        )
        self._digest = hashlib.sha256()
        self._level = level
        self.size = 0

    def append(self, content: bytes) -> tuple[int, int]:
        """Append ``content`` as one gzip member, and return its offset and compressed length."""
        member = zlib.compress(content, self._level, _GZIP_WBITS)
        self._sink.write(member)
        self._digest.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def publish(self, suffix: str) -> str:
        """Close the file, move it to its content-addressed name, and return that name."""
        self._sink.close()
        file_name = self._digest.hexdigest()[:32] + suffix
        self._files.move(self._draft, f"{self._folder}/{file_name}")
        return file_name


class MemberReader(AbstractContextManager):
    """Reads individual gzip members from the files in one folder, with an LRU cache of open file handles."""

    def __init__(self, folder_uri: str):
        self._files, self._folder = resolve_uri(folder_uri)
        self._open = {}

    def read(self, file_name: str, offset: int, length: int) -> bytes:
        handle = self._open.pop(file_name, None) or self._files.open_input_file(
            f"{self._folder}/{file_name}"
        )
        self._open[file_name] = handle
        if len(self._open) > _MAX_OPEN_FILES:
            self._open.pop(next(iter(self._open))).close()
        return zlib.decompress(handle.read_at(length, offset), _GZIP_WBITS)

    def __exit__(self, *_) -> None:
        for handle in self._open.values():
            handle.close()
