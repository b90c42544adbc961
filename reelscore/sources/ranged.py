"""Byte-range reads from shared storage, so that a task can process files of any size."""

import errno
import io
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem

RANGE_BYTES = 2**20


class StorageError(Exception):
    """Storage access failed. Not an `OSError`, which a zip reader would treat as corrupt data."""


@contextmanager
def open_ranged(uri: str) -> Iterator[BinaryIO]:
    """Open a seekable file on a mounted disk, HDFS, S3, Google Cloud Storage or Azure."""
    with _wrap_storage_errors(uri):
        file_system, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
        file = file_system.open_input_file(path)
    with file:
        yield io.BufferedReader(_RangeReader(file, uri), RANGE_BYTES)


def is_reachable(uri: str) -> bool:
    """Return whether `open_ranged`, which ignores the Hadoop configuration, can open the file."""
    try:
        with open_ranged(uri):
            return True
    except StorageError:
        return False


class _RangeReader(io.RawIOBase):
    def __init__(self, file: pa.NativeFile, uri: str):
        self.file = file
        self.uri = uri
        self.size = file.size()
        self.position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self.position, self.size)[whence]
        if position < 0:
            raise OSError(errno.EINVAL, "position before the start of the file")
        self.position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        if self.position >= self.size:
            return 0
        with _wrap_storage_errors(self.uri):
            data = self.file.read_at(
                min(len(buffer), self.size - self.position), self.position
            )
        buffer[: len(data)] = data
        self.position += len(data)
        return len(data)


@contextmanager
def _wrap_storage_errors(uri: str) -> Iterator[None]:
    try:
        yield
    except (OSError, ValueError, pa.ArrowException) as error:
        raise StorageError(f"cannot read {uri}: {error}") from error
