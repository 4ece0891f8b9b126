"""File I/O for Python tasks on executors, where Spark's readers are unavailable.

Uses PyArrow to access local and mounted directories, HDFS, S3 and Google Cloud Storage.
"""

from __future__ import annotations

import re
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_URI_PATTERN = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?(/.*)", re.DOTALL)
# Maps Hadoop URI schemes to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped Hadoop-style path to a PyArrow filesystem and the path within it."""
    scheme, host, fs_path = (
        uri.groups() if (uri := _URI_PATTERN.fullmatch(path)) else ("file", "", path)
    )
    if scheme == "file":
        return fs.LocalFileSystem(), fs_path
    return fs.FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(scheme, scheme)}://{host or ''}{quote(fs_path)}"
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, fs_path = locate(path)
    return filesystem.open_input_file(fs_path)


def create_file(path: str) -> pa.NativeFile:
    """Open a new file for writing, creating parent directories as needed."""
    filesystem, fs_path = locate(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    return filesystem.open_output_stream(fs_path, compression=None)


def list_folder(folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    filesystem, fs_path = locate(folder)
    entries = filesystem.get_file_info(fs.FileSelector(fs_path, allow_not_found=True))
    return sorted(entry.base_name for entry in entries)


class FileBytes:
    """A file reader that supports bytes-like slicing and buffers only one window at a time."""

    def __init__(self, path: str, window_bytes: int = 2**20) -> None:
        self._file = open_file(path)
        self._window_bytes = window_bytes
        self._size = self._file.size()
        self._start = 0
        self._window = b""

    def __enter__(self) -> FileBytes:
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> bytes:
        start, stop, _ = byte_range.indices(self._size)
        if start >= stop:
            return b""
        if start < self._start or stop > self._start + len(self._window):
            self._window = self._file.read_at(
                max(stop - start, self._window_bytes), start
            )
            self._start = start
        return self._window[start - self._start : stop - self._start]
