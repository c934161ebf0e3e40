"""Binary files that tasks write and read themselves, on any store that PyArrow reaches."""

from __future__ import annotations

import os
import re
import shutil
import uuid
from collections.abc import Iterable
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyarrow import fs

_BUFFER_BYTES = 1 << 20


class ContentAddressedFile:
    """A file that is hidden until it is whole, and is then named after its content.

    A task that runs again thus writes the same name, or, if its rows came in another order, leaves
    alone the file that the first attempt's offsets point into.
    """

    def __init__(self, folder: str) -> None:
        self._store, self._folder = _locate(folder)
        self._store.create_dir(self._folder)
        self._draft = f"{self._folder}/_draft-{uuid.uuid4().hex}"
        self._stream = self._store.open_output_stream(self._draft, None, _BUFFER_BYTES)
        self._digest = xxhash.xxh3_64()
        self.size = 0

    def write(self, data: bytes) -> int:
        """Append ``data`` and return its offset."""
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)
        return self.size - len(data)

    def finish(self, stem: str, suffix: str) -> str:
        """Close the file and return its name."""
        self._stream.close()
        name = f"{stem}-{self._digest.hexdigest()}{suffix}"
        self._store.move(self._draft, f"{self._folder}/{name}")
        return name


def write_file(folder: str, stem: str, suffix: str, data: bytes) -> str:
    """Write a ``NewFile`` in one go and return its name."""
    file = ContentAddressedFile(folder)
    file.write(data)
    return file.finish(stem, suffix)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for range reads."""
    store, name = _locate(path)
    return store.open_input_file(name)


def list_parts(path: str) -> list[tuple[str, int]]:
    """The path and size of a file, or of a folder's files in the order of their numbers.

    Empty and hidden files are left out, and a path that does not exist has none.
    """
    store, name = _locate(path)
    if (entry := store.get_file_info(name)).is_file:
        return [(path, entry.size)] if entry.size else []
    entries = store.get_file_info(fs.FileSelector(name, allow_not_found=True))
    parts = [
        (f"{path}/{entry.base_name}", entry.size)
        for entry in entries
        if entry.is_file and entry.size and not entry.base_name.startswith(("_", "."))
    ]
    return sorted(parts, key=lambda part: (len(part[0]), part[0]))


def takes_range_writes(path: str) -> bool:
    """Whether several tasks can write to one file there, as on a mounted file system."""
    return path.startswith("file:")


def copy_into(target: str, offset: int, sources: Iterable[str]) -> None:
    """Write the bytes of ``sources`` from ``offset`` on, which is 0 without range writes."""
    store, name = _locate(target)
    if takes_range_writes(target):
        stream = open(os.open(name, os.O_WRONLY | os.O_CREAT, 0o666), "wb")
        stream.seek(offset)
    else:
        stream = store.open_output_stream(name, None)
    with stream:
        for source in sources:
            with open_file(source) as file:
                shutil.copyfileobj(file, stream, _BUFFER_BYTES)


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """Translate a full Hadoop path, which is not percent-encoded."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))
