"""Files that tasks write to and read from the run's shared folder."""

from __future__ import annotations

from typing import BinaryIO

from pyarrow import fs


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it, of a path as Spark names it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def create(path: str) -> BinaryIO:
    """A new file to write to, in a folder that is made if need be."""
    system, inside = _located(path)
    system.create_dir(inside.rpartition("/")[0], recursive=True)
    return system.open_output_stream(inside, compression=None)


def read(path: str) -> bytes:
    system, inside = _located(path)
    with system.open_input_stream(inside, compression=None) as file:
        return file.read()
