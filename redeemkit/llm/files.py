"""Binary files in the cluster's shared folder, written and read by tasks.

Paths are plain paths or URIs (``file:///...``, ``hdfs://...``, ``s3://...``).
A task never reuses a name, so a repeated or speculative attempt cannot damage
what another one wrote; only files that a job's manifest lists count.
"""

from __future__ import annotations

import functools
import uuid

from pyarrow import fs


@functools.lru_cache(maxsize=64)
def _located(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def new_file(folder: str, stem: str, suffix: str) -> tuple[str, object]:
    """Opens a new file for writing; returns its path and the stream."""
    system, inner = _located(folder)
    system.create_dir(inner, recursive=True)
    name = f"{stem}-{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", system.open_output_stream(f"{inner}/{name}", compression=None)


@functools.lru_cache(maxsize=16)
def _opened(path: str):
    system, inner = _located(path)
    return system.open_input_file(inner)


def read_range(path: str, offset: int, length: int) -> bytes:
    """``length`` bytes from ``offset`` on.  Recently used files stay open."""
    return _opened(path).read_at(length, offset)
