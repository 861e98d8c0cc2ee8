"""Binary files in a folder that the whole cluster shares."""

from __future__ import annotations

import re

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path in it.

    Takes plain local paths, ``file:`` addresses with one or three slashes,
    and the addresses that Arrow knows, such as ``hdfs://`` and ``s3://``.
    """
    if re.match(r"file:/(?!/)", path):
        path = "file://" + path[5:]
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]+://", path):
        return fs.FileSystem.from_uri(path.rstrip("/"))
    return fs.LocalFileSystem(), path.rstrip("/")


def write_bytes(path: str, data: bytes) -> None:
    """Write a small file whole, making its folder."""
    system, name = locate(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    with system.open_output_stream(name) as out:
        out.write(data)


def read_bytes(path: str) -> bytes:
    system, name = locate(path)
    with system.open_input_stream(name) as source:
        return source.read()
