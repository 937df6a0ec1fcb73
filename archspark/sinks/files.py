"""File access for writers that run inside tasks, and for small driver-side checks.

Executors write through ``pyarrow.fs`` (local disks, and S3 when pyarrow
is built with it); each file is written under a temporary name and then
moved into place, so a retried task replaces a file whole and a reader never
sees half a file.  Driver-side listing uses the cluster's Hadoop file system.
"""

from __future__ import annotations

import os
import uuid

import pyarrow.fs as pafs


def filesystem(uri: str):
    """``(filesystem, path)`` for a URI or a plain local path."""
    if uri.startswith("file:"):
        path = uri[len("file:"):]
        if path.startswith("//"):
            path = path[2:]
        return pafs.LocalFileSystem(), os.path.abspath(path)
    if "://" in uri:
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), os.path.abspath(uri)


def write_whole(uri: str, chunks) -> int:
    """Write ``chunks`` (bytes) to ``uri`` atomically; returns bytes written."""
    fs, path = filesystem(uri)
    parent = path.rsplit("/", 1)[0]
    fs.create_dir(parent, recursive=True)
    tmp = f"{parent}/.tmp-{uuid.uuid4().hex}"
    n = 0
    with fs.open_output_stream(tmp) as out:
        for chunk in chunks:
            out.write(chunk)
            n += len(chunk)
    fs.move(tmp, path)
    return n


class StreamingFile:
    """A file written line by line to a temporary name and moved into place on close."""

    def __init__(self, uri: str):
        self.fs, self.path = filesystem(uri)
        parent = self.path.rsplit("/", 1)[0]
        self.fs.create_dir(parent, recursive=True)
        self.tmp = f"{parent}/.tmp-{uuid.uuid4().hex}"
        self.out = self.fs.open_output_stream(self.tmp)

    def write(self, text: str) -> None:
        self.out.write(text.encode("utf-8"))

    def close(self) -> None:
        self.out.close()
        self.fs.move(self.tmp, self.path)


def hadoop_fs(spark, uri: str):
    """The Hadoop ``FileSystem`` and ``Path`` objects for ``uri`` (driver side)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def list_names(spark, uri: str) -> list[str]:
    """Names directly under ``uri`` (empty when it does not exist)."""
    fs, path = hadoop_fs(spark, uri)
    if not fs.exists(path):
        return []
    return [s.getPath().getName() for s in fs.listStatus(path)]


def exists(spark, uri: str) -> bool:
    fs, path = hadoop_fs(spark, uri)
    return bool(fs.exists(path))
