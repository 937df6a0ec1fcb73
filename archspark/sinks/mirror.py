"""Copies of stored objects that are read back before they count: whole, or in parts by many tasks.

Objects come as rows of ``(path, content, modified)``, as Spark's ``binaryFile`` source gives them, or, for files too
large for a row, as ``(path, source, length)`` with the file to read them from.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archspark.session import materialize
from archspark.sinks.files import filesystem, write_whole

PIECE = 8 << 20  # bytes read at a time


def _target(root: str, path: str) -> str:
    """Where ``path`` goes under ``root``.  A path that leads out of it is refused."""
    if not path or any(step in ("", ".", "..") for step in path.split("/")):
        raise ValueError(f"not a name that a folder can hold: {path!r}")
    return f"{root.rstrip('/')}/{path}"


def _keep_time(uri: str, micros: int) -> None:
    fs, path = filesystem(uri)
    if not isinstance(fs, pafs.LocalFileSystem):
        raise ValueError("this store sets modified times itself: copy without metadata")
    os.utime(path, ns=(micros * 1000, micros * 1000))


def _digest(uri: str) -> tuple[int, bytes]:
    """Length and SHA-1 digest of a stored file."""
    fs, path = filesystem(uri)
    digest, size = hashlib.sha1(), 0
    with fs.open_input_stream(path) as stored:
        while piece := stored.read(PIECE):
            digest.update(piece)
            size += len(piece)
    return size, digest.digest()


def _mirror(root: str, metadata: bool):
    def copy(path: str, content: bytes | None, modified: int | None) -> tuple[int, str]:
        if content is None:
            raise OSError("the object can't be read")
        target = _target(root, path)
        write_whole(target, [content[i:i + PIECE] for i in range(0, len(content), PIECE)])
        size, digest = _digest(target)
        if digest != hashlib.sha1(content).digest():
            raise OSError("the copy differs from its source")
        if metadata and modified is not None:
            _keep_time(target, modified)
        return size, base64.b64encode(digest).decode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path, content, modified in zip(*batch.columns):
                try:
                    rows.append((path.as_py(), True, *copy(path.as_py(), content.as_py(), modified.as_py()), None))
                except Exception as failure:  # one result per object; the others go on
                    rows.append((path.as_py(), False, None, None, f"{type(failure).__name__}: {failure}"))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.bool_(), pa.int64(), pa.string(), pa.string()))],
                names=["path", "ok", "nbytes", "sha1", "error"])
    return run


def mirror_bucket(objects: DataFrame, destination: str, metadata: bool = True) -> DataFrame:
    """Stores every object of ``(path, content, modified)`` under ``destination``: ``(path, ok, nbytes, sha1, error)``.

    ``nbytes`` and ``sha1`` (base64) are taken from the copy, which must equal its source to count.  With ``metadata``, copies keep
    the modified time.  An object without content can't be read; it is reported and nothing is stored for it.
    Copies are written under a temporary name first, so a broken-off run leaves whole files only, and running again gives the same.
    """
    rows = objects.select("path", "content", F.unix_micros(F.col("modified").cast("timestamp")).alias("modified"))
    tasks = int(objects.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(rows.repartition(tasks, "path").mapInArrow(_mirror(destination, metadata),
                                                                  "path string, ok boolean, nbytes long, sha1 string, error string"))


# ---------------------------------------------------------------- copies in parts

def _open_file(root: str, path: str) -> str:
    """The file that collects the parts of ``path`` until all are there.  Its name can't be that of an object beside it."""
    target = _target(root, path)
    fs, local = filesystem(target)
    if not isinstance(fs, pafs.LocalFileSystem):
        raise ValueError("parts need a destination whose files can be written in place, as a shared disk")
    folder, name = os.path.split(local)
    return f"{folder}/.{hashlib.sha256(name.encode()).hexdigest()}.parts"


def _range(path: str, first: int, size: int) -> bytes | None:
    """Bytes of a local file, or None if it isn't there."""
    try:
        with open(path, "rb") as f:
            return os.pread(f.fileno(), size, first)
    except FileNotFoundError:
        return None


def _write_parts(root: str, anew: bool):
    """Writes each part into its place unless it is there, in the finished copy or in the one that is being made."""

    def place(path: str, length: int, first: int, size: int, content: bytes | None, source: str | None) -> tuple[bool, bool, bytes]:
        if content is None:
            fs, at = filesystem(source)
            with fs.open_input_file(at) as f:
                f.seek(first)
                content = f.read(size)
        if len(content) != size:
            raise OSError("the source is shorter than stated")
        digest, target = hashlib.sha1(content).digest(), filesystem(_target(root, path))[1]
        if not anew and os.path.exists(target) and os.path.getsize(target) == length and _range(target, first, size) == content:
            return False, True, digest
        parts = _open_file(root, path)
        if size and _range(parts, first, size) == content:
            return False, False, digest
        os.makedirs(os.path.dirname(parts), exist_ok=True)
        handle = os.open(parts, os.O_RDWR | os.O_CREAT, 0o644)
        try:
            done = 0
            while done < size:
                done += os.pwrite(handle, content[done:], first + done)
        finally:
            os.close(handle)
        return True, False, digest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in zip(*batch.columns):
                path, length, part, first, size, content, source = (v.as_py() for v in row)
                try:
                    rows.append((path, length, part, first, size, *place(path, length, first, size, content, source), None))
                except Exception as failure:  # reported; the other parts go on
                    rows.append((path, length, part, first, size, False, False, None, f"{type(failure).__name__}: {failure}"))
            columns = list(zip(*rows)) or [[]] * 9
            types = [pa.string(), *[pa.int64()] * 4, pa.bool_(), pa.bool_(), pa.binary(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["path", "length", "part", "first_byte", "nbytes", "written", "finished", "sha1", "error"])
    return run


def _join_parts(root: str):
    """Reads each copy through; if all parts equal their source, the copy takes its name."""

    def check(path: str, length: int, finished: bool, parts: list[dict]) -> tuple[list[str], str]:
        target = filesystem(_target(root, path))[1]
        current = target if finished else _open_file(root, path)
        if not finished:
            os.truncate(current, length)  # an earlier run may have copied a longer source
        whole, found = hashlib.sha1(), []
        with open(current, "rb") as f:
            for part in parts:
                digest, left = hashlib.sha1(), part["nbytes"]
                while left and (piece := f.read(min(PIECE, left))):
                    digest.update(piece)
                    whole.update(piece)
                    left -= len(piece)
                if digest.digest() != part["sha1"]:
                    raise OSError(f"part {part['part']} differs from its source")
                found.append(base64.b64encode(digest.digest()).decode())
        if not finished:
            os.replace(current, target)
        return found, base64.b64encode(whole.digest()).decode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                try:
                    rows.append((row["path"], row["parts"], *check(row["path"], row["length"], row["finished"], row["parts"]), None))
                except Exception as failure:  # reported; the other objects go on
                    rows.append((row["path"], row["parts"], None, None, f"{type(failure).__name__}: {failure}"))
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.string(), batch.schema.field("parts").type, pa.list_(pa.string()), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["path", "parts", "part_sha1", "object_sha1", "error"])
    return run


def object_parts(objects: DataFrame, part_size: int) -> DataFrame:
    """One row per part of every object: from ``(path, content)``, or from ``(path, source, length)`` for large files.

    Parts have ``part_size`` bytes, but for the last one.  An empty object has one empty part.
    """
    if "content" in objects.columns:
        rows = objects.filter("content IS NOT NULL").select("path", F.octet_length("content").cast("long").alias("length"), "content",
                                                            F.lit(None).cast("string").alias("source"))
    else:
        rows = objects.select("path", F.col("length").cast("long"), F.lit(None).cast("binary").alias("content"), "source")
    last = F.greatest(F.ceil(F.col("length") / part_size) - 1, F.lit(0))
    rows = rows.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"))))
    first = F.col("part") * part_size
    size = F.least(F.lit(part_size).cast("long"), F.col("length") - first)
    piece = F.when(F.col("content").isNotNull(), F.substring("content", (first + 1).cast("int"), size.cast("int")))
    return rows.select("path", "length", "part", first.alias("first_byte"), size.alias("nbytes"), piece.alias("content"), "source")


def copy_in_parts(objects: DataFrame, destination: str, part_size: int = 64 << 20) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(copied, written, failed)``: copies objects under ``destination`` in parts, so that one large object uses many tasks.

    ``copied`` has a row per part of every object that arrived whole: ``(path, part, first_byte, nbytes, part_sha1, object_sha1)``, digests in
    base64, taken from the copy.  ``written`` has the parts that this run had to write: a run after a broken-off one writes
    what is missing or differs.  ``failed`` has ``(path, error)`` of objects that can't be read or copied.  An object gets its
    name once all of its parts equal their source.  The destination must be a disk that all tasks share.
    """
    tasks = int(objects.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = "path string, length long, part long, first_byte long, nbytes long, written boolean, finished boolean, sha1 binary, error string"
    parts = object_parts(objects, part_size)
    tried = materialize(parts.repartition(tasks, "path", "part").mapInArrow(_write_parts(destination, False), columns))
    # Where only some parts equal the finished copy of an earlier run, the new copy needs those as well.
    changed = tried.groupBy("path").agg(F.bool_or("finished").alias("some"), F.bool_and("finished").alias("all")).filter("some AND NOT all")
    kept = tried.join(changed.select("path"), "path", "left_semi").filter("finished").select("path", "part")
    again = materialize(parts.join(kept, ["path", "part"], "left_semi").select(parts.columns).repartition(tasks, "path", "part")
                        .mapInArrow(_write_parts(destination, True), columns))
    tried = tried.join(kept, ["path", "part"], "left_anti").select(again.columns).unionByName(again)
    whole = tried.groupBy("path").agg(F.first("length").alias("length"), F.bool_and("finished").alias("finished"), F.max("error").alias("error"),
                                      F.sort_array(F.collect_list(F.struct("part", "first_byte", "nbytes", "sha1"))).alias("parts"))
    joined = materialize(whole.filter("error IS NULL").select("path", "length", "finished", "parts").repartition(tasks, "path").mapInArrow(
        _join_parts(destination), "path string, parts array<struct<part: long, first_byte: long, nbytes: long, sha1: binary>>, "
                                  "part_sha1 array<string>, object_sha1 string, error string"))
    copied = (joined.filter("error IS NULL").select("path", "object_sha1", F.explode(F.arrays_zip("parts", "part_sha1")).alias("p"))
              .select("path", "p.parts.part", "p.parts.first_byte", "p.parts.nbytes", "p.part_sha1", "object_sha1"))
    failed = joined.filter("error IS NOT NULL").select("path", "error").unionByName(whole.filter("error IS NOT NULL").select("path", "error"))
    if "content" in objects.columns:
        failed = failed.unionByName(objects.filter("content IS NULL").select("path", F.lit("OSError: the object can't be read").alias("error")))
    return copied, tried.filter("written").select("path", "part", "nbytes"), failed
