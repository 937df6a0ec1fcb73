"""Jobs over object bytes: checksums, file-type signatures and FITS header keywords.

Checksums and signatures are built-in binary expressions (``sha1``,
``substring``, ``hex``).  FITS headers need a small card parser, which runs
inside tasks; it reads only header blocks and skips data blocks by their
declared length, in stored files as well as in bytes at hand.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from archspark.sinks.files import filesystem


def checksum_objects(objects: DataFrame) -> DataFrame:
    """Base64 of each object's raw SHA-1 digest; unreadable (NULL) content gives an error row."""
    digest = F.base64(F.unhex(F.sha1(F.col("content"))))
    readable = F.col("content").isNotNull()
    return objects.select("path", F.when(readable, digest).alias("sha1"),
                          F.when(~readable, F.lit("unreadable")).alias("error"))


# Leading-byte signatures (hex) and the file type they identify, tested in order.
SIGNATURES = (
    ("CDF30001", "cdf"),             # CDF version 3
    ("CDF26002", "cdf"),             # CDF version 2.6
    ("894844460D0A1A0A", "hdf5"),    # HDF5 superblock
    ("43444601", "netcdf"),          # 'CDF' 0x01, netCDF classic
    ("43444602", "netcdf"),          # 'CDF' 0x02, netCDF 64-bit offset
    ("53494D504C4520203D", "fits"),  # 'SIMPLE  ='
)


def classify_objects(objects: DataFrame) -> DataFrame:
    """File type from the first bytes of each object; the extension is never used."""
    head = F.hex(F.substring(F.col("content"), 1, 16))
    kind = F.when(F.col("content").isNull(), F.lit(None).cast("string")) \
        .when(F.length(F.col("content")) == 0, F.lit("empty"))
    for sig, name in SIGNATURES:
        kind = kind.when(head.startswith(sig), F.lit(name))
    return objects.select("path", kind.otherwise(F.lit("other")).alias("filetype"))


# Header keywords harvested from the second header unit: the common set, the
# extra set for SDO/AIA images and the extra keyword for SDO/HMI images.
COMMON_KEYWORDS = ("TELESCOP", "INSTRUME", "WAVELNTH", "CAMERA", "CONTENT", "T_OBS", "QUALITY",
                   "CHECKSUM", "CRLN_OBS", "CRLT_OBS", "CAR_ROT")
AIA_KEYWORDS = ("WAVE_STR", "PROC_LEV", "IMG_TYPE", "EXPTIME", "LVL_NUM", "PERCENTD", "QUALLEV0")
HMI_KEYWORDS = ("CADENCE",)

BLOCK = 2880
CARD = 80
PIECE = BLOCK * 1024  # bytes read at once for a checksum

FITS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("filesize", T.LongType()),
    T.StructField("telescope", T.StringType()),
    T.StructField("keywords", T.MapType(T.StringType(), T.StringType())),
    T.StructField("checksum", T.StringType()),
    T.StructField("error", T.StringType()),
])


def _card_value(card: str) -> str:
    """Value text of a ``KEY = value / comment`` card, quotes removed."""
    body = card[10:].strip()
    if body.startswith("'"):
        quoted = re.match(r"'((?:[^']|'')*)", body).group(1)
        return quoted.replace("''", "'").rstrip()
    return body.split("/", 1)[0].strip()


def _read_header(file) -> dict | None:
    """Keywords and values of the header at the file's position, which moves behind it; None without its END card.

    The first value of a repeated keyword counts.  Headers are plain text, so the search for END stops at control bytes.
    """
    values = {}
    while block := file.read(BLOCK):
        if min(block) < 32:
            return None
        for i in range(0, len(block) - CARD + 1, CARD):
            card = block[i:i + CARD].decode("latin-1")
            key = card[:8].strip()
            if key == "END":
                return values
            if key and card[8:10] == "= ":
                values.setdefault(key, _card_value(card))
    return None


def _whole_blocks(length: int) -> int:
    return (length + BLOCK - 1) // BLOCK * BLOCK


def _data_length(header: dict) -> int:
    """Bytes of the data after a header, up to the end of their last block."""
    axes = [int(header.get(f"NAXIS{i}", "0") or 0) for i in range(1, int(header.get("NAXIS", "0") or 0) + 1)]
    if not axes:
        return 0
    if axes[0] == 0 and header.get("GROUPS") == "T":
        axes = axes[1:]
    values = int(header.get("GCOUNT", "1") or 1) * (int(header.get("PCOUNT", "0") or 0) + math.prod(axes))
    return _whole_blocks(abs(int(header.get("BITPIX", "8"))) // 8 * values)


def _verdict(file, start: int, stop: int) -> str:
    """Whether the 32-bit words between two places add up to minus zero in ones' complement, read piece by piece."""
    file.seek(start)
    total = 0
    while start < stop:
        data = file.read(min(stop - start, PIECE))
        if len(data) < min(stop - start, PIECE):
            return "truncated"
        total += int(np.frombuffer(data, dtype=">u4").sum(dtype=np.uint64))
        start += len(data)
    return "ok" if total and total % 0xFFFFFFFF == 0 else "bad"


def _harvest_one(file, size: int, verify: bool):
    """Telescope, keywords, checksum verdict and error of one open file.  Data are skipped, unless a checksum covers them."""
    first = _read_header(file)
    if first is None:
        return None, None, None, "truncated"
    start = _whole_blocks(file.tell()) + _data_length(first)
    file.seek(min(start, size))
    values = _read_header(file)
    if values is None:
        return None, None, None, "no second header unit"
    scope = values.get("TELESCOP")
    wanted = COMMON_KEYWORDS + {"SDO/AIA": AIA_KEYWORDS, "SDO/HMI": HMI_KEYWORDS}.get(scope, ())
    verdict = "absent"
    if "CHECKSUM" in values:
        stop = _whole_blocks(file.tell()) + _data_length(values)
        verdict = "unread" if not verify else "truncated" if stop > size else _verdict(file, start, stop)
    return scope, {k: values[k] for k in wanted if k in values}, verdict, None


def _harvest(open_file, source: str, verify: bool):
    """Task that reads headers; ``open_file`` opens a value of the column ``source``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path, value in zip(batch.column("path").to_pylist(), batch.column(source)):
                size = None
                try:
                    with open_file(value) as file:
                        size = file.size()
                        scope, picked, verdict, err = _harvest_one(file, size, verify)
                except ValueError as exc:
                    scope, picked, verdict, err = None, None, None, f"unparsable: {exc}"
                except OSError as exc:
                    scope, picked, verdict, err = None, None, None, f"unreadable: {exc}"
                found.append({"path": path, "filesize": size, "telescope": scope, "keywords": None if picked is None else list(picked.items()),
                              "checksum": verdict, "error": err})
            yield pa.RecordBatch.from_pylist(found, schema=pa.schema([
                ("path", pa.string()), ("filesize", pa.int64()), ("telescope", pa.string()),
                ("keywords", pa.map_(pa.string(), pa.string())), ("checksum", pa.string()), ("error", pa.string())]))
    return run


def _open_stored(path: pa.Scalar):
    fs, name = filesystem(path.as_py())
    return fs.open_input_file(name)


def harvest_fits_headers(objects: DataFrame, verify: bool = True) -> DataFrame:
    """Keywords of each FITS object's second header unit with a checksum verdict.

    Objects are recognised by their signature, not by name.  The verdict is
    'ok' or 'bad' from the unit's ones-complement checksum, 'absent' without
    a CHECKSUM card, 'truncated' when the unit is cut short, and 'unread' when ``verify`` is false.
    Malformed objects give a row with ``error`` set.
    """
    is_fits = F.hex(F.substring(F.col("content"), 1, 9)).startswith("53494D504C4520203D")
    rows = objects.filter(is_fits).select("path", "content")
    return rows.mapInArrow(_harvest(lambda content: pa.BufferReader(content.as_buffer()), "content", verify), FITS_SCHEMA)


def read_fits_headers(files: DataFrame, verify: bool = False) -> DataFrame:
    """The same for stored files, given by ``path``: each is opened where it lies and read by ranges.

    Without ``verify``, only header blocks are read, however large the images are.
    """
    return files.select("path").mapInArrow(_harvest(_open_stored, "path", verify), FITS_SCHEMA)
