"""Aligns the tokens that two tokenizers make of the same texts.

Both tokenizers first encode each text whole.  Then the text is cut wherever a token that begins with a space starts in both, at
the same byte, which most words do.  What lies between two cuts is a window: the token ids of one side and of the other.
The same windows come up again and again, so that each is aligned once and looked up by its ids after that.

How often two tokens meet in the corpus tells which token of one vocabulary stands for one of the other.
"""

from __future__ import annotations

import gc
import hashlib
import json
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archspark.llm.pieces import SPACE, in_parts, send_model
from archspark.session import materialize

KNOWN_WINDOWS = 250_000  # aligned windows that a worker keeps; older ones are aligned again
SLICE_PAIRS = 4_000_000  # pairs of tokens whose counts are sent to all tasks at a time; about 70 MB
END = (1 << 32) - 1  # above all token ids; parts the sides of a window
PAIR = 1 << 32  # above all token ids, so that a * PAIR + b names a pair
# How byte-level vocabularies split a text before merging.
SPLITS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_tokens(vocabulary: dict) -> dict[bytes, int]:
    """Bytes and id of each token of a byte-level BPE file, whose ids must follow the order of the merges."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves; others from code point 256 on
    hidden = [b for b in range(256) if b not in set(shown)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ids = vocabulary["model"]["vocab"]
    merged = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in vocabulary["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids don't follow the order of the merges")
    special = {t["content"] for t in vocabulary["added_tokens"]}
    return {bytes(byte[c] for c in token): i for token, i in ids.items() if token not in special}


class Aligner:
    """Encodes texts with a byte-level vocabulary (A) and a SentencePiece model (B) and aligns the tokens."""

    def __init__(self, vocabulary: dict, model: bytes):
        import sentencepiece
        import tiktoken
        ranks = byte_tokens(vocabulary)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.encode_a = tiktoken.Encoding("a", pat_str=SPLITS, mergeable_ranks=ranks, special_tokens={}).encode_to_numpy
        self.pieces = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_b = [bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in ((i, library.id_to_piece(i)) for i in range(library.get_piece_size()))]
        self.sizes_a, self.sizes_b = list(map(len, self.bytes_a)), list(map(len, self.bytes_b))
        self.size_a, self.size_b = np.array(self.sizes_a), np.array(self.sizes_b)
        self.opens_a, self.opens_b = (np.array([t.startswith(b" ") for t in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        self.names = [str(i) for i in range(max(len(self.bytes_a), len(self.bytes_b)))]
        self.known: dict[bytes, tuple[str, bytes]] = {}
        self.older: dict[bytes, tuple[str, bytes]] = {}

    def _window(self, row: list[int]) -> tuple[str, bytes]:
        """Groups of one window as text, and the pairs of tokens that share a byte, as longs."""
        a, b = row[:row.index(END)], row[row.index(END) + 1:]
        names, sizes_a, sizes_b = self.names, self.sizes_a, self.sizes_b
        i, j, ahead = 0, 0, sizes_b[b[0]] - sizes_a[a[0]]  # bytes by which the B token ends later
        text_a, text_b, groups, pairs = names[a[0]], names[b[0]], [], [a[0] * PAIR + b[0]]
        while True:
            if ahead == 0:
                groups.append(f"{text_a}|{text_b}")
                i, j = i + 1, j + 1
                if i == len(a):
                    return ";".join(groups), array("q", pairs).tobytes()
                ahead = sizes_b[b[j]] - sizes_a[a[i]]
                text_a, text_b = names[a[i]], names[b[j]]
            elif ahead > 0:
                i += 1
                ahead -= sizes_a[a[i]]
                text_a += "," + names[a[i]]
            else:
                j += 1
                ahead += sizes_b[b[j]]
                text_b += "," + names[b[j]]
            pairs.append(a[i] * PAIR + b[j])

    def align(self, texts: list[str]) -> list[tuple[int, int, int, str, np.ndarray]]:
        """Per text: numbers of A and B tokens and of groups, the groups as text, and all pairs that share a byte.

        An empty text has no tokens here, nor has one whose tokens don't add up to it, as where a piece stands for other characters.
        """
        # Many new tuples would set off the garbage collector again and again, and none is part of a cycle.
        collecting = gc.isenabled()
        gc.disable()
        try:
            return [self._align(t, b) for t, b in zip(texts, self.pieces.encode(texts, num_threads=1))]
        finally:
            if collecting:
                gc.enable()

    def _align(self, text: str, b: list[int]) -> tuple[int, int, int, str, np.ndarray]:
        a = self.encode_a(" " + text) if text else np.zeros(0, np.uint32)
        b = np.array(b, dtype=np.uint32)
        ends_a, ends_b = self.size_a[a].cumsum(), self.size_b[b].cumsum()
        if not text or SPACE in text or not ends_a[-1] == ends_b[-1] == len(text.encode()) + 1:
            return 0, 0, 0, "", np.zeros(0, np.int64)
        open_a, open_b = self.opens_a[a].nonzero()[0], self.opens_b[b].nonzero()[0]
        _, cut_a, cut_b = np.intersect1d((ends_a - self.size_a[a])[open_a], (ends_b - self.size_b[b])[open_b],
                                         assume_unique=True, return_indices=True)
        # Each window in one row: its A tokens, END, its B tokens.
        cut_a, cut_b = open_a[cut_a], open_b[cut_b]
        count_a, count_b, window = np.diff(cut_a, append=len(a)), np.diff(cut_b, append=len(b)), np.arange(len(cut_a))
        row = np.full(len(a) + len(b) + len(window), END, dtype=np.uint32)
        row[np.arange(len(a)) + np.repeat(cut_b + window, count_a)] = a
        row[np.arange(len(b)) + np.repeat(cut_a + count_a + window + 1, count_b)] = b
        cuts, row = ((cut_a + cut_b + window) * 4).tolist(), row.tobytes()
        keys = [row[i:j] for i, j in zip(cuts, [*cuts[1:], len(row)])]
        if len(self.known) > KNOWN_WINDOWS:
            self.older, self.known = self.known, {}
        found = list(map(self.known.get, keys))
        for k in [k for k, window in enumerate(found) if window is None]:
            key = keys[k]
            found[k] = self.known[key] = self.known.get(key) or self.older.get(key) or self._window(array("I", key).tolist())
        groups, pairs = zip(*found)
        groups = ";".join(groups)
        return len(a), len(b), groups.count("|"), groups, np.frombuffer(b"".join(pairs), dtype=np.int64)


_aligners: dict[tuple[str, str], Aligner] = {}


def _aligner(name_a: str, name_b: str) -> Aligner:
    """The worker's aligner for two files that the session has sent to all workers."""
    if (name_a, name_b) not in _aligners:
        with open(SparkFiles.get(name_a), encoding="utf-8") as f, open(SparkFiles.get(name_b), "rb") as g:
            _aligners[name_a, name_b] = Aligner(json.load(f), g.read())
    return _aligners[name_a, name_b]


def _align(name_a: str, name_b: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = _aligner(name_a, name_b)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for first, last in in_parts(texts):
                numbers, digests, pairs, times = [], [], [], []
                for n_a, n_b, n_groups, groups, links in tool.align(texts[first:last]):
                    which, n = np.unique(links, return_counts=True)
                    numbers.append((n_a, n_b, n_groups, len(links)))
                    digests.append(hashlib.sha256(groups.encode()).hexdigest() if len(links) else "")
                    pairs.append(which)
                    times.append(n)
                ends = np.cumsum([0, *map(len, pairs)]).astype(np.int32)
                lists = (pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(x).astype(t)))
                         for x, t in ((pairs, np.int64), (times, np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), *(pa.array(c, pa.int64()) for c in zip(*numbers)), pa.array(digests, pa.string()), *lists],
                    names=["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])
    return run


def align_documents(docs: DataFrame, byte_vocabulary: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, n_a, n_b, n_groups, n_links, groups_sha256, pairs, times)`` for every row of ``docs``.

    A is the byte-level vocabulary, which reads a space before the text, and B the SentencePiece model, which adds one.
    Where tokens of both end at the same byte, a group ends.  Two tokens are linked when they share a byte: ``pairs`` has the distinct linked
    ids, as ``a * PAIR + b``, and ``times`` how often each occurs.  ``groups_sha256`` is the digest of the groups' ids, written
    ``a1,a2|b1;a3|b2``.  Null and empty texts have no tokens, nor have texts that the pieces don't give back as they were.
    Other columns are ignored.
    """
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_align(send_model(docs, byte_vocabulary), send_model(docs, piece_model)),
                        f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>")
            .withColumnRenamed("id", id_col))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the times of each pair within a task, a few million at once."""
    held, size = [], 0

    def total():
        pairs, at = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
        return pairs, np.bincount(at, np.concatenate([n for _, n in held]), len(pairs)).astype(np.int64)

    for batch in batches:
        held.append(tuple(c.flatten().to_numpy().astype(np.int64) for c in batch.columns))
        size += len(held[-1][0])
        if size > 4_000_000:
            held = [total()]
            size = len(held[0][0])
            if size > 2_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in held[0]], names=["pair", "n"])
                held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in total()], names=["pair", "n"])


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, n, best)``: links of each pair in the corpus, and whether no other A token is linked to its B token more often."""
    counts = materialize(aligned.select("pairs", "times").mapInArrow(_sums, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")))
    token_b = F.col("pair") % PAIR
    most = counts.groupBy(token_b.alias("b")).agg(F.max("n").alias("most"))
    return counts.withColumn("b", token_b).join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _add_counts(table):
    """Adds what one slice of the pair counts contributes to each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = table.value
        for batch in batches:
            pairs, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            owner = np.repeat(np.arange(batch.num_rows), batch.column("pairs").value_lengths().fill_null(0).to_numpy())
            at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
            times = np.where(known[at] == pairs, times, 0).astype(np.int64)
            columns = {name: batch.column(name) for name in batch.schema.names}
            for name, value in (("n_best", times * best[at]), ("count_sum", times * n[at])):
                total = np.zeros(batch.num_rows, dtype=np.int64)
                np.add.at(total, owner, value)
                columns[name] = pa.array(total + batch.column(name).to_numpy())
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
    return run


def link_strengths(aligned: DataFrame) -> DataFrame:
    """``aligned`` without its pairs, but with ``n_best``, the links whose pair is the commonest of its B token, and ``count_sum``.

    ``count_sum`` adds up the corpus-wide count of every link.  The counts go to all tasks in slices of about
    SLICE_PAIRS pairs, so that no task holds more, however many pairs there are.
    """
    aligned, spark = materialize(aligned), aligned.sparkSession
    counts = materialize(pair_counts(aligned))
    slices = counts.count() // SLICE_PAIRS + 1
    rows = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for k in range(slices):
        part = counts.filter(F.pmod(F.xxhash64("pair"), F.lit(slices)) == k).toArrow().sort_by("pair")
        if len(part):
            table = spark.sparkContext.broadcast(tuple(part.column(c).to_numpy() for c in ("pair", "n", "best")))
            rows = rows.mapInArrow(_add_counts(table), rows.schema)
            rows = materialize(rows) if k + 1 < slices else rows
    return rows.drop("pairs", "times")
