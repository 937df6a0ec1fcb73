"""Subword encoding and decoding with merge-type SentencePiece vocabularies.

The encoder keeps an agenda of adjacent symbol pairs and always joins the pair whose piece scores
highest, leftmost first.  Two characters that no piece has side by side are never joined, so a text
falls into chunks between them that are encoded on their own, and chunks that come up again are looked
up.  Each new chunk is checked against the sentencepiece library.
"""

from __future__ import annotations

import hashlib
import heapq
import sys
from array import array
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # how pieces write a space
KNOWN_CHUNKS = 150_000  # encoded chunks that a worker keeps; older ones are encoded again
PENDING_CHARS = 1 << 20
LONG_CHUNK = 80  # characters above which a chunk has a heap of its own
NEVER = float("inf")
NEIGHBOURS = 1 << 22  # slots for pairs of neighbouring characters; pairs that share one only leave chunks longer
PAIR = 1 << 32  # above all symbols, so that left * PAIR + right names a pair


class PieceEncoder:
    """Encodes texts with the merges of one vocabulary.  ``differing`` has the chunks that the library encodes otherwise."""

    def __init__(self, model: bytes):
        import sentencepiece
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, size = self.library, self.library.get_piece_size()
        named = {lib.id_to_piece(i): i for i in range(size) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))}
        self.pieces = {p: i for p, i in named.items() if not lib.is_unused(i)}
        self.costs = {p: -lib.get_score(i) for p, i in self.pieces.items() if len(p) > 1}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.names = pa.array([str(i) for i in range(size)])
        self._pair_table()
        self._neighbour_table({p[k:k + 2] for p in named for k in range(len(p) - 1)})
        self.known: dict[bytes, bytes] = {}  # chunks in UTF-32 and their ids as int32, which take less room than lists
        self.older: dict[bytes, bytes] = {}
        self.differing: set[bytes] = set()

    def _ids(self, symbols: list[str]) -> list[int]:
        pieces, ids = self.pieces, []
        for s in symbols:
            known = pieces.get(s)
            ids.extend((known,) if known is not None else (self.bytes[b] for b in s.encode()))
        return ids

    def _pair_table(self) -> None:
        """Sorted pairs of symbols that make a piece.  A symbol is a piece, or a character that isn't one, by its code point."""
        size = len(self.names)
        self.characters = np.arange(size, size + sys.maxunicode + 1, dtype=np.int64)
        for p, i in self.pieces.items():
            if len(p) == 1:
                self.characters[ord(p)] = i
        symbol = lambda s: self.characters[ord(s)] if len(s) == 1 else self.pieces.get(s)
        pairs = [(a * PAIR + b, cost, self.pieces[p]) for p, cost in self.costs.items() for k in range(1, len(p))
                 if (a := symbol(p[:k])) is not None and (b := symbol(p[k:])) is not None]
        keys, costs, joined = (np.array(c) for c in zip(*sorted(pairs)))
        self.pairs, self.pair_costs, self.joined = keys, np.append(costs, NEVER), joined

    def _neighbour_table(self, neighbours: set[str]) -> None:
        """Which characters stand side by side in a piece, by the characters' numbers; 0 is any character that never does."""
        inside = sorted(set(chain.from_iterable(neighbours)))
        self.numbers = np.zeros(sys.maxunicode + 1, np.uint32)
        self.numbers[[ord(c) for c in inside]] = np.arange(1, len(inside) + 1)
        self.numbers[ord(" ")] = self.numbers[ord(SPACE)]
        self.width = np.uint32(len(inside) + 1)
        self.beside = np.zeros(NEIGHBOURS, bool)
        pairs = self.numbers[np.array([[ord(c) for c in pair] for pair in neighbours]).reshape(-1, 2)]
        self.beside[self._slot(pairs[:, 0], pairs[:, 1])] = True
        self.apart = next(c for c in map(chr, range(ord("\n"), sys.maxunicode)) if not self.numbers[ord(c)])

    def _slot(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left * self.width + right) & np.uint32(NEIGHBOURS - 1)

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in the table; the place after the last means that it makes no piece."""
        keys = left * PAIR + right
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[np.minimum(at, len(self.pairs) - 1)] == keys, at, len(self.pairs))

    def merge(self, chunks: list[str]) -> list[list[int]]:
        """Ids of each chunk.

        The agendas of all chunks with equally many symbols are the rows of one table.  A step joins the best pair
        of every row, which leaves all of them one symbol shorter, where they meet the chunks of that length.
        """
        out: list[list[int]] = [[]] * len(chunks)
        lengths = np.array([len(c) for c in chunks], dtype=np.int64)
        for i in np.flatnonzero(lengths > LONG_CHUNK):
            out[i] = self.merge_long(chunks[i])
        short = np.flatnonzero(lengths <= LONG_CHUNK)
        text = self.characters[np.frombuffer("".join([chunks[i] for i in short]).encode("utf-32-le"), dtype=np.uint32)]
        starts = np.cumsum(lengths[short]) - lengths[short]
        most = int(lengths[short].max(initial=0))
        who, symbols, agenda = short[:0], np.zeros((0, most), np.int64), np.zeros((0, max(most - 1, 0)), np.int64)
        for n in range(most, 0, -1):
            new = lengths[short] == n
            fresh = text[starts[new][:, None] + np.arange(n)]
            who, symbols = np.concatenate([who, short[new]]), np.concatenate([symbols, fresh])
            agenda = np.concatenate([agenda, self._find(fresh[:, :-1], fresh[:, 1:])])
            rows = np.arange(len(who))
            best = self.pair_costs[agenda].argmin(axis=1) if n > 1 else np.zeros(len(who), np.int64)
            going = agenda[rows, best] < len(self.pairs) if n > 1 else np.zeros(len(who), bool)
            for i, ids in zip(who[~going].tolist(), symbols[~going].tolist()):
                out[i] = ids
            who, symbols, agenda, best = who[going], symbols[going], agenda[going], best[going]
            if n == 1:
                break
            rows = np.arange(len(who))
            symbols[rows, best] = self.joined[agenda[rows, best]]
            symbols = symbols[np.arange(n) != best[:, None] + 1].reshape(len(who), n - 1)
            agenda = agenda[np.arange(n - 1) != best[:, None]].reshape(len(who), n - 2)
            for at in (best - 1, best):  # the joined symbol with the one before it, and with the one after it
                ok = (at >= 0) & (at < n - 2)
                agenda[rows[ok], at[ok]] = self._find(symbols[rows[ok], at[ok]], symbols[rows[ok], at[ok] + 1])
        size = len(self.names)
        for i in np.unique(np.repeat(short, lengths[short])[text >= size]):
            out[i] = [k for s in out[i] for k in ((s,) if s < size else [self.bytes[b] for b in chr(s - size).encode()])]
        return out

    def merge_long(self, chunk: str) -> list[int]:
        """Ids of one chunk of any length, with a heap as its agenda."""
        cost, n = self.costs.get, len(chunk)
        symbols: list[str | None] = list(chunk)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(cost(chunk[i:i + 2], NEVER), i, chunk[i:i + 2]) for i in range(n - 1)]
        agenda = [a for a in agenda if a[0] != NEVER]
        heapq.heapify(agenda)
        while agenda:
            _, left, joined = heapq.heappop(agenda)
            right = after[left]
            if symbols[left] is None or right >= n or symbols[left] + symbols[right] != joined:
                continue  # one of the two was joined with another symbol meanwhile
            symbols[left], symbols[right] = joined, None
            follow = after[left] = after[right]
            if follow < n:
                before[follow] = left
            for at, pair in ((left, joined + symbols[follow] if follow < n else ""),
                             (before[left], symbols[before[left]] + joined if before[left] >= 0 else "")):
                if (c := cost(pair, NEVER)) != NEVER:
                    heapq.heappush(agenda, (c, at, pair))
        return self._ids([s for s in symbols if s is not None])

    def _learn(self, chunks: list[bytes]) -> None:
        """Encodes new chunks and checks them: the library gets each after a character that is never joined, which takes the space it adds."""
        text, ends = b"".join(chunks).decode("utf-32-le").replace(" ", SPACE), np.cumsum([0, *map(len, chunks)]) // 4
        texts = [text[a:z] for a, z in pairwise(ends.tolist())]
        head = len(self.library.encode(self.apart))
        truths = self.library.encode([self.apart + t for t in texts], num_threads=1)
        for c, ids, truth in zip(chunks, self.merge(texts), truths):
            del truth[:head]
            if ids != truth:
                self.differing.add(c)
            self.known[c] = array("i", truth).tobytes()

    def _split(self, texts: list[str]) -> tuple[np.ndarray, pa.DictionaryArray]:
        """The chunks of all texts in a row, and the place of each text's first one; the last place is their number."""
        spaced = [" " + t if t else "" for t in texts]
        text = np.frombuffer("".join(spaced).encode("utf-32-le"), np.uint32)
        starts = np.cumsum([0, *map(len, spaced)])
        numbers = self.numbers[text]
        first = np.ones(len(text) + 1, bool)
        first[1:-1] = ~self.beside[self._slot(numbers[:-1], numbers[1:])]
        first[starts] = True
        places = np.flatnonzero(first)
        chunks = pa.Array.from_buffers(pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places * 4), pa.py_buffer(text)])
        return np.searchsorted(places, starts), chunks.dictionary_encode()

    def encode_array(self, texts: list[str]) -> tuple[pa.ListArray, pa.Array]:
        """Ids of each text, as the library's ``encode`` gives them, and how many of its chunks had ids that gave way to the library's."""
        starts, chunks = self._split(texts)
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > KNOWN_CHUNKS:
            self.older, self.known = self.known, {}
        known, older = self.known, self.older
        missing = [c for c in distinct if c not in known]
        known.update((c, older[c]) for c in missing if c in older)
        self._learn([c for c in missing if c not in older])
        ids = [known[c] for c in distinct]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        found = pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(ids), np.int32)).take(chunks.indices)
        differ = np.zeros(len(starts), np.int64)
        if self.differing:
            differ = np.cumsum([0, *np.array([c in self.differing for c in distinct], np.int64)[chunks.indices]])[starts]
        return pa.ListArray.from_arrays(found.offsets.take(pa.array(starts)), found.values), pa.array(np.diff(differ))

    def mismatches(self, text: str) -> int:
        """Chunks of a text whose own ids gave way to the library's."""
        return self.encode_array([text])[1][0].as_py()

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text, as the library's ``encode`` gives them."""
        return id_lists(self.encode_array(texts)[0])


def id_lists(ids: pa.ListArray) -> list[list[int]]:
    """The rows of a list column without nulls; much faster than ``to_pylist``."""
    flat, ends = ids.values.to_numpy().tolist(), ids.offsets.to_pylist()
    return [flat[a:z] for a, z in pairwise(ends)]


_encoders: dict[str, PieceEncoder] = {}


def encoder(name: str) -> PieceEncoder:
    """The worker's encoder for a model file that the session has sent to all workers."""
    if name not in _encoders:
        with open(SparkFiles.get(name), "rb") as f:
            _encoders[name] = PieceEncoder(f.read())
    return _encoders[name]


def send_model(df: DataFrame, path: str) -> str:
    """Sends a model file to all workers, present and future, and returns its name there."""
    df.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


def in_parts(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of about PENDING_CHARS characters."""
    first = chars = 0
    for i, t in enumerate(texts):
        chars += len(t)
        if chars > PENDING_CHARS:
            yield first, i + 1
            first, chars = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def _encoded(tool: PieceEncoder, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.ListArray, list[str], pa.Array]]:
    """Document ids, piece ids, decoded texts and numbers of mismatched chunks, a part of a batch at a time."""
    for batch in batches:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        for a, z in in_parts(texts):
            ids, differ = tool.encode_array(texts[a:z])
            yield batch.column(0).slice(a, z - a), ids, tool.library.decode(id_lists(ids), num_threads=1), differ


def _encode(name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, ids, decoded, differ in _encoded(encoder(name), batches):
            yield pa.RecordBatch.from_arrays([docs, ids, pa.array(decoded, pa.string()), differ], names=["id", "ids", "decoded", "n_mismatched"])
    return run


def encode_documents(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, ids, decoded, n_mismatched)``: piece ids of each text, and the text that they decode to.

    The ids are the library's.  ``n_mismatched`` counts the chunks for which the merges here gave others; it should be 0.
    ``model`` is the path of a merge-type SentencePiece model whose normalizer leaves texts as they are.
    A null or empty text has no ids and decodes to an empty text.  Repeated rows are encoded alike.
    """
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_encode(send_model(docs, model)), f"id {kind}, ids array<int>, decoded string, n_mismatched long")
            .withColumnRenamed("id", id_col))


def _digest(name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(name)
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for docs, ids, decoded, differ in _encoded(tool, batches):
            joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tool.names.take(ids.values)), ",")
            yield pa.RecordBatch.from_arrays(
                [docs, pc.list_value_length(ids).cast(pa.int64()), pa.array([sha(t.as_buffer()) for t in joined], pa.string()),
                 pa.array([sha(t.encode()) for t in decoded], pa.string()), differ],
                names=["id", "n_tokens", "ids_sha256", "decoded_sha256", "n_mismatched"])
    return run


def encoding_digests(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, n_tokens, ids_sha256, decoded_sha256, n_mismatched)`` of what ``encode_documents`` returns.

    The digests are taken in the tasks that encode, so that the ids needn't leave them.
    """
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_digest(send_model(docs, model)),
                        f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string, n_mismatched long")
            .withColumnRenamed("id", id_col))
