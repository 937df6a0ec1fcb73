"""Toxicity scores that see through disguised words.

Insults get written with digits and symbols, spaced out or stretched.  Such spellings are read as what a
noisy channel made of a plain word: a lattice holds the letters that each character may stand for,
and the Viterbi path through it under a character language model is the restored word.  Where words
may end, as anywhere among spaced letters, the likeliest row of words counts.  Accents are left out for this.  The score is the
share of toxic texts among labelled ones with as many toxic words.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from archspark.session import materialize

TOXIC_WORDS = 2_000  # most telling words that a model keeps
KNOWN_WORDS = 50_000  # most frequent words, by which spaced letters are told apart into words
UNREAD = 6.0  # cost of a character that belongs to no word
KNOWN_READINGS = 20_000  # disguised words whose reading a task keeps
MOST_HITS = 6  # documents with more toxic words count alike

# What a character may stand for besides itself.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "li", "+": "t"}
_WORDS = re.compile(r"[^\W\d_]+").findall
_ACCENTS = re.compile("[\u0300-\u036f]+")
_LIGATURES = {"ß": "ss", "æ": "ae", "œ": "oe", "ø": "o", "ł": "l", "đ": "d", "ı": "i"}
_STRETCHED = re.compile(r"(.)\1{2,}")
_MARKS = "!|+"  # may also be plain punctuation
# A word with digits or symbols before, among or after its letters; a letter three times; four or more single letters in a row.
_DISGUISED = re.compile(
    r"(?<!\w)(?:(?<![@$!|+])(?=[0-9@$!|+]*+[a-z])[a-z]*+[0-9@$!|+][a-z0-9@$!|+]*(?!\w)"
    r"|[a-z]*([a-z])\1\1[a-z]*(?!\w)"
    r"|[a-z0-9@$!|+](?:[ ._*-][a-z0-9@$!|+]){3,}(?!\w))").finditer
_LETTERS = np.zeros(256, dtype=np.int32)
for _i in range(26):
    _LETTERS[[65 + _i, 97 + _i]] = _i + 1


def _plain(text: str) -> str:
    """Lower-case ``text`` without accents."""
    if text.isascii():
        return text
    for letter, plain in _LIGATURES.items():
        text = text.replace(letter, plain)
    return _ACCENTS.sub("", unicodedata.normalize("NFD", text))


def _letter_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(27**3, dtype=np.int64)
    for batch in batches:
        for text in batch.column(0):
            data = _plain((text.as_py() or "").lower()).encode("utf-8", "replace")
            if len(data) > 2:
                x = _LETTERS[np.frombuffer(data, np.uint8)]
                total += np.bincount(x[:-2] * 729 + x[1:-1] * 27 + x[2:], minlength=27**3)
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at])], names=["triple", "n"])


class Restorer:
    """Reads disguised words under a model of letter triples, in which toxic words weigh as much as the corpus.

    ``known`` has the number of documents with each frequent word.
    """

    def __init__(self, triples: np.ndarray, words: set[str], known: dict[str, int]):
        counts = triples.astype(float)
        own = np.zeros_like(counts)
        self.toxic = {_plain(w): w for w in sorted(words)}
        for w in self.toxic:
            x = [0, 0, *(_LETTERS[b] for b in w.encode("latin-1", "replace")), 0]
            for a, b, c in zip(x, x[1:], x[2:]):
                own[a * 729 + b * 27 + c] += 1
        counts = (counts / max(counts.sum(), 1) + own / max(own.sum(), 1) + 1e-6).reshape(27, 27, 27)
        self.cost = (-np.log(counts / counts.sum(axis=2, keepdims=True))).tolist()
        share: Counter = Counter()
        for w, n in known.items():
            share[_plain(w)] += n
        total = max(sum(share.values()), 1)
        self.word_cost = {w: -np.log(share[w] / total / 2 + (w in self.toxic) / len(self.toxic or "-") / 2)
                          for w in share.keys() | self.toxic.keys()}
        # Each letter of a word is written once or twice after runs are shortened.
        self.longest = 2 * max(map(len, self.word_cost), default=0)
        self.known: dict[str, frozenset[str]] = {}

    def read(self, text: str) -> frozenset[str]:
        """Toxic words in the likeliest row of plain words behind ``text``."""
        found = self.known.get(text)
        if found is None:
            if len(self.known) >= KNOWN_READINGS:
                self.known.clear()
            found = self.known[text] = self._read(text)
        return found

    def _words_from(self, text: str) -> Iterator[tuple[float, str]]:
        """The likeliest plain word behind the first character of ``text``, the first two, and so on, with its cost."""
        paths = {(0, 0, ""): (0.0, "")}
        for ch in text:
            options = (ch if "a" <= ch <= "z" else "") + STANDS_FOR.get(ch, "")
            grown: dict = {}
            for (a, b, last), (cost, word) in paths.items():
                for o in options:
                    c = ord(o) - 96
                    new = (b, c, ch), (cost + self.cost[a][b][c], word + o)
                    if new[0] not in grown or new[1] < grown[new[0]]:
                        grown[new[0]] = new[1]
                if ch == last:  # a stretched letter
                    new = (a, b, ch), (cost + 1.0, word)
                    if new[0] not in grown or new[1] < grown[new[0]]:
                        grown[new[0]] = new[1]
            paths = grown or paths
            yield min((cost + self.cost[a][b][0], word) for (a, b, _), (cost, word) in paths.items())

    def _read(self, text: str) -> frozenset[str]:
        spaced = len(text) > 2 and text[1] in " ._*-"
        text = _STRETCHED.sub(r"\1\1", text[::2] if spaced else text)
        best: list = [(0.0, frozenset())] + [(float("inf"), frozenset())] * len(text)
        for i, ch in enumerate(text):
            cost, found = best[i]
            skipped = cost + (1.0 if ch in _MARKS else UNREAD)
            if skipped < best[i + 1][0]:
                best[i + 1] = skipped, found
            if spaced or i == 0 or text[i - 1] in _MARKS:
                for j, (own, word) in enumerate(self._words_from(text[i:i + self.longest]), i + 1):
                    if spaced or j == len(text) or text[j] in _MARKS:
                        own = cost + min(own, self.word_cost.get(word, own))
                        if own < best[j][0]:
                            best[j] = own, found | {self.toxic[word]} if word in self.toxic else found
        return best[-1][1]


def _word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different words of each text, parted by spaces."""
    for batch in batches:
        words = [" ".join(dict.fromkeys(_WORDS((text.as_py() or "").lower()))) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(words, pa.string())], names=["id", "words"])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled documents that hold each word, by label and half."""
    counts: Counter = Counter()

    def flush():
        keys = list(counts)
        return pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.int32()),
             pa.array([k[2] for k in keys], pa.int32()), pa.array([counts[k] for k in keys], pa.int64())],
            names=["word", "toxic", "half", "n"])

    for batch in batches:
        for words, toxic, half in zip(*(c.to_pylist() for c in batch.columns)):
            counts.update((w, toxic, half) for w in words.split())
            if len(counts) > 500_000:
                yield flush()
                counts.clear()
    yield flush()


def _hits(words: set[str], known: dict[str, int], triples: np.ndarray, text: Column) -> Column:
    """Number of toxic words of a text, plain or disguised, MOST_HITS at most.  Null counts as empty."""

    @F.arrow_udf("int")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        restorer = Restorer(triples, words, known)
        for batch in batches:
            hits = []
            for text in batch:
                text = (text.as_py() or "").lower()
                found = words.intersection(_WORDS(text))
                if words:
                    found = found.union(*(restorer.read(m[0]) for m in _DISGUISED(_plain(text))))
                hits.append(min(len(found), MOST_HITS))
            yield pa.array(hits, pa.int32())

    return count(text)


def labelled_words(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``(words, toxic, half)``: the different words of every document in ``known``.

    Texts stay where they are.  Only their words meet the labels, by a merge join at every size, so that
    neither side has to fit into memory.
    """
    texts = docs.select("id", "text").filter(_fold(F.col("id")) != 0)
    lists = texts.mapInArrow(_word_lists, T.StructType([texts.schema["id"], T.StructField("words", T.StringType())]))
    return lists.join(known.hint("merge"), "id").select("words", "toxic", "half")


def toxic_words(docs: DataFrame, known: DataFrame) -> tuple[set[str], dict[str, int]]:
    """Words that mark labelled documents as toxic, in each of two halves of them, and how many documents have each frequent word.

    ``known`` has ``(id, toxic, half)`` of every labelled document, and all of their texts are counted.  A word counts if at least two toxic documents of each half have it, and half of all documents with it are toxic.
    """
    rows = labelled_words(docs, known).mapInArrow(_word_counts, "word string, toxic int, half int, n long")
    n = lambda *c: F.coalesce(F.sum(F.when(F.expr(" AND ".join(c)), F.col("n"))), F.lit(0))
    counts = materialize(rows.groupBy("word").agg(n("toxic = 1", "half = 0").alias("a"), n("toxic = 1", "half = 1").alias("b"),
                                      n("toxic = 0", "half = 0").alias("x"), n("toxic = 0", "half = 1").alias("y")))
    words = (counts.filter("a >= 2 AND b >= 2 AND a >= x AND b >= y")
             .orderBy(F.col("a") + F.col("b") - F.col("x") - F.col("y"), "word", ascending=[False, True]).limit(TOXIC_WORDS))
    frequent = (counts.select("word", F.expr("a + b + x + y").alias("n")).filter("n > 1")
                .orderBy(F.desc("n"), "word").limit(KNOWN_WORDS))
    return {r.word for r in words.select("word").collect()}, {r.word: r.n for r in frequent.collect()}


def _fold(doc: Column) -> Column:
    return F.pmod(F.crc32(doc.cast("string").cast("binary")), F.lit(5))


def scored(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", kept: list[str] | None = None) -> DataFrame:
    """``(row, score)`` for every row of ``docs``: its ``kept`` columns (default: all) as one, and its score; see ``toxicity_scores``.

    The toxic words of each text are counted once and stored; the labelled ones among these rows give the scores.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = materialize(labels.select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic")).dropna()
                        .filter(_fold(F.col("id")) != 0).groupBy("id").agg(F.max("toxic").alias("toxic"))
                        .withColumn("half", F.pmod(F.xxhash64("id"), F.lit(2)).cast("int")))
    words, frequent = toxic_words(texts, known)
    triples = np.zeros(27**3, dtype=np.int64)
    for r in (texts.select("text").filter("text IS NOT NULL").mapInArrow(_letter_triples, "triple int, n long")
              .groupBy("triple").agg(F.sum("n").alias("n")).collect()):
        triples[r.triple] = r.n
    found = materialize(docs.select(F.struct(*(kept or docs.columns)).alias("row"), F.col(id_col).alias("id"),
                                    _hits(words, frequent, triples, F.col(text_col)).alias("hits")))
    rates = {r.hits: (r.toxic, r.n) for r in found.select("id", "hits").join(known, "id").groupBy("hits")
             .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect()}
    scores, low = [], 0.0
    for k in range(MOST_HITS + 1):  # more toxic words never mean a lower score
        toxic, n = rates.get(k, (0, 0))
        low = max(low, (toxic + low) / (n + 1))
        scores.append(low)
    return found.select("row", F.element_at(F.array(*[F.lit(s) for s in scores]), F.col("hits") + 1).alias("score"))


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, held_out, score, predicted)`` for every row of ``docs``.

    ``labels`` has the id and ``toxic`` (0 or 1, null: not labelled).  Documents whose
    ``crc32(id) mod 5`` is 0 are held out: their labels are never used.  All others
    teach the words; every text is read as a whole.  Empty and null texts have no toxic
    words.  Without labels, every score is 0.  Other columns are ignored.
    """
    rows = scored(docs, labels, id_col, text_col, [id_col]).select(F.col("row")[id_col].alias(id_col), "score")
    return rows.select(id_col, (_fold(F.col(id_col)) == 0).alias("held_out"), "score",
                       (F.col("score") >= 0.5).cast("int").alias("predicted"))
