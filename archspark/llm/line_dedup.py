"""Removes lines that repeat an earlier line of the corpus, or differ from one by a single word.

Two lines are within one edit of each other if leaving out one word makes them equal: a word of each at the same
place (changed), or a word of the longer one (added).  So every line emits a hash for each word left out,
equal hashes meet in a join, and the words themselves are compared after that.  Only long lines
that share their first or last half with another line can have such a neighbour; the others emit nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from archspark.session import materialize

EDIT_WORDS = 5  # shorter lines must be equal: one word is too much of them
HALVED_WORDS = 12  # halves of shorter lines are so short that most lines share one
BLOCK = 256  # words whose hashes are added up at a time
_SPACE = r"[\x20\x09\x0B-\x0D]+"


def _words(line: Column) -> Column:
    return F.filter(F.split(line, _SPACE), lambda w: w != "")


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _running(values: Column) -> Column:
    """For each of ``values``, the XOR of those before it.

    An array grows by copying, so it is built from blocks of BLOCK values: the work for a line of any length stays
    far below its square.
    """
    grow = lambda items, of: F.aggregate(items, F.array(F.lit(0).cast("long")), lambda done, v: F.concat(
        done, F.array(F.element_at(done, -1).bitwiseXOR(of(v)))))
    blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK)),
                         lambda at: grow(F.slice(values, at, F.lit(BLOCK)), lambda v: v))
    return _with(blocks, lambda b: F.flatten(F.zip_with(b, F.slice(grow(b, lambda v: F.element_at(v, -1)), F.lit(1), F.size(b)),
                 lambda part, before: F.transform(F.slice(part, F.lit(1), F.size(part) - 1), lambda v: v.bitwiseXOR(before)))))


def _whole(words: Column) -> Column:
    """Hash of a row of words: the XOR of one hash for each word and its place."""
    return F.aggregate(F.transform(words, lambda w, i: F.xxhash64(w, i)), F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x))


def _left_out(words: Column) -> Column:
    """Hashes of the line without each of its words, as ``_whole`` gives them.

    Without a word, those before it keep their places and those after it move up by one.
    """
    places = F.transform(words, lambda w, i: F.struct(F.xxhash64(w, i).alias("own"), F.xxhash64(w, i - 1).alias("up")))
    return _with(places, lambda p: _with(F.struct(
        F.aggregate(p, F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x["up"])).alias("all_up"),
        _running(F.transform(p, lambda x: x["own"].bitwiseXOR(x["up"]))).alias("before")),
        lambda t: F.transform(p, lambda x, i: t["all_up"].bitwiseXOR(x["up"]).bitwiseXOR(F.get(t["before"], i)))))


def _halves(words: Column, n: Column) -> Column:
    """Hashes of the first and last half.  Neighbours of ``4k - 1`` and ``4k`` words meet in the halves for ``4k``.

    Lines of fewer than HALVED_WORDS words have the hashes of the whole line and of what is left without each word.
    """
    def pair(k: Column) -> Column:
        return F.array(F.xxhash64(k, F.lit("first"), F.slice(words, F.lit(1), k * 2)),
                       F.xxhash64(k, F.lit("last"), F.slice(words, n - k * 2 + 2, k * 2 - 1)))
    k = F.floor(n / 4).cast("int")
    short = F.concat(F.array(_whole(words)), _left_out(words))
    return (F.when(n < EDIT_WORDS, F.array().cast("array<bigint>"))
            .when(n < HALVED_WORDS - 1, short).when(n < HALVED_WORDS, F.concat(short, pair(k + 1)))
            .when(n % 4 == 3, F.concat(pair(k), pair(k + 1))).otherwise(pair(k)))


def _one_edit(x: Column, y: Column) -> Column:
    """Is ``x``, which is as long as ``y`` or longer by one word, one word away?"""
    differ = F.array_position(F.zip_with(x, y, lambda a, b: F.coalesce(a == b, F.lit(False))), False).cast("int")
    return (differ > 0) & (F.slice(x, differ + 1, F.size(x)) ==
                           F.slice(y, differ + F.when(F.size(x) == F.size(y), 1).otherwise(0), F.size(x)))


def _near_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``(line)`` hashes of lines with an earlier line one word away.  ``lines`` has each distinct line once."""
    halves = lines.filter(F.size("halves") > 0).select("line", "first", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("z")).filter("a <> z")
    open_lines = (halves.join(shared.select("half"), "half").select("line", "first").distinct()
                  .groupBy(F.col("first.id").alias("id")).agg(F.collect_list("first.place").alias("places")))
    picked = _with(F.split("text", "\n"), lambda lines: F.transform("places", lambda p: F.struct(p.alias("place"), F.get(lines, p).alias("text"))))
    texts = docs.join(open_lines, "id").select("id", F.explode(picked).alias("l"))
    texts = materialize(texts.select(F.struct("id", "l.place").alias("first"), _words(F.col("l.text")).alias("words"))
                        .withColumn("line", F.xxhash64("words")).dropDuplicates(["line"]))
    cut = materialize(texts.select("line", "first", F.size("words").alias("n"), F.posexplode(_left_out(F.col("words"))).alias("at", "rest")))
    # A changed word: all lines of such a group are one edit apart, so the earliest speaks for them.
    hubs = (cut.groupBy("n", "at", "rest").agg(F.min(F.struct("first", "line")).alias("hub"), F.count("*").alias("k"))
            .filter("k > 1"))
    changed = (cut.join(hubs, ["n", "at", "rest"]).filter(F.col("line") != F.col("hub.line"))
               .select(F.col("line").alias("x"), F.col("hub.line").alias("y"), F.col("line").alias("later")))
    # An added word: the longer line without it is the other line.
    whole = texts.select(_whole(F.col("words")).alias("whole"), F.col("line").alias("y"), F.col("first").alias("first_y"))
    added = cut.join(whole, F.col("rest") == F.col("whole")).select(
        F.col("line").alias("x"), "y", F.when(F.col("first") > F.col("first_y"), F.col("line")).otherwise(F.col("y")).alias("later"))
    side = lambda p: texts.select(F.col("line").alias(p), F.col("words").alias(f"words_{p}"))
    return (changed.unionByName(added).distinct().join(side("x"), "x").join(side("y"), "y")
            .filter(_one_edit(F.col("words_x"), F.col("words_y"))).select(F.col("later").alias("line")).distinct())


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        count_col: str = "n_dropped") -> DataFrame:
    """All columns of ``docs``, with repeated lines taken out of the text, and ``count_col``, the number of them.

    The earliest line, by document id and place, stays; later ones go if they have the same words or, from
    EDIT_WORDS words, differ by one word changed, added or missing.  Lines without words
    stay.  A null text stays null, and so do documents without an id.  Rows that repeat an id count as one document.  A document may end up with an empty text.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id IS NOT NULL AND text IS NOT NULL")
    words = texts.select("id", F.posexplode(F.split("text", "\n")).alias("place", "text")).select(
        F.struct("id", "place").alias("first"), _words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    placed = materialize(words.select("first", F.xxhash64("words").alias("line"),
                                      _halves(F.col("words"), F.size("words")).alias("halves")))
    lines = materialize(placed.groupBy("line").agg(F.min("first").alias("first"), F.count("*").alias("n"),
                                                   F.first("halves").alias("halves")))
    near = materialize(_near_lines(texts, lines))
    gone = near.withColumn("all", F.lit(True))
    open_lines = lines.select("line", F.col("first").alias("earliest"), "n").join(gone, "line", "left").filter("n > 1 OR all")
    drops = (placed.select("first", "line").join(open_lines, "line").filter("all OR first <> earliest")
             .groupBy(F.col("first.id").alias("_dropped_of")).agg(F.collect_set("first.place").alias("_dropped")))
    kept = lambda text: _with(F.split(text, "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_dropped")), lambda i: F.get(lines, i)), "\n"))
    # The columns go along as one, so that none can have the name of another.
    joined = docs.select(F.struct(*docs.columns).alias("_row")).join(drops, F.col("_row")[id_col] == F.col("_dropped_of"), "left")
    value = lambda c: F.when(F.col("_dropped").isNull(), F.col("_row")[c]).otherwise(kept(F.col("_row")[c])) if c == text_col else F.col("_row")[c]
    return joined.select(*[value(c).alias(c) for c in docs.columns], F.coalesce(F.size("_dropped"), F.lit(0)).alias(count_col))
