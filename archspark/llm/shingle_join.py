"""Similarity join of documents on their sets of word shingles.

The join finds every pair of documents whose sets overlap by a given share (Jaccard), and
groups documents that such pairs connect.  It rests on two counting facts:

* Order the tokens of all sets the same way, rarest first.  Two sets that overlap enough share a
  token among the first few of each, their *prefixes*.
* Extend both prefixes by ``c`` tokens and they share ``c + 1`` there.  Deal tokens to ``c``
  classes and two of the shared ones meet in one class.

So a token that few sets hold is indexed alone, and tokens that many sets hold are indexed only in
combinations of two from the same class, which keeps the index linear in the text and its posting
lists short.  Candidate pairs are then verified on the sets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archspark.llm.graph import components
from archspark.llm.words import mix, shingle_sets
from archspark.session import materialize

# Sets that may hold a token before the token is indexed only in combinations.
RARE_SETS = 32
# Buckets that tokens are dealt to, at least.  A set's tokens then lie apart on a small input as on a large one.
LEAST_BUCKETS = 256
# Longs in the bit map that sorts out most pairs before their tokens are compared.
SIGN_WORDS = 8
# Least index keys kept per set, by which a pair with many keys in common is found once and not at each of them.
LEAST_KEYS = 16


def _set_id(tokens: np.ndarray) -> int:
    """Equal sets have equal ids."""
    return int((mix(tokens).sum() ^ mix(tokens + np.uint64(len(tokens))).sum()).astype(np.int64))


def _needed(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Least overlap of a set of ``n`` tokens with any set as similar as asked."""
    return (n * percent + 99) // 100


def _sizes(id_type: pa.DataType, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), _set_id(s)) for s in shingle_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s[0] for s in sets], pa.int64()), pa.array([s[1] for s in sets], pa.int64())],
                names=["id", "n", "set_id"])
    return run


def set_sizes(docs: DataFrame, size: int) -> DataFrame:
    """``(id, n, set_id)``: number of distinct shingles per document, and an id shared by equal sets."""
    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(_sizes(None, size), f"id {kind}, n long, set_id long")


def _postings(size: int, buckets: int):
    """Deals the tokens of every set to buckets by hash; one row per bucket and block of texts."""

    def flush(held):
        counts = np.array([len(s) for s, _ in held])
        tokens = np.concatenate([s for s, _ in held])
        owner = np.repeat(np.arange(len(held)), counts)
        bucket = (tokens >> np.uint64(32)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        bounds = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
        ids, rows = np.array([i for _, i in held], dtype=np.int64), []
        for b in range(buckets):
            part = order[bounds[b]:bounds[b + 1]]
            if len(part):
                who, n = np.unique(owner[part], return_counts=True)
                rows.append((b, ids[who].tobytes(), counts[who].astype(np.int32).tobytes(), n.astype(np.int32).tobytes(),
                             tokens[part].astype(np.uint32).tobytes()))
        cols = list(zip(*rows))
        return pa.RecordBatch.from_arrays([pa.array(cols[0], pa.int32())] + [pa.array(c, pa.binary()) for c in cols[1:]],
                                          names=["bucket", "sets", "sizes", "shares", "tokens"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = {}, 0
        for batch in batches:
            for tokens in shingle_sets(batch.column(0), size):
                key = _set_id(tokens) if len(tokens) else None
                if key is None or key in held:
                    continue
                held[key] = tokens
                total += len(tokens)
                if total > 2_000_000:
                    yield flush([(s, i) for i, s in held.items()])
                    held, total = {}, 0
        if held:
            yield flush([(s, i) for i, s in held.items()])

    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the buckets of one partition: each set's tokens that other sets hold too, with the number of holders."""
    parts: dict[int, list] = {}
    for batch in batches:
        for b, *cols in zip(*(c.to_pylist() for c in batch.columns)):
            parts.setdefault(b, []).append(cols)
    for b in sorted(parts):
        rows = parts.pop(b)
        sets, sizes, shares = (np.concatenate([np.frombuffer(r[k], t) for r in rows])
                               for k, t in ((0, np.int64), (1, np.int32), (2, np.int32)))
        tokens = np.concatenate([np.frombuffer(r[3], np.uint32) for r in rows])
        # A copy of a set may come from several blocks of texts: keep one.
        _, keep = np.unique(sets, return_index=True)
        first = np.zeros(len(sets), dtype=bool)
        first[keep] = True
        tokens, owner = tokens[np.repeat(first, shares)], np.repeat(np.cumsum(first) - 1, np.where(first, shares, 0))
        sets, sizes = sets[first], sizes[first]
        _, which, count = np.unique(tokens, return_inverse=True, return_counts=True)
        count = count[which]
        common = count > 1
        if not common.any():
            continue
        tokens, owner, count = tokens[common].astype(np.uint64) | np.uint64(b << 32), owner[common], count[common]
        bounds = np.flatnonzero(np.diff(owner, prepend=-1, append=-1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(sets[owner[bounds[:-1]]]), pa.array(sizes[owner[bounds[:-1]]].astype(np.int64)),
             pa.array(np.diff(bounds).astype(np.int64)),
             pa.array([tokens[a:z].tobytes() for a, z in zip(bounds[:-1], bounds[1:])], pa.binary()),
             pa.array([count[a:z].astype(np.int64).tobytes() for a, z in zip(bounds[:-1], bounds[1:])], pa.binary())],
            names=["set_id", "n", "shared", "tokens", "counts"])


def _keys(tokens: np.ndarray, counts: np.ndarray, n: int, percent: int) -> np.ndarray:
    """Index keys of one set.  ``tokens`` are those that other sets hold too; the others come first in the order."""
    order = np.lexsort((tokens, counts))
    tokens, counts, own = tokens[order], counts[order], n - len(tokens)
    prefix = n - _needed(n, percent) + 1 - own
    if prefix <= 0:
        return tokens[:0]
    rare = int(np.searchsorted(counts, RARE_SETS, side="right"))
    keys = [mix(tokens[:min(rare, prefix)])]
    if rare < prefix:
        top = n.bit_length() - 1
        # Partners may be a power of two smaller, and both must deal tokens to the same number of classes.
        for level in {top, int(_needed(n, percent)).bit_length() - 1}:
            classes = max(1, (1 << level) // 8)
            many = tokens[rare:prefix + classes]
            dealt = mix(many + np.uint64(classes)) % np.uint64(classes)
            by_class = np.argsort(dealt, kind="stable")
            many, dealt = many[by_class], dealt[by_class]
            for gap in range(1, len(many)):
                same = dealt[gap:] == dealt[:-gap]
                if not same.any():
                    break
                a, b = many[:-gap][same], many[gap:][same]
                keys.append(mix(mix(np.minimum(a, b)) + np.maximum(a, b) * np.uint64(3) + np.uint64(level + 1)))
    return np.unique(np.concatenate(keys))


def _index(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for set_id, n, shared, tokens, counts in zip(*(c.to_pylist() for c in batch.columns)):
                keys = _keys(np.frombuffer(tokens, np.uint64), np.frombuffer(counts, np.int64), n, percent)
                for at in range(0, len(keys), 100_000):
                    part = keys[at:at + 100_000].view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(part), *(pa.array(np.full(len(part), v)) for v in (set_id, n, shared))],
                        names=["key", "set_id", "n", "shared"])
    return run


def _signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks every token of a set on a map of SIGN_WORDS * 64 bits."""
    for batch in batches:
        ids, sets = (c.to_pylist() for c in batch.columns)
        bits = np.zeros((len(ids), SIGN_WORDS * 64), dtype=np.uint8)
        for row, tokens in zip(bits, sets):
            row[mix(np.frombuffer(tokens, np.uint64)) % np.uint64(len(row))] = 1
        words = np.packbits(bits, axis=1).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *(pa.array(w) for w in words.T)],
                                         names=["set_id", *(f"w{i}" for i in range(SIGN_WORDS))])


def _may_overlap(percent: int) -> str:
    """SQL: could the sets ``x`` and ``y`` be similar enough?  A token marked for one and not for the other isn't shared."""
    lacks = lambda p, q: " + ".join(f"bit_count({p}.w{i} & ~{q}.w{i})" for i in range(SIGN_WORDS))
    return (f"least(x.shared - ({lacks('x', 'y')}), y.shared - ({lacks('y', 'x')})) * {100 + percent} "
            f">= (x.n + y.n) * {percent}")


def _verify(percent: int):
    """Keeps pairs whose overlap is large enough.  Tokens that one set holds alone can't overlap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for i, (n, m, x, y) in enumerate(zip(*(batch.column(k).to_pylist() for k in (2, 3, 4, 5)))):
                both = len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                if both * 100 >= percent * (n + m - both):
                    kept.append(i)
            yield pa.RecordBatch.from_arrays([c.take(pa.array(kept, pa.int64())) for c in batch.columns[:2]],
                                             names=["a", "b"])
    return run


def similar_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``(node, root)`` over the ids of distinct shingle sets, connected by pairs that overlap by ``percent``.

    Sets without a partner aren't in the result.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(LEAST_BUCKETS, tasks)
    dealt = (docs.select("text").mapInArrow(_postings(size, buckets),
                                            "bucket int, sets binary, sizes binary, shares binary, tokens binary")
             .repartition(tasks, "bucket"))
    shared = dealt.mapInArrow(_shared, "set_id long, n long, shared long, tokens binary, counts binary")
    # Most sets have too few tokens in common with anything to have a partner at all.
    sets = materialize(shared.groupBy("set_id").agg(F.first("n").alias("n"), F.sum("shared").alias("shared"),
                                                    F.collect_list(F.struct("tokens", "counts")).alias("parts"))
                       .filter(F.col("shared") * 100 >= F.col("n") * percent)
                       .select("set_id", "n", "shared", *(F.expr(
                           f"aggregate(parts, cast('' AS binary), (all, p) -> concat(all, p.{c}))").alias(c)
                           for c in ("tokens", "counts"))))
    index = materialize(sets.mapInArrow(_index(percent), "key long, set_id long, n long, shared long"))

    def linked(pairs: DataFrame) -> DataFrame:
        side = lambda p: sets.select(F.col("set_id").alias(p), F.col("n").alias(f"n_{p}"), F.col("tokens").alias(f"tokens_{p}"))
        return (pairs.select("a", "b").distinct().repartition(tasks, "a", "b").join(side("a"), "a").join(side("b"), "b")
                .filter(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
                .select("a", "b", "n_a", "n_b", "tokens_a", "tokens_b").mapInArrow(_verify(percent), "a long, b long"))

    # First link every posting list to its first set.  That connects most copies with few pairs.
    first = index.groupBy("key").agg(F.min("set_id").alias("a"), F.max("set_id").alias("z")).filter("a <> z")
    star = materialize(linked(first.join(index, "key").filter("a <> set_id").select("a", F.col("set_id").alias("b"))))
    groups = components(star)
    # Then compare what still lies in different groups, so that no link between groups is lost.
    placed = (index.join(first.select("key"), "key").join(groups, index.set_id == groups.node, "left")
              .select("key", "set_id", "n", "shared", F.coalesce("root", "set_id").alias("root")))
    open_keys = placed.groupBy("key").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).filter("lo <> hi")
    left = materialize(placed.join(open_keys.select("key"), "key"))
    signs = (sets.join(left.select("set_id").distinct(), "set_id").select("set_id", "tokens")
             .mapInArrow(_signs, "set_id long, " + ", ".join(f"w{i} long" for i in range(SIGN_WORDS))))
    low = left.groupBy("set_id").agg(F.slice(F.sort_array(F.collect_list("key")), 1, LEAST_KEYS).alias("low"))
    left = materialize(left.join(signs.join(low, "set_id"), "set_id"))
    across = left.alias("x").join(left.alias("y"), F.expr(
        f"x.key = y.key AND x.set_id < y.set_id AND x.root <> y.root AND {_may_overlap(percent)} "
        "AND coalesce(array_min(array_intersect(x.low, y.low)), x.key) >= x.key"))
    more = linked(across.select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))
                  .join(star, ["a", "b"], "left_anti"))
    return components(star.unionByName(more))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``(<id_col>, n_shingles, component_id)``: the group of every document.

    Two documents are linked when their sets of ``size``-word shingles overlap by ``percent`` or
    more (A-Z count as a-z); a group is what links connect, named by its least document id.  A text
    with fewer words has one shingle, the whole sequence.  A null text, or one without words, has
    an empty set and is in a group of its own.  Repeated ids keep one row each.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sizes = materialize(set_sizes(docs, size))
    groups = similar_sets(docs.filter("text IS NOT NULL"), size, percent)
    least = sizes.filter("n > 0").groupBy("set_id").agg(F.min("id").alias("least_id"))
    least = (least.join(groups, least.set_id == groups.node, "left")
             .select("set_id", "least_id", F.coalesce("root", "set_id").alias("root")))
    names = least.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = least.join(names, "root").select("set_id", "component_id", F.lit(True).alias("worded"))
    return (sizes.withColumn("worded", F.col("n") > 0).join(named, ["set_id", "worded"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))
