"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements and one bit per failed
rule; a policy is a named set of rules, applied to the bits without reading a text again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archspark.llm.words import range_hashes, text_blocks, word_hashes, word_spans

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks")

# Rule name -> SQL that is true where the rule fails.  A rule's bit is its place here: add new ones at the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND n_lines >= 4",
    "capitals": "100 * n_upper > 50 * word_chars",
    "shouting": "10 * n_marks > 3 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}
# Policies by version.  Published versions stay as they are.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": tuple(RULES),
}

_SYMBOLS, _UPPER, _START = np.zeros(256, bool), np.zeros(256, bool), np.ones(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_UPPER[ord("A"):ord("Z") + 1] = True
_START[0x80:0xC0] = False  # later bytes of a code point


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def measure(texts: pa.Array) -> np.ndarray:
    """One row of MEASURES per text."""
    out = []
    for first, last, data, offsets in text_blocks(texts):
        starts, ends, heads = word_spans(data, offsets)
        words, n = word_hashes(data, starts, ends, lower=False), np.diff(heads)
        owner = np.repeat(np.arange(last - first), n)
        inside = np.zeros(len(data) + 1, dtype=np.int8)
        inside[starts] += 1
        np.subtract.at(inside, ends, 1)
        inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
        # Three-word windows found twice or more in one text.
        covered = np.zeros(len(words), dtype=bool)
        if len(words) > 2:
            keys = words[:-2] * np.uint64(3) + words[1:-1] * np.uint64(0x9E3779B97F4A7C15) + words[2:] * np.uint64(
                0xC2B2AE3D27D4EB4F) + owner[:-2].astype(np.uint64) * np.uint64(0x165667B19E3779F9)
            at = np.flatnonzero(owner[:-2] == owner[2:])
            order = at[np.argsort(keys[at], kind="stable")]
            same = keys[order[1:]] == keys[order[:-1]]
            again = np.concatenate([order[1:][same], order[:-1][same]])
            for k in range(3):
                covered[again + k] = True
        # Lines that hold a word and equal an earlier line of their text.
        cuts = np.flatnonzero(data == 10)
        line_starts = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], cuts + 1]))
        line_starts = line_starts[line_starts < len(data)]
        line_owner = np.searchsorted(offsets, line_starts, side="right") - 1
        stops = np.append(cuts, len(data))
        line_ends = np.minimum(stops[np.searchsorted(stops, line_starts)], offsets[line_owner + 1])
        worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        line_starts, line_ends, line_owner = line_starts[worded], line_ends[worded], line_owner[worded]
        lines = range_hashes(data, line_starts, line_ends) + line_owner.astype(np.uint64) * np.uint64(0x165667B19E3779F9)
        order = np.argsort(lines, kind="stable")
        twice = np.zeros(len(lines), dtype=bool)
        twice[order[1:]] = lines[order[1:]] == lines[order[:-1]]
        count = lambda who, what=None: np.bincount(who, what, minlength=last - first).astype(np.int64)
        out.append(np.stack([
            n, _sums(_START[data] & inside, offsets), _sums(_SYMBOLS[data], offsets), count(line_owner, twice),
            count(owner, covered), count(line_owner), _sums(_UPPER[data], offsets), _sums(data == ord("!"), offsets)], axis=1))
    return np.concatenate(out) if out else np.zeros((0, len(MEASURES)), np.int64)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = measure(batch.column(1))
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in rows.T)], names=["id", *MEASURES])


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, measures, failed)``, one row per row of ``docs``; bit k of ``failed`` is set where rule k fails.

    A null or empty text has no words and fails the rules that ask for some.  Other columns are ignored.
    """
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _measure, f"id {kind}, " + ", ".join(f"{m} long" for m in MEASURES))
    bits = " + ".join(f"IF({rule}, {1 << k}L, 0L)" for k, rule in enumerate(RULES.values()))
    return rows.withColumn("failed", F.expr(bits)).withColumnRenamed("id", id_col)


def policy_mask(rules: Sequence[str]) -> int:
    return sum(1 << list(RULES).index(r) for r in rules)


def apply_policy(ledger: DataFrame, policy: str, column: str = "kept") -> DataFrame:
    """Adds ``column``: true where no rule of the policy fails."""
    return ledger.withColumn(column, F.col("failed").bitwiseAND(policy_mask(POLICIES[policy])) == 0)


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """``(rule, failed, only)``: documents that each rule of a policy fails, and those that only this rule fails.

    The second figure is what the policy would win back without the rule.  Both are sums over the bits.
    """
    mask, names = policy_mask(POLICIES[policy]), POLICIES[policy]
    held = F.col("failed").bitwiseAND(mask)
    counts = ledger.groupBy(held.alias("held")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(policy_mask([r])).cast("long").alias("bit"))
                                for r in names])).alias("r")
    return (counts.select("held", "n", rules).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("held").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("held") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only")))
