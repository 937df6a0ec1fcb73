"""Finds personal data: spans of fixed formats, and look-alikes that a trained model accepts.

Fixed formats are e-mail addresses, IP addresses, payment cards and phone numbers in international form.
Wide patterns propose further spans: addresses written with "at" and "dot", phone numbers in national form, cards
with other marks.  No table says which of those are real.  The corpus' own spans of fixed format, rewritten into
such forms where they stand, teach boosted trees what to find; the other proposals teach them what to leave.  Each kind has a
threshold, set on examples kept from training.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from archspark.session import materialize

KINDS = ("email", "ip", "card", "phone")
# Patterns of fixed format, and what a text must hold before the pattern is tried.
FIXED = {
    "email": ("contains(text, '@')", r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": ("contains(text, '.')", r"[0-9]++(?:\.[0-9]++){3}"),
    "card": ("true", r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": ("contains(text, '+')", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
# Wide patterns for candidates.
WIDE = {
    "email": ("(contains(text, '@') OR contains(lower(text), 'at'))",
              r"(?i)[a-z0-9._%+-]++(?:\x20?(?:@|\(at\)|\[at\])\x20?|\x20at\x20)[a-z0-9-]++(?:(?:\.|\x20?(?:\(dot\)|\[dot\])\x20?|\x20dot\x20)[a-z0-9-]++)++"),
    "card": ("true", r"(?<![0-9])[0-9](?:[\x20.-]?[0-9]){12,18}+(?![0-9])"),
    "phone": ("true", r"(?<![0-9+.-])(?:\(?[0-9]{2,5}\)?(?:[\x20./-]{1,2}\(?[0-9]{2,5}\)?){1,4}+|[0-9]{9,11})(?![0-9])"),
}
FEATURES = ("kind", "digits", "luhn", "marks", "length", "groups", "longest", "tail", "bracketed", "dotted", "capital", "zero", "glued_before",
            "glued_after", "plus_before", "told")
TOLD = "(?i)(mail|phone|call|tel|mobile|fax|contact|reach|write|card|visa|payment)[^\\n]{0,20}$"
PRECISION = 0.98  # share of rewritten spans among what a threshold accepts of the examples kept from training


def _quoted(pattern: str) -> str:
    return pattern.replace("\\", "\\\\").replace("'", "\\'")


def _found(kind: str, fixed: bool, gate: str, pattern: str) -> str:
    """SQL: matches with the length of the text since the match before, and with their surroundings.

    Texts are cut at the matches, so that the work grows with the text, however many there are.
    """
    pattern = _quoted(pattern)
    return f"""IF({gate} AND text RLIKE '{pattern}', transform(
        array(named_struct('gaps', split(text, '{pattern}', -1), 'matches', regexp_extract_all(text, '{pattern}', 0))),
        s -> transform(s.matches, (m, i) -> named_struct('kind', {KINDS.index(kind)}, 'fixed', {str(fixed).lower()}, 'gap', length(s.gaps[i]), 'match', m,
            'before', right(s.gaps[i], 40), 'after', left(s.gaps[i + 1], 1))))[0],
        cast(array() AS array<struct<kind:int,fixed:boolean,gap:int,match:string,before:string,after:string>>))"""


_DIGITS = "regexp_replace(match, '[^0-9]', '')"
_LUHN = f"""aggregate(sequence(1, length({_DIGITS})), 0, (sum, i) -> sum + IF(i % 2 = 1,
    cast(substr({_DIGITS}, -i, 1) AS int),
    cast(substr({_DIGITS}, -i, 1) AS int) * 2 - IF(substr({_DIGITS}, -i, 1) > '4', 9, 0))) % 10 = 0"""
_VALID = f"""CASE WHEN kind = 0 THEN true
    WHEN kind = 1 THEN forall(split(match, '[.]'), p -> length(ltrim('0', p)) <= 3 AND cast(concat('0', ltrim('0', p)) AS int) <= 255)
    WHEN kind = 2 AND fixed THEN length({_DIGITS}) BETWEEN 16 AND 19 AND {_LUHN}
    WHEN kind = 2 THEN length({_DIGITS}) BETWEEN 13 AND 19
    WHEN fixed THEN length({_DIGITS}) BETWEEN 8 AND 15
    ELSE length({_DIGITS}) BETWEEN 7 AND 12 END"""
_SPAN_TEXT = ("array_join(transform({spans}, s -> concat(element_at(array(" + ", ".join(f"'{k}'" for k in KINDS)
              + "), s.kind + 1), ':', s.start, ':', s.stop)), ',')")
# Spans of fixed format in the forms that the wide patterns look for; ``style`` is 0 to 3.
_USER, _HOST = "substring_index(match, '@', 1)", "substring_index(match, '@', -1)"
_NATIONAL = r"regexp_replace(match, '^\\+[0-9]{1,2}[\\x20.-]*', '')"
_REWRITTEN = f"""CASE
    WHEN kind = 0 THEN concat({_USER}, element_at(array(' at ', ' [at] ', '(at)', ' at '), style + 1),
        IF(style < 2, {_HOST}, replace({_HOST}, '.', IF(style = 2, '(dot)', ' dot '))))
    WHEN kind = 2 THEN regexp_replace({_DIGITS}, '([0-9]{{4}})(?=[0-9])', IF(style < 2, '$1.', '$1 '))
    WHEN style < 2 OR {_NATIONAL} RLIKE '^[(0]' THEN {_NATIONAL}
    ELSE concat('0', {_NATIONAL}) END"""


def _features(spans: DataFrame) -> DataFrame:
    """Numbers that describe a span's form and surroundings, as one vector.  Digits say nothing about an address."""
    flag = lambda sql: F.expr(f"cast({sql} AS int)")
    groups = "filter(split(match, '[^0-9]+'), g -> g <> '' AND kind <> 0)"
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(spans.withColumns({
        "digits": F.expr(f"IF(kind = 0, 0, length({_DIGITS}))"),
        "luhn": flag(f"kind = 2 AND {_LUHN}"),
        "marks": F.expr("length(regexp_replace(match, '[A-Za-z0-9]', ''))"),
        "length": F.length("match"),
        "groups": F.expr(f"size({groups})"),
        "longest": F.expr(f"coalesce(array_max(transform({groups}, g -> length(g))), 0)"),
        "tail": F.expr("length(regexp_extract(match, '[A-Za-z0-9]*$', 0))"),
        "bracketed": flag(r"match RLIKE '[\\[(]'"),
        "dotted": flag("match RLIKE '(?i)[^a-z]dot[^a-z]'"),
        "capital": flag("match RLIKE '[.][A-Z]'"),
        "zero": flag("match RLIKE '^[(]?0'"),
        "glued_before": flag("before RLIKE '[A-Za-z0-9]$'"),
        "glued_after": flag("after RLIKE '[A-Za-z0-9]'"),
        "plus_before": flag("contains(right(before, 4), '+')"),
        "told": flag(f"before RLIKE '{_quoted(TOLD)}'")}))


def _accept(base: DataFrame, candidates: DataFrame) -> DataFrame:
    """Those ``candidates(row, kind, start, stop, match, before, after)`` that pass the threshold of their kind.

    All rewritten ``base`` spans and all candidates are examples: one half trains the trees, the other sets the thresholds.
    """
    order = F.xxhash64("match", "before", "after", "start", "kind")
    style = F.pmod(F.xxhash64("before", "match"), F.lit(4)).cast("int")
    disguised = base.filter("kind <> 1").withColumn("style", style).withColumn("match", F.expr(_REWRITTEN))
    examples = lambda spans, label: spans.select("kind", "start", "match", "before", "after").withColumn("label", F.lit(label))
    known = materialize(_features(examples(disguised, 1.0).unionByName(examples(candidates, 0.0)))
                        .select("kind", "features", "label", F.pmod(order, F.lit(2)).alias("half")))
    labels = {r.label for r in known.filter("half = 0").select("label").distinct().collect()}
    if 1.0 not in labels:
        return candidates.filter("false")
    if len(labels) < 2:  # nothing to tell apart from
        return candidates
    # Real look-alikes stand unmarked among the candidates, so a few examples never make a leaf of their own.
    trees = GBTClassifier(maxIter=12, maxDepth=4, minInstancesPerNode=10, seed=5).fit(known.filter("half = 0"))
    likely = lambda spans: trees.transform(spans).withColumn("p", F.round(vector_to_array("probability")[1], 2))
    steps = likely(known.filter("half = 1")).groupBy("kind", "p").agg(F.sum("label").alias("good"), F.count("*").alias("n")).collect()
    passed = []
    for kind in range(len(KINDS)):
        threshold, good, n = 2.0, 0.0, 0
        levels = sorted((r for r in steps if r.kind == kind), key=lambda r: -r.p)  # at most 101
        spans, others = sum(r.good for r in levels), sum(r.n - r.good for r in levels)
        weight = max(1.0, spans / max(others, 1))  # a few others among many spans would all pass
        for r, below in zip(levels, [*(r.p for r in levels[1:]), 0.0]):
            good, n = good + r.good, n + r.good + weight * (r.n - r.good)
            if good >= PRECISION * n:
                threshold = (r.p + below) / 2  # midway to the next examples
        passed.append(f"kind = {kind} AND p >= {threshold}")
    return likely(_features(candidates)).filter(" OR ".join(passed))


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, base, added)``: arrays of ``(kind, start, stop)``, sorted; kind is a place in KINDS.

    Starts and stops count characters; the stop is the first one after the span.  ``base`` has the
    spans of fixed format, ``added`` those that the model accepts beside them.  A null text has none.  Rows are
    judged by themselves, also where they repeat an id or have none.
    """
    plain = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = ", ".join(_found(k, fixed, *p) for fixed, patterns in ((True, FIXED), (False, WIDE)) for k, p in patterns.items())
    rows = materialize(plain.select(F.monotonically_increasing_id().alias("row"), "id", F.expr(f"concat({found})").alias("found")))
    # Places are running totals of what lies between the matches of a pattern.
    matches = rows.select("row", F.posexplode("found").alias("place", "m")).select("row", "place", "m.*")
    so_far = Window.partitionBy("row", "fixed", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    spans = matches.withColumn("stop", F.sum(F.col("gap") + F.length("match")).over(so_far).cast("int")) \
        .withColumn("start", F.col("stop") - F.length("match")).filter(_VALID)
    # A candidate meets a span of fixed format if one that begins no later ends after its start, or one begins within it.
    order = Window.partitionBy("row").orderBy("start", "place")
    earlier = F.max(F.expr("IF(fixed, stop, NULL)")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    later = F.min(F.expr("IF(fixed, start, NULL)")).over(order.rowsBetween(0, Window.unboundedFollowing))
    spans = materialize(spans.withColumn("met", F.coalesce(earlier > F.col("start"), F.lit(False)) | F.coalesce(later < F.col("stop"), F.lit(False)))
                        .filter("fixed OR NOT met").select("row", "fixed", "kind", "start", "stop", "match", "before", "after"))
    base = spans.filter("fixed")
    kept = base.select("row", "fixed", "kind", "start", "stop").unionByName(
        _accept(base, spans.filter("NOT fixed")).select("row", F.lit(False).alias("fixed"), "kind", "start", "stop"))
    span = F.struct("kind", "start", "stop")
    lists = kept.groupBy("row").agg(F.array_sort(F.collect_list(F.when(F.col("fixed"), span))).alias("base"),
                                    F.array_sort(F.collect_list(F.when(~F.col("fixed"), span))).alias("added"))
    none = F.expr("cast(array() AS array<struct<kind:int,start:int,stop:int>>)")
    return rows.select("row", "id").join(lists, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce("base", none).alias("base"), F.coalesce("added", none).alias("added"))


def span_digests(spans: DataFrame) -> DataFrame:
    """Numbers of spans of fixed format by kind, the SHA-256 of their list, and the list of all spans as text."""
    ids = [c for c in spans.columns if c not in ("base", "added")]
    return spans.select(
        *ids, *[F.expr(f"cast(size(filter(base, b -> b.kind = {i})) AS long)").alias(f"n_{k}") for i, k in enumerate(KINDS)],
        F.sha2(F.expr(_SPAN_TEXT.format(spans="base")).cast("binary"), 256).alias("base_sha256"),
        F.expr(_SPAN_TEXT.format(spans="array_sort(array_union(base, added))")).alias("spans"))
