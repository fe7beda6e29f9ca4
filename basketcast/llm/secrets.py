"""Secrets in texts: known shapes, and strings too random to be words.

Known shapes are assignments to a secret's name, access keys and long hex
numbers. Beside them, every long run of letters and digits is a candidate: a
window slides over it, and the Shannon entropy of its characters follows from
the counts of the one that goes out and the one that comes in. A run is a secret
if a window's entropy reaches the bound of its character class and, but for hex
numbers, small letters, capitals and digits take turns as they don't in words,
names and paths. Runs that an allow-list knows are passed over; the list never
touches the known shapes. Where a known shape or a placeholder word covers part of
a run, what is left on either side is a run too.

Everything is built from DataFrame functions. A text without a candidate costs
a few pattern searches and nothing more.

Edge cases: a null text has no secrets, and hiding leaves it null; overlapping
finds are hidden as one; a run of over 400 characters is looked at in parts that
share a window less one character, so that long encoded files cost no more than
their length, and is a secret as a whole if a part is; columns other than
``text`` are kept and may have any names but that of the added one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Each known shape's pattern; the group, where there is one, must have eight characters or more.
SHAPES = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
SHORTEST_VALUE = 8
RANDOM = "random"
WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Parts of a run, as the group: up to 400 characters, each 381 after the one before, so that every window lies in one.
PART = r"(?=(.{20,400})).{1,381}"
#: Character classes from narrow to wide, and the bits per character that make a window of one a secret.
CLASSES = {r"^[0-9a-fA-F]+$": 3.2, r"[0-9]": 3.8, r"[a-z].*[A-Z]|[A-Z].*[a-z]": 4.0}
#: A letter after a digit, or a capital after a small letter, three times close together.
TURN = r"(?:[0-9][A-Za-z]|[a-z][A-Z])"
MIXED = f"{TURN}.{{0,8}}?{TURN}.{{0,8}}?{TURN}"
#: Numbers, and ids in the usual five groups.
ALLOWED = (r"^[0-9+/_=-]+$", r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$")
#: Words that stand for a secret, and runs of one alphabet's order.
PLACEHOLDERS = ("example", "placeholder", "changeme", "xxxxxx", "abcdefgh", "01234567")
HIDDEN = "[secret]"


def _places(text: Column, pattern: str, found: Column) -> Column:
    """Start, end and string of each match; ``found`` holds the matches of ``pattern`` in order."""
    sizes = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(found)), found, lambda gap, m: F.struct(F.length(gap).alias("gap"), m.alias("m")))
    none = F.array().cast("array<struct<start:int,end:int,m:string>>")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.length(x["m"])
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(F.struct(start.alias("start"), end.alias("end"), x["m"].alias("m")))).alias("out"))

    walked = F.aggregate(sizes, F.struct(F.lit(0).alias("at"), none.alias("out")), step, lambda state: state["out"])
    return F.when(F.size(found) > 0, walked).otherwise(none)


def _blanked(text: Column, spans: Column) -> Column:
    """The text with blanks in the place of the spans, which are ordered by their starts."""

    def step(state: Column, x: Column) -> Column:
        start, end = F.greatest(x["start"], state["at"]), F.greatest(x["end"], state["at"])
        gap = F.substring(text, state["at"] + 1, start - state["at"])
        return F.struct(end.alias("at"), F.concat(state["out"], gap, F.repeat(F.lit(" "), end - start)).alias("out"))

    blanked = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, blanked).otherwise(text)


def _count(window: Column, char: Column) -> Column:
    return F.length(window) - F.length(F.replace(window, char, F.lit("")))


def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)


def highest_entropy(run: Column) -> Column:
    """The highest Shannon entropy, in bits per character, of the run's windows.

    The sum of n * log2(n) over the characters' counts n is kept from window to
    window and changed by two characters each time.
    """

    def step(state: Column, i: Column) -> Column:
        before = F.substring(run, F.greatest(i - WINDOW, F.lit(1)), F.least(i - 1, F.lit(WINDOW)))
        gone = _count(before, F.substring(run, i - WINDOW, F.lit(1)))
        less = F.when(i > WINDOW, state["sum"] - _weight(gone) + _weight(gone - 1)).otherwise(state["sum"])
        kept = F.when(i > WINDOW, F.substring(before, F.lit(2), F.lit(WINDOW))).otherwise(before)
        come = _count(kept, F.substring(run, i, F.lit(1)))
        total = less - _weight(come) + _weight(come + 1)
        bits = F.log2(F.lit(float(WINDOW))) - total / WINDOW
        return F.struct(total.alias("sum"), F.when(i >= WINDOW, F.greatest(state["most"], bits)).otherwise(state["most"]).alias("most"))

    return F.aggregate(F.sequence(F.lit(1), F.length(run)), F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("most")), step, lambda state: state["most"])


def _is_random(run: Column, allowed: Sequence[str]) -> Column:
    """Whether a window of a run reaches the bound of the first character class that the run belongs to."""
    bound = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES.items()):
        bound = F.when(run.rlike(pattern), bits).otherwise(bound)
    passed = bound.isNull() | ~(run.rlike(next(iter(CLASSES))) | run.rlike(MIXED))
    for pattern in allowed:
        passed = passed | run.rlike(pattern)
    parts = F.regexp_extract_all(run, F.lit(PART), F.lit(1))
    return F.when(passed, False).otherwise(F.exists(parts, lambda part: highest_entropy(part) >= bound))


def _without_placeholders(text: Column) -> Column:
    """The text with blanks in the place of placeholder words, where it has a candidate at all."""
    left = text
    for word in PLACEHOLDERS:
        left = F.regexp_replace(left, f"(?i){word}", " " * len(word))
    return F.when(text.rlike(CANDIDATE) & text.rlike("(?i)" + "|".join(PLACEHOLDERS)), left).otherwise(text)


def find_secrets(docs: DataFrame, into: str = "secrets", allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Add an array of (start, end, kind), by start and then in the order of the kinds.

    Places are counted in code points, the end excluded. Kinds are those of
    SHAPES and then ``random``, which never overlaps a known shape.
    """
    text = F.coalesce("text", F.lit(""))
    kinds = [*SHAPES, RANDOM]
    matched = F.struct(*[F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(k) for k, p in SHAPES.items()])
    places = F.struct(*[_places(text, p, F.col(f"{into}.{k}")).alias(k) for k, p in SHAPES.items()])

    def marked(kind: str, found: Column) -> Column:
        return F.transform(found, lambda x: F.struct(x["start"].alias("start"), F.lit(kinds.index(kind)).alias("order"), x["end"].alias("end"), F.lit(kind).alias("kind")))

    long_enough = F.filter(F.col(f"{into}.assign"), lambda x: F.length(F.regexp_extract(x["m"], SHAPES["assign"], 1)) >= SHORTEST_VALUE)
    known = F.array_sort(F.concat(marked("assign", long_enough), marked("access", F.col(f"{into}.access")), marked("hex", F.col(f"{into}.hex"))))
    left, runs = F.col(f"{into}.left"), F.col(f"{into}.runs")
    random = F.filter(_places(left, CANDIDATE, runs), lambda x: _is_random(x["m"], allowed))
    both = F.array_sort(F.concat(F.col(f"{into}.known"), marked(RANDOM, random)))
    return (
        docs.withColumn(into, matched)
        .withColumn(into, places)
        .withColumn(into, F.struct(known.alias("known")))
        .withColumn(into, F.struct(F.col(f"{into}.known").alias("known"), _blanked(text, F.col(f"{into}.known")).alias("left")))
        .withColumn(into, F.struct(F.col(f"{into}.known").alias("known"), _without_placeholders(left).alias("left")))
        .withColumn(into, F.struct(F.col(f"{into}.known").alias("known"), left.alias("left"), F.regexp_extract_all(left, F.lit(CANDIDATE), F.lit(0)).alias("runs")))
        .withColumn(into, F.transform(both, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    )


def hide_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Put ``[secret]`` in the place of every secret; all rows and columns are kept."""
    into = "secrets_" + "_".join(docs.columns)
    text, spans = F.col("text"), F.col(into)

    def step(state: Column, x: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(x["start"] - state["at"], F.lit(0)))
        new = F.when(x["start"] >= state["at"], F.concat(state["out"], gap, F.lit(HIDDEN))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"), new.alias("out"))

    hidden = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return find_secrets(docs, into, allowed).withColumn("text", F.when(F.size(spans) > 0, hidden).otherwise(text)).drop(into)


def scan_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known shapes, their digest, and all spans.

    Spans are written kind:start:end and joined by commas.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    spans = F.col("secrets")

    def joined(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    counts = [F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in SHAPES]
    base = F.sha2(joined(F.filter(spans, lambda x: x["kind"] != RANDOM)), 256).alias("base_sha256")
    return find_secrets(docs).select("doc_id", *counts, base, joined(spans).alias("spans"))
