"""Mixing sources to target weights, down a tree of domains, languages and sources.

A budget of tokens is dealt out from the root: a branch gets its weight's share
of its parent's budget. A branch that can't fill its share gives the rest to its
siblings, and only what they can't take either goes to the branches above. Every
leaf then gives whole epochs of its documents and the first tokens of one more,
in an order drawn anew by a seeded hash for each epoch.

Without a budget, every document is drawn once, and what lies below its share is
repeated: the budget is the least one for which no branch at the top must give up
documents, and it is dealt out down the tree in the same way. A branch far over its
weight stays as large as it is, so the others come as near to their shares as their
epochs allow.

The driver sees one row for each branch that the tree names and one for all
others beside it. Where the last epoch ends is found from sums over ranges of
the hash, so no leaf's documents are gathered in one task, and no text moves.

Edge cases: null and unnamed values take the branch ``other``; an empty branch
gives its share away; rows repeated in full are drawn or left out together; an
empty table gives an empty result; further columns are kept.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from basketcast.llm.tokens import read_ranks, token_ids
from basketcast.session import new_run_dir

OTHER = "other"
EPOCHS = 2
SEED = 97
#: Ranges of the hash whose tokens are summed, as a power of two.
RANGE_BITS = 12


class Branch(NamedTuple):
    """A branch's weight beside its siblings and the branches below it (none: a leaf).

    Siblings without a weight share by the tokens that they hold.
    """

    weight: float | None = None
    below: dict[str, Branch] = {}


#: One large crawl beside smaller collections, with English above the other languages.
LANGUAGES = {"en": Branch(6), "de": Branch(1.5), "fr": Branch(1.5), "es": Branch(1), OTHER: Branch(0.5)}


def even_tree(domains: dict[str, tuple[float, list[str]]], languages: dict[str, Branch] = LANGUAGES) -> dict[str, Branch]:
    """A tree with the given languages in each domain, and each domain's sources as large as they are."""

    def sources(names: list[str]) -> dict[str, Branch]:
        return {name: Branch() for name in [*names, OTHER]}

    return {domain: Branch(weight, {lang: Branch(b.weight, sources(names)) for lang, b in languages.items()}) for domain, (weight, names) in domains.items()}


def weighed(tree: dict[str, Branch], held: dict[tuple[str, ...], int], path: tuple[str, ...] = ()) -> dict[str, Branch]:
    """The tree with the tokens that a branch holds as its weight where it has none."""

    def own(name: str) -> float:
        return float(sum(n for leaf, n in held.items() if leaf[: len(path) + 1] == (*path, name)))

    return {name: Branch(own(name) if b.weight is None else b.weight, weighed(b.below, held, (*path, name))) for name, b in tree.items()}


def leaves(tree: dict[str, Branch], path: tuple[str, ...] = ()) -> dict[tuple[str, ...], float]:
    """Each leaf's share of the whole."""
    total = sum(b.weight or 0 for b in tree.values()) or 1
    out: dict[tuple[str, ...], float] = {}
    for name, branch in tree.items():
        inner = leaves(branch.below, (*path, name)) if branch.below else {(*path, name): 1.0}
        out |= {leaf: share * (branch.weight or 0) / total for leaf, share in inner.items()}
    return out


def within(total: float, weights: dict[str, float], least: dict[str, float], most: dict[str, float]) -> dict[str, float]:
    """Parts of a total in proportion to their weights, but none outside its bounds."""

    def parts(level: float) -> dict[str, float]:
        return {name: min(max(level * w, least[name]), most[name]) if w > 0 else least[name] for name, w in weights.items()}

    # The parts' sum grows with the level, evenly between those where a part meets a bound.
    turns = sorted({bound[name] / w for name, w in weights.items() if w > 0 for bound in (least, most)})
    low = max((t for t in turns if sum(parts(t).values()) <= total), default=0.0)
    high = min((t for t in turns if t > low), default=low)
    start, end = (sum(parts(t).values()) for t in (low, high))
    return parts(low + (high - low) * min(1.0, max(0.0, total - start) / (end - start)) if end > start else low)


def deal_out(
    tree: dict[str, Branch],
    budget: float,
    most: dict[tuple[str, ...], float],
    least: dict[tuple[str, ...], float] | None = None,
    path: tuple[str, ...] = (),
) -> dict[tuple[str, ...], float]:
    """Tokens for each leaf, level by level. Shortages go to siblings before ancestors.

    ``most`` is what each leaf can give, ``least`` what it gives in any case (0 by default).
    """

    def below(tokens: dict[tuple[str, ...], float] | None) -> dict[str, float]:
        return {name: float(sum(v for leaf, v in (tokens or {}).items() if leaf[: len(path) + 1] == (*path, name))) for name in tree}

    own = within(budget, {name: b.weight for name, b in tree.items()}, below(least), below(most))
    out: dict[tuple[str, ...], float] = {}
    for name, branch in tree.items():
        out |= deal_out(branch.below, own[name], most, least, (*path, name)) if branch.below else {(*path, name): own[name]}
    return out


def fill_up(shares: dict[tuple[str, ...], float], held: dict[tuple[str, ...], int], epochs: int) -> dict[tuple[str, ...], float]:
    """Tokens for each leaf without a budget: all that it holds, and more where that is below its share of the result.

    A leaf gets more until it has its share or reaches ``epochs``. Shares of empty leaves are spread over all others.
    """
    whole = sum(shares[leaf] for leaf, n in held.items() if n) or 1

    def given(total: float) -> dict[tuple[str, ...], float]:
        return {leaf: float(min(max(n, total * shares[leaf] / whole), n * epochs)) for leaf, n in held.items()}

    # The smallest total that the leaves' tokens add up to: below it, they add up to more.
    low = float(sum(held.values()))
    high = low * epochs
    for _ in range(64):
        middle = (low + high) / 2
        if sum(given(middle).values()) > middle * (1 + 1e-12):
            low = middle
        else:
            high = middle
    return given(low)


def _leaf(tree: dict[str, Branch], levels: list[Column]) -> Column:
    """The path of a row's leaf, names that the tree doesn't have taken as ``other``."""
    names: list[set[str]] = [set() for _ in levels]

    def gather(branches: dict[str, Branch], depth: int) -> None:
        names[depth] |= set(branches)
        for b in branches.values():
            if b.below:
                gather(b.below, depth + 1)

    gather(tree, 0)
    return F.array(*[F.when(level.isin(*sorted(known)), level).otherwise(OTHER) for level, known in zip(levels, names)])


def _order(epoch: Column) -> Column:
    return F.xxhash64(F.col("doc_id"), epoch, F.lit(SEED))


def mix(
    docs: DataFrame,
    tree: dict[str, Branch],
    levels: list[Column],
    tokens: Column,
    budget: int | None = None,
    epochs: int = EPOCHS,
    into: str = "epoch",
) -> DataFrame:
    """The documents drawn for the budget, once for each epoch that draws them.

    ``levels`` gives each row's names from the top of the tree down; every leaf
    lies as deep. No leaf gives more than ``epochs``. Without a budget, every leaf
    gives all its documents at least once, and more only up to its share.
    Adds the epoch (from 0) under the name ``into`` and keeps all other columns.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "token-counts")
    counted = docs.select("doc_id", _leaf(tree, levels).alias("leaf"), tokens.alias("tokens"))
    counted.write.parquet(path)
    counted = spark.read.parquet(path)
    found = {tuple(r[0]): r[1] or 0 for r in counted.groupBy("leaf").agg(F.sum("tokens")).collect()}
    held = {leaf: found.get(leaf, 0) for leaf in leaves(tree)}
    if missing := set(found) - set(held):
        raise ValueError(f"the tree has no branch for {missing}; add '{OTHER}' where names may be missing")
    tree = weighed(tree, held)
    most = {leaf: float(n * epochs) for leaf, n in held.items()}
    if budget is None:
        top = {name: Branch(b.weight) for name, b in tree.items()}
        inside = {(name,): sum(n for leaf, n in held.items() if leaf[0] == name) for name in tree}
        dealt = deal_out(tree, sum(fill_up(leaves(top), inside, epochs).values()), most, held)
    else:
        dealt = deal_out(tree, budget, most)
    # Documents without tokens cost nothing and are drawn once.
    rows = [(list(leaf), *(divmod(round(dealt[leaf]), n) if n else (1, 0))) for leaf, n in held.items()]
    plan = F.broadcast(spark.createDataFrame(rows, "leaf array<string>, whole int, rest long"))
    # The last epoch: all ranges before the one where the tokens end, and the start of that one.
    last = counted.join(plan, "leaf").withColumn("at", _order(F.col("whole"))).withColumn("range", F.shiftright("at", 64 - RANGE_BITS))
    sums = last.groupBy("leaf", "rest", "range").agg(F.sum("tokens").alias("own"))
    upto = F.sum("own").over(W.partitionBy("leaf").orderBy("range"))
    ends = sums.withColumn("upto", upto).where("upto > rest AND upto - own <= rest").select("leaf", "range", (F.col("upto") - F.col("own")).alias("before"))
    within = last.join(F.broadcast(ends), ["leaf", "range"])
    running = F.col("before") + F.sum("tokens").over(W.partitionBy("leaf").orderBy("at"))
    stops = within.withColumn("running", running).where("running > rest").groupBy("leaf").agg(F.min("at").alias("_stop"))
    free = "_" * (1 + max(map(len, docs.columns)))  # a name that no column has
    stop = plan.join(stops, "leaf", "left").select(F.struct("leaf", "whole", "_stop").alias(free))
    # A leaf whose last epoch takes nothing, or everything, has no stop within it.
    drawn = docs.join(F.broadcast(stop), _leaf(tree, levels) == F.col(free)["leaf"])
    whole = F.col(free)["whole"]
    times = whole + F.when(_order(whole) < F.col(free)["_stop"], 1).otherwise(0)
    return drawn.where(times > 0).withColumn(into, F.explode(F.sequence(F.lit(0), times - 1))).drop(free)


def count_tokens(ranks: bytes, text: Column | str) -> Column:
    """The number of tokens of each whole text."""

    @F.arrow_udf(LongType())
    def tokens(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([len(token_ids(ranks, t.as_py())) for t in texts], np.int64))

    return tokens(text)


#: The collections' documents come from many small sources; everything else is crawled.
COLLECTIONS = [f"src{i}" for i in range(1, 20)]
TREE = even_tree({"crawl": (1, ["src0"]), "collections": (2, COLLECTIONS), OTHER: (0.1, [])})


def domain(source: Column) -> Column:
    return F.when(source == "src0", "crawl").when(source.isin(*COLLECTIONS), "collections").otherwise(OTHER)


def mix_corpus(docs: DataFrame, tree: dict[str, Branch] = TREE, levels: list[Column] | None = None, into: str = "epoch") -> DataFrame:
    """Mix documents by a tree, repeated where their weight asks for it.

    ``levels`` gives a row's names down the tree; for TREE they are the domain of
    its ``source``, its ``lang`` and its ``source``.
    """
    levels = levels or [domain(F.col("source")), F.col("lang"), F.col("source")]
    return mix(docs, tree, levels, count_tokens(read_ranks(), "text"), into=into)


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, once for each epoch that draws them."""
    return mix_corpus(spark.read.parquet(f"{sf_dir}/documents.parquet"))
