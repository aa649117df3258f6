"""Mixing sources to target weights.

A token budget is divided down a tree, such as domain, language and
source.  Siblings share by weight; what a branch can't fill, even when all its
documents are repeated as often as allowed, goes to its siblings first and
to other branches only when these are full too.  Each leaf then takes its
documents in seeded random order, epoch after epoch, up to its budget.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from xylem.llm.quality import words

#: Parts into which a leaf's random order is cut, to find where its budget ends.
SLICES = 1024

Path = tuple[str | None, ...]


def share_out(amount: float, weights: list[float], limits: list[float]) -> list[float]:
    """Divide ``amount`` by weight, none above its limit; what a full one leaves goes to the others."""
    shares, left = [0.0] * len(weights), amount
    open_ = [i for i, w in enumerate(weights) if w > 0 and limits[i] > 0]
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if limits[i] <= unit * weights[i]]
        for i in full or open_:
            shares[i] = limits[i] if full else unit * weights[i]
            left -= shares[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return shares


def budgets(supply: Mapping[Path, int], weights: Mapping[Path, float], total: float,
            max_epochs: int) -> dict[Path, int]:
    """Tokens that each leaf gets of ``total``.

    ``supply`` has the tokens of each leaf, ``weights`` the weight of any
    path from the root among its siblings (1 if not given).  A branch can give what its leaves
    can, so a shortage is met as near to it as possible.
    """
    out: dict[Path, int] = {}

    def divide(leaves: list[Path], depth: int, amount: float) -> None:
        if len(leaves) == 1 and len(leaves[0]) == depth:
            out[leaves[0]] = int(amount + 1e-6)
            return
        groups: dict[Path, list[Path]] = defaultdict(list)
        for leaf in leaves:
            groups[leaf[:depth + 1]].append(leaf)
        names = sorted(groups, key=str)
        shares = share_out(amount, [weights.get(n, 1.0) for n in names],
                           [float(max_epochs * sum(supply[x] for x in groups[n])) for n in names])
        for name, share in zip(names, shares, strict=True):
            divide(groups[name], depth + 1, share)

    if supply:
        divide(list(supply), 0, total)
    return out


def least_whole(supply: Mapping[Path, int], weights: Mapping[Path, float], max_epochs: int) -> int:
    """The least budget from which each leaf gets all its tokens at least once.

    Leaves of weight 0 don't count.  With this budget small leaves are repeated to
    reach their share, and large ones lose nothing.
    """
    most = max_epochs * sum(supply.values())
    wanted = {leaf: supply[leaf] for leaf, n in budgets(supply, weights, most, max_epochs).items() if n}
    low, high = 0, most
    while low < high:
        middle = (low + high) // 2
        given = budgets(supply, weights, middle, max_epochs)
        low, high = (low, middle) if all(given[x] >= n for x, n in wanted.items()) else (middle + 1, high)
    return high


def mix(docs: DataFrame, levels: dict[str, Column], weights: Mapping[Path, float], budget_share: float | None = 1.0,
        max_epochs: int = 1, seed: int = 0, text: str = "text") -> DataFrame:
    """``docs`` mixed to ``weights``, with the tree's levels, ``epoch``, ``n_tokens`` and ``taken_tokens``.

    ``levels`` names the tree's levels from the root and gives each as an
    expression over ``docs``; ``budget_share`` is the budget as a share of
    all tokens, which are words here, or None for the least budget that leaves no document out.  A document comes once for each epoch that
    takes it.  ``taken_tokens`` is less than ``n_tokens`` only for the document at
    which a leaf's budget ends.  NULL levels form branches of their own; texts without
    words, or NULL, take nothing from a budget and come with every full or begun epoch whose
    order reaches them.  Columns of ``docs`` with an added column's name are replaced.
    """
    path = list(levels)
    added = [*path, "epoch", "n_tokens", "taken_tokens"]
    keep = [c for c in docs.columns if c not in added]
    key = "mix_key"
    # Packed away, so that no column of theirs clashes with those used here.
    rows = docs.select(F.struct(*[f"`{c}`" for c in keep]).alias("mix_row"),
                       *[c.cast("string").alias(n) for n, c in levels.items()],
                       F.size(words(F.col(text))).cast("long").alias("n_tokens"),
                       F.xxhash64("doc_id", F.coalesce(F.col(text), F.lit(""))).alias(key))

    small = rows.select(*path, "n_tokens", key)
    supply = {tuple(r[n] for n in path): r["n"] for r in
              small.groupBy(*path).agg(F.sum("n_tokens").alias("n")).collect()}  # one row per leaf
    if budget_share is None:
        supply = {leaf: max(n, 1) for leaf, n in supply.items()}  # so that a leaf of texts without words comes too
        total = least_whole(supply, weights, max_epochs)
    else:
        total = budget_share * sum(supply.values())
    given = budgets(supply, weights, total, max_epochs)
    plan = [(*leaf, given[leaf] // max(n, 1), given[leaf] % max(n, 1)) for leaf, n in supply.items()]
    schema = ", ".join([*(f"`{n}` string" for n in path), "full long", "rest long"])
    leaves = docs.sparkSession.createDataFrame(plan, schema)

    def with_leaf(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Join on the levels, NULL ones included; ``right`` has at most a row per leaf and slice."""
        right = right.select(*[F.col(n).alias(f"_{n}") if n in path else F.col(n) for n in right.columns])
        same = F.lit(True)
        for n in path:
            same = same & left[n].eqNullSafe(right[f"_{n}"])
        return left.join(F.broadcast(right), same, how).drop(*[f"_{n}" for n in path])

    # Place of a row in the random order of the epoch in which its leaf's budget ends.
    at = F.xxhash64(F.lit(seed), "full", key)
    last = with_leaf(small, leaves).filter("rest > 0").withColumn("at", at).withColumn(
        "slice", F.shiftright("at", 54))
    by_slice = last.groupBy(*path, "rest", "slice").agg(F.sum("n_tokens").alias("n")).withColumn(
        "before", F.sum("n").over(W.partitionBy(*path).orderBy("slice")) - F.col("n"))
    ends = by_slice.filter("before < rest and before + n >= rest").select(
        *path, F.col("slice").alias("end_slice"), "before")
    # Only the slice where the budget ends has to be put in order.
    order = W.partitionBy(*path).orderBy("at").rangeBetween(W.unboundedPreceding, W.currentRow)
    cut = (with_leaf(last, ends).filter("slice = end_slice")
           .withColumn("through", F.col("before") + F.sum("n_tokens").over(order))
           .filter("through >= rest").groupBy(*path)
           .agg(F.min(F.struct("at", (F.col("n_tokens") - F.col("through") + F.col("rest")).alias("part"))).alias("cut"))
           .select(*path, "cut.at", F.greatest("cut.part", F.lit(0)).alias("part")))
    cut = cut.withColumnRenamed("at", "end")

    ready = with_leaf(with_leaf(rows, leaves), cut, "left").withColumn("at", at)
    begun = F.when(F.col("end").isNotNull() & (F.col("at") <= F.col("end")), 1).otherwise(0)
    epochs = F.col("full") + begun
    return (ready.filter(epochs > 0)
            .withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), epochs - 1)))
            .withColumn("taken_tokens", F.when((F.col("epoch") == F.col("full")) & (F.col("at") == F.col("end")),
                                               F.col("part")).otherwise(F.col("n_tokens")))
            .select("mix_row.*", *added))
