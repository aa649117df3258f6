"""General table operations the jobs are built from.

"First" always means first by an explicit order column, never by the
order rows happen to arrive in; every operation is an ordinary partial +
final aggregate, a semi-join or a bounded top-n, so none gathers a key's
rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """The right side of a many-to-one join repeats a key."""


def value_counts(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """Frequency of each non-NULL value of ``col``."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, col: str, k: int, name: str = "n") -> DataFrame:
    """The ``k`` most frequent non-NULL values of ``col``, ties by value, ranked from 1.

    The ranking window runs over the ``k`` rows kept by the distributed
    top-n, never over the whole table.
    """
    top = value_counts(df, col, name).orderBy(F.desc(name), col).limit(k)
    w = Window.orderBy(F.desc(name), col)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), col, name)


def first_n(df: DataFrame, n: int | None, order: list, key: str | None = None) -> DataFrame:
    """The first ``n`` rows in ``order`` (0 or None: all rows).

    With ``key``, the rows of the first ``n`` distinct keys, keys ranked by
    their first row.
    """
    if not n:
        return df
    if key is None:
        return df.orderBy(*order).limit(n)
    firsts = df.groupBy(key).agg(F.min(F.struct(*order)).alias("_first"))
    chosen = firsts.orderBy("_first", key).limit(n).select(key)
    return df.join(chosen, key, "left_semi")


def dedupe_first(df: DataFrame, keys: list, order: str, cols: list,
                 complete: bool = True) -> DataFrame:
    """Per key, ``cols`` of the first row by ``order``; with ``complete``,
    only rows where every one of ``cols`` is non-NULL take part."""
    rows = df
    if complete:
        for c in cols:
            rows = rows.where(F.col(c).isNotNull())
    first = rows.groupBy(*keys).agg(F.min_by(F.struct(*cols), F.col(order)).alias("_r"))
    return first.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def restrict_to_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``keys`` (a semi-join)."""
    return df.join(keys.select(key).distinct(), key, "left_semi")


def check_unique(df: DataFrame, key: str) -> None:
    """Raise when ``key`` repeats; only the first offending key reaches the driver."""
    dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).limit(1)
    rows = dup.collect()
    if rows:
        raise DuplicateKeyError(f"{key} {rows[0][key]!r} occurs {rows[0]['n']} times")


def join_many_to_one(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join that refuses a right side with a repeated key.

    NULL keys match each other, as a keyed lookup of missing values does.
    """
    check_unique(right, key)
    r = right.withColumnRenamed(key, "_rkey")
    j = left.join(r, left[key].eqNullSafe(r["_rkey"]), "left")
    return j.drop("_rkey")


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Each distinct value of ``col`` once, NULL included."""
    return df.select(col).distinct()


def combine(*dfs: DataFrame) -> DataFrame:
    """Bag union aligned by column name; missing columns are NULL, duplicates stay."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def apply_reducer(reducer: str | object, col: Column) -> Column:
    """An aggregate by name (``mean``, ``sum``, ``median``, ``max``, ``min``) or a
    ``Column -> Column`` aggregate function."""
    named = {"mean": F.avg, "sum": F.sum, "median": F.median, "max": F.max, "min": F.min}
    if callable(reducer):
        return reducer(col)
    if reducer not in named:
        raise ValueError(f"unsupported reducer {reducer!r}; use one of {sorted(named)}")
    return named[reducer](col)


def distinct_counts(df: DataFrame, cols: list[str]) -> dict[str, int]:
    """Exact number of distinct non-NULL values of each column, in one job.

    The columns are stacked as (column, value) pairs and de-duplicated
    together (combined on the map side), instead of putting several
    distinct counts into one aggregate with other statistics: Spark would
    then keep the other statistics' buffers per distinct value.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("k"), F.col(c).cast("string").alias("v"))
                                for i, c in enumerate(cols)]))
    stacked = df.select(pairs.alias("p")).select("p.k", "p.v").where(F.col("v").isNotNull())
    found = {r["k"]: r["n"] for r in
             stacked.distinct().groupBy("k").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {c: int(found.get(i, 0)) for i, c in enumerate(cols)}
