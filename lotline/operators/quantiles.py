"""Exact order statistics of numeric columns without holding a column in one task.

Spark's exact ``median`` keeps every distinct value of a column in one aggregation
buffer, which does not survive a large table. Here each wanted rank is first
bracketed with ``percentile_approx`` (mergeable sketches of bounded size), then the
values below the bracket are counted, and only the values inside the bracket are
collected. A bracket holding more than ``collect_limit`` values is narrowed by
histogram passes (one small aggregation each) until it is small or constant.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.stats import nan_to_null

BUCKETS = 4096


@dataclass
class _Target:
    column: str
    rank: int          # 0-based rank among present values
    lo: float
    hi: float
    below: int = 0     # present values strictly below lo
    inside: int = 0    # present values in [lo, hi]
    value: float | None = None


def _present_values(df: DataFrame, columns) -> DataFrame:
    return df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])


def exact_medians(df: DataFrame, columns, accuracy: int = 10_000,
                  collect_limit: int = 200_000) -> dict[str, float | None]:
    """Exact median of each column (mean of the middle two for an even count).

    Null and NaN are skipped; a column without present values gives None. The
    first pass counts each column and brackets its middle ranks with a sketch, the
    second counts values below and inside each bracket, the third collects only
    the bracketed values."""
    vals = _present_values(df, columns)
    eps = 3.0 / accuracy
    stats = vals.agg(
        *[F.count(c).alias(f"n{i}") for i, c in enumerate(columns)],
        *[F.percentile_approx(c, [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias(f"b{i}")
          for i, c in enumerate(columns)]).first()
    targets: list[_Target] = []
    for i, c in enumerate(columns):
        n = stats[f"n{i}"]
        if n:
            lo, hi = stats[f"b{i}"]
            for k in sorted({(n - 1) // 2, n // 2}):
                targets.append(_Target(c, k, min(lo, hi), max(lo, hi)))
    if targets:
        _count(vals, targets)
        missed = [t for t in targets if not (t.below <= t.rank < t.below + t.inside)]
        for t in missed:
            # The sketch missed (it should not); fall back to the whole range.
            t.lo, t.hi = _full_range(vals, t.column)
        if missed:
            _count(vals, missed)
        _resolve(vals, targets, collect_limit)
    out: dict[str, float | None] = {c: None for c in columns}
    for c in columns:
        picked = [t.value for t in targets if t.column == c]
        if picked:
            out[c] = sum(picked) / len(picked)
    return out


def _full_range(vals: DataFrame, column: str):
    r = vals.agg(F.min(column), F.max(column)).first()
    return r[0], r[1]


def _count(vals: DataFrame, targets) -> None:
    aggs = []
    for j, t in enumerate(targets):
        x = F.col(t.column)
        aggs.append(F.count_if(x < F.lit(t.lo)).alias(f"below{j}"))
        aggs.append(F.count_if(x.between(F.lit(t.lo), F.lit(t.hi))).alias(f"inside{j}"))
    row = vals.agg(*aggs).first()
    for j, t in enumerate(targets):
        t.below, t.inside = row[f"below{j}"], row[f"inside{j}"]


def _resolve(vals: DataFrame, targets, collect_limit: int) -> None:
    while True:
        open_ = [t for t in targets if t.value is None]
        if not open_:
            return
        for t in open_:
            if t.lo == t.hi:
                t.value = t.lo
        open_ = [t for t in open_ if t.value is None]
        small = [t for t in open_ if t.inside <= collect_limit]
        large = [t for t in open_ if t.inside > collect_limit]
        if small:
            _collect_brackets(vals, small)
        if large:
            _histogram_step(vals, large)


def _inside(vals: DataFrame, targets) -> DataFrame:
    """The values inside each bracket, (t, x) with t the target's position, from one scan."""
    hits = [F.when(F.col(t.column).between(F.lit(t.lo), F.lit(t.hi)), F.struct(F.lit(j).alias("t"), F.col(t.column).alias("x")))
            for j, t in enumerate(targets)]
    return vals.select(F.inline(F.array_compact(F.array(*hits))))


def _collect_brackets(vals: DataFrame, targets) -> None:
    """Collect the (bounded) values inside each bracket and pick the exact rank."""
    got: dict[int, list[float]] = {}
    for r in _inside(vals, targets).collect():
        got.setdefault(r.t, []).append(r.x)
    for j, t in enumerate(targets):
        values = sorted(got.get(j, []))
        t.value = values[t.rank - t.below]


def _histogram_step(vals: DataFrame, targets) -> None:
    """Split each bracket into equal-width buckets and keep the one holding the rank."""
    lows = F.array(*[F.lit(t.lo) for t in targets])
    widths = F.array(*[F.lit((t.hi - t.lo) / BUCKETS) for t in targets])
    bucket = F.least(F.floor((F.col("x") - F.get(lows, F.col("t"))) / F.get(widths, F.col("t"))), F.lit(BUCKETS - 1))
    hist = _inside(vals, targets).withColumn("b", bucket).groupBy("t", "b").agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"),
                                       F.max("x").alias("hi")).collect()
    by_target: dict[int, list] = {}
    for r in hist:
        by_target.setdefault(r.t, []).append(r)
    for j, t in enumerate(targets):
        below = t.below
        for r in sorted(by_target[j], key=lambda r: r.b):
            if below + r.n > t.rank:
                t.lo, t.hi, t.below, t.inside = r.lo, r.hi, below, r.n
                break
            below += r.n


def approx_medians(df: DataFrame, columns, accuracy: int = 10_000) -> DataFrame:
    """Approximate median per column in one pass: ``column_name``, ``approx_median``.

    The rank error is at most n / ``accuracy``; the value always occurs in the column."""
    vals = _present_values(df, columns)
    row = vals.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in columns])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("approx_median"))
        for c in columns]))
    return row.select(stacked.alias("r")).select("r.*")
