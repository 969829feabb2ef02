"""Seeded sampling, exact stratified splits and class-balanced folds.

Rows are ordered by a seeded hash of their whole content, so the same input and
seed give the same rows whatever the partitioning or row order; identical copies
share a hash and are interchangeable. Ranks within a class are built without a
window over a whole class (one class may hold a third of the table):

1. identical rows are counted once (a group-by over all columns, with partial
   aggregation, so a heavily copied row collapses map-side);
2. distinct rows are bucketed by the top bits of their hash (an order-preserving
   range split); bucket totals give each bucket's offset within its class, and a
   window per (class, bucket) gives each distinct row the first rank of its copies;
3. copies are regenerated with consecutive ranks by exploding rank ranges; a
   large copy group is first cut into chunks that are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.schema import LABEL, PRICE_BANDS

SEED = 42
BUCKET_BITS = 12
CHUNK_ROWS = 100_000

_H = "_row_hash"
_RANK = "_class_rank"


def row_hash(df: DataFrame, seed: int = SEED) -> Column:
    """Seeded 64-bit hash of a row's whole content."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])


def hashed_rows(df: DataFrame, columns, seed: int = SEED) -> DataFrame:
    """Some columns and the hash of the whole row, made in the scan.

    Splits and folds of these rows are those of the whole rows, but no other column is shuffled."""
    return df.select(*columns, row_hash(df, seed).alias(_H))


def sample_n(df: DataFrame, n: int, seed: int = SEED) -> DataFrame:
    """Exactly min(n, rows) rows without replacement: the n smallest seeded hashes.

    Runs as a distributed top-n (each partition keeps n rows, then one merge)."""
    return df.withColumn(_H, row_hash(df, seed)).orderBy(_H).limit(n).drop(_H)


def class_ranks(df: DataFrame, label: str = LABEL, seed: int = SEED,
                bucket_bits: int = BUCKET_BITS, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """All rows of ``df`` plus ``_class_rank``: a 0-based rank within the label in
    seeded hash order. Ranks within a label are a permutation of 0..n-1.

    ``df`` may be the narrow result of ``hashed_rows``."""
    cols = [c for c in df.columns if c != _H]
    distinct = (df if _H in df.columns else df.withColumn(_H, row_hash(df, seed))) \
        .groupBy(*cols, _H).agg(F.count(F.lit(1)).alias("_copies")) \
        .withColumn("_bucket", F.shiftright(F.col(_H), 64 - bucket_bits))
    totals = distinct.groupBy(label, "_bucket").agg(F.sum("_copies").alias("_in_bucket"))
    by_label = Window.partitionBy(label).orderBy("_bucket")
    offsets = totals.withColumn("_offset", F.sum("_in_bucket").over(by_label) - F.col("_in_bucket")) \
        .drop("_in_bucket")
    # Offsets hold at most (labels x 2^bucket_bits) rows, so broadcasting them is bounded.
    distinct = distinct.join(F.broadcast(offsets), [label, "_bucket"])
    in_bucket = Window.partitionBy(label, "_bucket").orderBy(_H, *cols)
    first = F.col("_offset") + F.sum("_copies").over(in_bucket) - F.col("_copies")
    distinct = distinct.select(*cols, "_copies", first.alias("_first"))

    def expand(frame: DataFrame, start: Column, stop: Column) -> DataFrame:
        return frame.select(*cols, F.explode(F.sequence(start, stop - 1)).alias(_RANK))

    small = distinct.where(F.col("_copies") <= chunk_rows)
    out = expand(small, F.col("_first"), F.col("_first") + F.col("_copies"))
    large = distinct.where(F.col("_copies") > chunk_rows)
    n_chunks = F.ceil(F.col("_copies") / F.lit(chunk_rows))
    chunks = large.select(*cols, "_copies", "_first",
                          F.explode(F.sequence(F.lit(0).cast("bigint"), n_chunks - 1)).alias("_chunk"))
    chunks = chunks.repartition(F.col("_first"), F.col("_chunk"))
    start = F.col("_first") + F.col("_chunk") * chunk_rows
    stop = F.least(F.col("_first") + F.col("_copies"), start + chunk_rows)
    return out.unionByName(expand(chunks, start, stop))


def test_quotas(class_counts: dict[str, int], test_share: float = 0.2) -> dict[str, int]:
    """Test rows per class: t = ceil(share * n) shared by largest remainder, ties to the
    smaller class string."""
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    # ceil(share * n) in exact arithmetic for shares given as decimal fractions.
    from fractions import Fraction

    share = Fraction(str(test_share))
    t = -(-share.numerator * n // share.denominator)
    base = {c: t * m // n for c, m in class_counts.items()}
    left = t - sum(base.values())
    order = sorted(class_counts, key=lambda c: (-(t * class_counts[c] % n), c))
    for c in order[:left]:
        base[c] += 1
    return base


def labelled(df: DataFrame, label: str = LABEL, classes=PRICE_BANDS) -> DataFrame:
    return df.where(F.col(label).isin(list(classes)))


def class_counts(df: DataFrame, label: str = LABEL) -> dict[str, int]:
    """Rows per label value (bounded: callers restrict labels to a fixed class list)."""
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def _quota_column(quotas: dict[str, int], label: str) -> Column:
    m = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))])
    return F.coalesce(F.try_element_at(m, F.col(label)), F.lit(0))


def stratified_split(df: DataFrame, label: str = LABEL, test_share: float = 0.2,
                     seed: int = SEED, classes=PRICE_BANDS) -> DataFrame:
    """Adds ``split`` ('train' or 'test') and ``_class_rank`` to rows of the given classes.

    Each class gets its exact test quota: its lowest-ranked rows."""
    rows = labelled(df, label, classes)
    quotas = test_quotas(class_counts(rows, label), test_share)
    ranked = class_ranks(rows, label, seed)
    split = F.when(F.col(_RANK) < _quota_column(quotas, label), "test").otherwise("train")
    return ranked.withColumn("split", split).withColumn("_test_quota", _quota_column(quotas, label))


def folds(df: DataFrame, k: int, label: str = LABEL, seed: int = SEED,
          classes=PRICE_BANDS) -> DataFrame:
    """Adds ``fold`` in 0..k-1; within each class fold sizes differ by at most one."""
    ranked = class_ranks(labelled(df, label, classes), label, seed)
    return ranked.withColumn("fold", F.pmod(F.col(_RANK), F.lit(k)).cast("int")).drop(_RANK)


def training_folds(split: DataFrame, k: int) -> DataFrame:
    """Folds of the training rows of ``stratified_split``, reusing its ranks: training
    ranks start after the class's test quota, so folds stay balanced per class."""
    train = split.where(F.col("split") == "train")
    fold = F.pmod(F.col(_RANK) - F.col("_test_quota"), F.lit(k)).cast("int")
    return train.withColumn("fold", fold)
