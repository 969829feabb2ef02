"""Runs of lines that repeat across documents, found with a suffix array over lines.

Lines are symbols, documents are strings of them. Suffixes are sorted by ever longer
prefixes: the rank of one by its first n lines, and that of the suffix n lines later,
give its rank by 2n lines. All ranks of a round are made at once, by sorting the
distinct pairs across the cluster. Suffixes with equal ranks are an interval of the
suffix array whose longest common prefix has at least that many lines. Suffixes that
share no prefix with any other leave after each round, and the rounds end when none is
left. Up to the shortest run that counts, prefixes grow by one line, since shorter runs
can count as well; from there on they double.

Each later suffix of an interval is a copy of the first one. Copies that continue each
other, in both places, are joined to one run of maximal length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.llm.storage import saved

MIN_LINES = 3
#: Runs of fewer lines count as well if they have so many words.
MIN_WORDS = 50
#: A document is its id and the hash of its text, so rows that share only an id stay apart.
DOCUMENT = ["id", "version"]
PLACE = [*DOCUMENT, "at"]


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _intervals(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that several suffixes share, with their rank in the order of the keys and the first place of each."""
    shared = suffixes.groupBy(keys).agg(F.min(F.struct(PLACE)).alias("first"), F.count("*").alias("n"))
    return saved(shared.filter("n > 1").repartitionByRange(*keys).sortWithinPartitions(*keys)
                 .select(*keys, F.monotonically_increasing_id().alias("new_rank"), "first"), "ranks")


def _least_lines(words: Column, at: Column, min_lines: int) -> Column:
    """Lines that a run from line ``at`` on needs to count, given the number of words of each line."""
    least, total = [], F.lit(0)
    for n in range(1, min_lines):
        total = total + F.get(words, at + (n - 1))
        least.append(F.when((total >= MIN_WORDS) | ((at == 0) & (F.size(words) == n)), n))
    return F.coalesce(*least, F.lit(min_lines))


def _maximal(copies: DataFrame) -> DataFrame:
    """Copied stretches (id, version, at, n, first), joined where they overlap or touch in both places."""
    diagonal = [*DOCUMENT, "source", "shift"]
    so_far = Window.partitionBy(diagonal).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    runs = copies.select(*DOCUMENT, "at", (F.col("at") + F.col("n")).alias("end"),
                         F.struct("first.id", "first.version").alias("source"),
                         (F.col("at") - F.col("first.at")).alias("shift"))
    runs = runs.withColumn("starts", F.coalesce(F.col("at") > F.max("end").over(before), F.lit(True)).cast("int"))
    return runs.withColumn("run", F.sum("starts").over(so_far)).groupBy(*diagonal, "run").agg(
        F.min("at").alias("at"), F.max("end").alias("end")).select(
        *DOCUMENT, "at", (F.col("end") - F.col("at")).alias("run_lines"),
        F.struct("source.id", "source.version", (F.col("at") - F.col("shift")).alias("at")).alias("first"))


def repeated_runs(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_lines: int = MIN_LINES) -> DataFrame:
    """Runs of lines that also stand earlier: (id, version, at, run_lines, first).

    Runs have at least ``min_lines`` lines, or fewer if they have MIN_WORDS words or are
    the whole document. ``at`` counts the document's lines that aren't blank, from 0;
    ``first`` is an earlier place (id, version, at) of the same lines; ``version`` is the
    hash of the text. A run goes on while its lines have their first copy there; runs
    with different sources may overlap.
    """
    filled = F.filter(_lines(F.col(text_col)), lambda x: F.trim(x) != "")
    texts = df.filter(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), filled.alias("lines")).select(
        *DOCUMENT, "lines", F.transform("lines", lambda x: F.regexp_count(x, F.lit("\\S+"))).alias("words"))
    lines = saved(texts.select(*DOCUMENT, F.transform("lines", lambda x, i: F.struct(
        F.xxhash64(F.trim(x)).alias("rank"), _least_lines(F.col("words"), i, min_lines).alias("least"))).alias("lines"))
        .dropDuplicates(DOCUMENT), "lines")
    places = lines.select(*DOCUMENT, F.posexplode("lines").alias("at", "line")).select(
        *DOCUMENT, "at", "line.rank", "line.least")

    keys, n, copies = ["rank"], 1, []
    while not copies or not places.isEmpty():
        step = 1 if n < min_lines else n
        following = Window.partitionBy(DOCUMENT).orderBy("at").rangeBetween(step, step)
        ranked = saved(places.join(_intervals(places, keys), keys).select(
            *DOCUMENT, "at", "least", F.col("new_rank").alias("rank"), F.when(F.col("least") <= n, F.col("first")).alias("first"),
        ).withColumn("next_rank", F.max("rank").over(following)), "suffixes")
        copies.append(ranked.filter((F.col("least") <= n) & (F.struct(PLACE) != F.col("first"))).select(
            *DOCUMENT, "at", F.lit(n).alias("n"), "first"))
        places, keys, n = ranked.filter("next_rank is not null").drop("first"), ["rank", "next_rank"], n + step
    return _maximal(reduce(DataFrame.unionByName, copies))


def remove_repeated_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_lines: int = MIN_LINES) -> DataFrame:
    """``df`` with later copies of line runs deleted, and columns n_lines and n_removed.

    A run is a stretch of at least ``min_lines`` lines that also stands earlier: in a
    document with a smaller id, or before in the same one. Fewer lines are a run if they
    have at least MIN_WORDS words or are the whole document. Its first occurrence stays.
    Lines are compared without white space around them. Blank lines belong to no run
    and stay; a document that keeps no other line becomes empty. n_lines counts the
    lines that aren't blank.

    Null texts stay null. Rows without an id are returned unchanged. Rows that share
    an id and a text count as one document; those that share only an id are told apart. All other columns are kept.
    """
    runs = repeated_runs(df, id_col, text_col, min_lines).groupBy(DOCUMENT).agg(
        F.collect_set(F.struct("at", "run_lines")).alias("runs"))
    longest = max(map(len, df.columns))
    key, version, removed = ("_" * (longest + n) for n in (1, 2, 3))  # names that no column of df has
    removals = runs.select(F.col("id").alias(key), F.col("version").alias(version), F.array_distinct(F.flatten(F.transform(
        "runs", lambda r: F.sequence(r["at"], r["at"] + r["run_lines"] - 1)))).alias(removed))

    def kept(lines: Column) -> Column:
        """Text of the lines that stay; blank ones have no number."""
        filled = F.filter(F.transform(lines, lambda x, i: F.when(F.trim(x) != "", i)), lambda i: i.isNotNull())
        gone = F.element_at(F.transform(F.array(filled), lambda f: F.transform(removed, lambda i: F.get(f, i))), 1)
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        text = F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
        return F.when(F.size(removed) < F.size(filled), text).otherwise(F.lit(""))

    source = F.col(text_col)
    shorter = F.element_at(F.transform(F.array(_lines(source)), kept), 1)
    n_lines = F.size(F.filter(_lines(source), lambda x: F.trim(x) != ""))
    joined = df.join(removals, (F.col(id_col) == F.col(key)) & (F.xxhash64(text_col) == F.col(version)), "left")
    return joined.select(
        *[F.when(F.col(removed).isNull(), source).otherwise(shorter).alias(c) if c == text_col else F.col(f"`{c}`")
          for c in df.columns if c not in ("n_lines", "n_removed")],
        F.coalesce(n_lines, F.lit(0)).alias("n_lines"), F.coalesce(F.size(removed), F.lit(0)).alias("n_removed"))
