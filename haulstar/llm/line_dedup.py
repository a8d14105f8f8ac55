"""Removing repeated runs of lines: three-line windows that occur again anywhere in the corpus.

Every three consecutive lines form a window, and windows overlap. A window's
first occurrence, by doc_id and position, stays. Wherever it occurs again, the
three lines it covers are removed; the lines covered by several repeated
windows merge into longer removals. Windows without a letter or digit, such as
blank lines and closing brackets, are part of how texts are laid out: they are
no window of their own, so clean texts keep them.

Window digests are counted with partial sums and met again in a join that
Spark can split. Only DataFrame functions are used.

Texts with fewer than three lines, null texts and rows without a doc_id are
never changed. Rows that repeat a doc_id are one document and don't remove
each other. A text whose lines all go becomes empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3


def line_windows(docs: DataFrame, lines: int = WINDOW_LINES) -> DataFrame:
    """doc_id, position of the first line and a 128-bit digest of every window."""
    split = docs.where("doc_id is not null and text is not null").select("doc_id", F.split("text", "\n").alias("line"))
    speaks = F.transform("line", lambda line: line.rlike(r"[\p{L}\p{N}]"))
    split = split.withColumn("speaks", speaks)
    starts = F.when(F.size("line") >= lines, F.sequence(F.lit(0), F.size("line") - lines)).otherwise(F.array().cast("array<int>"))
    starts = F.filter(starts, lambda i: F.array_contains(F.slice("speaks", i + 1, lines), True))
    hashed = F.transform(starts, lambda i: F.struct(
        i.alias("at"), F.xxhash64(F.slice("line", i + 1, lines)).alias("h1"),
        F.xxhash64(F.lit(1), F.slice("line", i + 1, lines)).alias("h2")))
    return split.select("doc_id", F.inline(hashed))


def remove_repeated_lines(docs: DataFrame, lines: int = WINDOW_LINES) -> DataFrame:
    """``docs`` with repeated line windows cut out of ``text``, and ``n_removed``, the lines cut from each."""
    windows = line_windows(docs, lines)
    repeated = (windows.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "at")).alias("first"))
                .where("n > 1").drop("n"))
    later = (windows.join(repeated, ["h1", "h2"]).where(F.struct("doc_id", "at") != F.col("first"))
             .groupBy(F.col("doc_id").alias("_of")).agg(F.sort_array(F.collect_set("at")).alias("_at")))
    # Each repeated window covers `lines` lines; what lies between two of them is kept.
    covered = F.array_distinct(F.flatten(F.transform("_at", lambda i: F.sequence(i, i + lines - 1))))
    # The input's columns travel as one, so their names can't clash with those used here.
    cut = (docs.select(F.struct("*").alias("row")).join(later, F.col("row.doc_id") == F.col("_of"), "left").withColumn("gone", covered)
           .withColumn("lines", F.when(F.col("gone").isNotNull(), F.split("row.text", "\n"))))
    numbers = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    kept = F.array_join(F.transform(numbers, lambda i: F.get("lines", i)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(kept)
    return cut.select(*[text.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "n_removed"],
                      F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"))
