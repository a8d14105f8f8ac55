"""Quality rules on documents, with a verdict on each host from its documents' failures.

A document fails by itself if it is very short or repeats itself too much. For
each host (here the column ``source``) the share of failing documents is
estimated under a beta prior that is fitted to all hosts, so a host with few
documents is judged mostly by what is usual. Documents of hosts whose estimate
exceeds ``max_rate`` are dropped with them.

Only DataFrame functions are used. The counts are worked out once and stored
without the texts. Host sums are partial before they move, and the verdicts come
back in a join that Spark can split.

Null texts have no words and fail. Null hosts form one host. Rows that repeat a
doc_id are all judged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstar.session import ensure_checkpoint_dir

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
MAX_RATE = 0.5
_SPACES = r"[\x20\x09-\x0D]+"


def _neighbours(values: Column, both) -> Column:
    """``both`` of each two neighbours in an array, the later one first."""
    n = F.greatest(F.size(values) - 1, F.lit(0))
    return F.zip_with(F.slice(values, F.lit(2), n), F.slice(values, F.lit(1), n), both)


def text_counts(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without ``text``, with word and repetition counts of each whole text.

    ``n_repeat_words`` counts the words inside windows that the text holds
    twice or more. Windows are told apart by 64-bit hashes within one text.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    own = [c for c in docs.columns if c != "text"]
    split = docs.select(*own, F.filter(F.split(text, _SPACES), lambda w: w != "").alias("_words"), lines.alias("_lines"),
                        (F.char_length(text) - F.char_length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"))
    starts = F.when(F.size("_words") >= window, F.sequence(F.lit(1), F.size("_words") - (window - 1))).otherwise(F.array().cast("array<int>"))
    hashed = split.select(
        *own, F.size("_words").cast("long").alias("n_words"),
        F.aggregate("_words", F.lit(0).cast("long"), lambda n, w: n + F.char_length(w)).alias("word_chars"), "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform(starts, lambda i: F.xxhash64(F.slice("_words", i, window))).alias("_hashes"))
    # Equal hashes are neighbours once sorted; the few texts without any skip the sort.
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    ordered = hashed.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    equal = _neighbours(F.col("_sorted"), lambda b, a: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    placed = ordered.withColumn("_at", F.sort_array(F.array_distinct(F.flatten(F.filter(equal, lambda x: x.isNotNull())))))
    gaps = _neighbours(F.col("_at"), lambda b, a: F.least(b - a, F.lit(window)))
    covered = F.aggregate(gaps, F.lit(window).cast("long"), lambda n, gap: n + gap)
    return placed.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_hashes", "_sorted", "_at")


def host_rates(judged: DataFrame, host: str = "source") -> DataFrame:
    """Documents, failures and the estimated failure rate of each host, from a column ``base_failed``."""
    hosts = judged.groupBy(host).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    rate = F.col("failed") / F.col("n")
    mean, spread, usual = hosts.agg(F.sum("failed") / F.sum("n"), F.var_samp(rate), F.avg(1 / F.col("n"))).first()
    # The spread of the hosts' own rates beyond what chance gives fixes the weight of the prior.
    chance = (mean or 0.0) * (1 - (mean or 0.0))
    beyond = (spread or 0.0) - chance * (usual or 0.0)
    weight = min(1e6, max(1.0, chance / beyond - 1)) if beyond > 0 else 1e6
    return hosts.withColumn("rate", (F.col("failed") + F.lit((mean or 0.0) * weight)) / (F.col("n") + F.lit(weight)))


def judge_quality(docs: DataFrame, host: str = "source", max_rate: float = MAX_RATE) -> DataFrame:
    """The columns of ``text_counts``, with base_failed, host_rate and kept."""
    ensure_checkpoint_dir(docs.sparkSession)
    own = docs.select("doc_id", host, "text")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = text_counts(own).withColumn("base_failed", failed).checkpoint()
    rates = host_rates(judged, host).select(F.col(host).alias("_host"), F.col("rate").alias("host_rate"))
    return (judged.join(rates, F.col(host).eqNullSafe(F.col("_host")), "left").drop("_host")
            .withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") <= max_rate)))
