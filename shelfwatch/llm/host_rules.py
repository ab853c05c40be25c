"""Quality rules for documents, with a verdict on each host that sends many bad ones.

A document is measured by counts over its whole text. Failures are added up by
host, each host's failure rate is shrunk towards the rate of all hosts by a beta
prior fitted to them, and hosts over the limit lose all their documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.text import SPACE, WORD, whole
from shelfwatch.session import checkpoint_dir

WINDOW = 5


def repeated_words(text: Column) -> Column:
    """How many words lie in a window of five words that occurs twice or more in the text."""
    words = F.filter(F.split(text, f"{SPACE}+"), lambda w: w != "")
    # Expressions are bound once by passing them on as one-element arrays.
    bind = lambda value, then: F.element_at(F.transform(F.array(value), then), 1)

    def of_words(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW))))
        return F.when(F.size(w) <= WINDOW, 0).otherwise(bind(hashes, of_hashes))

    def of_hashes(h: Column) -> Column:
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
            bind(F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), of_sorted))

    def of_sorted(s: Column) -> Column:
        same = lambda k, x: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
        twice = F.filter(s, lambda x, k: same(k - 1, x) | same(k + 1, x))
        return bind(F.array_sort(F.transform(twice, lambda x: x["i"])), of_starts)

    def of_starts(p: Column) -> Column:
        """Windows that overlap count their common words once."""
        own = F.transform(p, lambda x, k: F.least(F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(own, F.lit(0), lambda a, b: a + b)

    return bind(words, of_words).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id, host`` and the counts that the rules use, for every document."""
    text = whole()
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    return docs.select(
        "doc_id", F.col("source").cast("string").alias("host"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
        (F.char_length(text) - F.regexp_count(text, F.lit(SPACE))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].cast("long").alias("n_dup_lines"),
        repeated_words(text).alias("n_repeat_words"))


def host_rates(judged: DataFrame) -> DataFrame:
    """``host, host_rate``: the share of failing documents, shrunk by a beta prior.

    The prior has the mean of all hosts' rates, and the weight, in documents, that
    explains how far the rates of hosts spread. If they spread no more than chance
    would have it, the prior weighs as much as the mean host.
    """
    hosts = judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("bad"))
    rate = F.col("bad") / F.col("n")
    prior = hosts.agg(F.sum("bad").alias("bad_all"), F.sum("n").alias("n_all"), F.avg("n").alias("n_mean"),
                      F.var_samp(rate).alias("v"), F.avg(1 / F.col("n")).alias("inverse"))
    m = F.col("bad_all") / F.col("n_all")
    spread = F.col("v") - m * (1 - m) * F.col("inverse")
    weight = F.when(spread > 0, F.greatest(m * (1 - m) / spread - 1, F.lit(1.0))).otherwise(F.col("n_mean"))
    prior = prior.select(m.alias("m"), F.least(weight, F.col("n_mean")).alias("k"))
    return hosts.join(F.broadcast(prior)).select(  # one row
        "host", ((F.col("bad") + F.col("m") * F.col("k")) / (F.col("n") + F.col("k"))).alias("host_rate"))


def judge(docs: DataFrame, max_repeated: int = 20, max_symbols: float = 0.2, max_dup_lines: float = 0.5,
          max_host_rate: float = 0.5) -> DataFrame:
    """Counts, rule results, host rate and verdict for every document.

    ``base_failed``: fewer than ten words, or over ``max_repeated`` percent of the words
    in repeated windows. ``failed`` adds over ``max_symbols`` symbols a word, or over
    ``max_dup_lines`` repeated lines for each ten words. ``kept``: no rule failed, and the
    host's rate is within ``max_host_rate``. A null text has no words; a null host is a
    host of its own; repeated rows are judged each.
    """
    checkpoint_dir(docs.sparkSession)
    n = F.col("n_words")
    counts = measure(docs).withColumn("base_failed", (n < 10) | (100 * F.col("n_repeat_words") > max_repeated * n))
    failed = F.col("base_failed") | (F.col("n_symbols") > max_symbols * n) | (F.col("n_dup_lines") * 10 > max_dup_lines * n)
    judged = counts.withColumn("failed", failed).checkpoint()  # texts are read and measured once
    rates = host_rates(judged).withColumnRenamed("host", "of")
    return judged.join(rates, F.col("host").eqNullSafe(F.col("of")), "left").drop("of").withColumn(
        "kept", ~F.col("failed") & (F.col("host_rate") <= max_host_rate))
