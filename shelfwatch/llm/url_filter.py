"""Allow or block URLs: by rules where one fits, else by boosted trees on how the URL looks.

The trees learn from the URLs that the rules decide. Features are lexical: lengths, depth,
digits, entropy, parameters, and how common the host's suffix is and how many hosts share it.
They must prove themselves on hosts that they have not seen before they may block a page.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.session import checkpoint_dir

RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))
FEATURES = ("length", "host_length", "depth", "labels", "digits", "entropy", "parameters", "suffix_common", "suffix_hosts")
ENOUGH = 30  # labelled pages that a score must have behind it


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``rule, verdict`` of the longest rule that fits the host or a domain above it and begins the path."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, folder = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{domain}") & path.startswith(slash + folder)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def entropy(value: Column) -> Column:
    """Shannon entropy of a string, in bits a character."""
    n = F.char_length(value)
    share = lambda c: (n - F.char_length(F.replace(value, c, F.lit("")))) / n
    return F.aggregate(F.filter(F.array_distinct(F.split(value, "")), lambda c: c != ""), F.lit(0.0),
                       lambda sum_, c: sum_ - share(c) * F.log2(share(c)))


def fitted(labelled: DataFrame, trees: int) -> PipelineModel | None:
    """Boosted trees for ``label``; none if there is one label only. Both labels weigh the same."""
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}  # two rows at most
    if len(counts) < 2:
        return None
    weight = F.when(F.col("label") == 1, 1.0 / counts[1.0]).otherwise(1.0 / counts[0.0]) * sum(counts.values()) / 2
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), GBTClassifier(
        maxIter=trees, maxDepth=4, stepSize=0.3, seed=1, weightCol="weight")]).fit(labelled.withColumn("weight", weight))


def surest(scored: DataFrame, precision: float) -> float:
    """The lowest score, from a half up, from which on at least ``precision`` of the labelled pages are rightly blocked; above 1 if there is none."""
    cells = scored.where("block_score >= 0.5").groupBy(F.floor(F.col("block_score") * 100).alias("cell")).agg(F.sum("pages").alias("n"), F.sum(F.col("label") * F.col("pages")).alias("blocked"))
    out, n, blocked = 2.0, 0, 0.0
    for r in sorted(cells.collect(), key=lambda r: -r["cell"]):  # 51 rows at most
        n, blocked = n + r["n"], blocked + r["blocked"]
        if n >= ENOUGH and blocked >= precision * n:
            out = r["cell"] / 100
    return out


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, trees: int = 10, precision: float = 0.9) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_score`` for every page.

    ``rules`` is a short list of ``(host/path start, verdict)``. The trees are fitted on
    all distinct URLs that a rule decides. What the rules say about some pages of a host must not decide its other pages, so these are scored by trees
    that have not seen the host. In the same way the labelled URLs tell how far the scores can be trusted: a page is
    blocked only from a score on at which ``precision`` of them are blocked rightly. With thin evidence all
    pages without a rule are allowed. A null URL, or one without ``://``, has an empty host and path; repeated rows are
    judged each.
    """
    checkpoint_dir(pages.sparkSession)
    url = F.coalesce("url", F.lit(""))
    seen = pages.select("page_id", url.alias("url"), url_host(url).alias("host"), url_path(url).alias("path"))
    seen = seen.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    hosts = seen.groupBy(F.col("host").alias("host_")).agg(F.count("*").alias("n"), (F.count("found") > 0).alias("has_rule"))
    suffix = F.substring_index("host_", ".", -1)
    suffixes = hosts.groupBy(suffix.alias("suffix")).agg(F.sum("n").alias("of_suffix"), F.count("*").alias("hosts"))
    total = hosts.agg(F.sum("n")).scalar()
    hosts = hosts.join(suffixes, suffix == F.col("suffix"))
    # In powers of ten: this tells common suffixes from rare ones, not one suffix from the next.
    power = lambda c: F.round(F.log10(c))
    features = seen.join(hosts, F.col("host") == F.col("host_")).select(
        "page_id", "url", "host", "path", "found", F.when(F.col("has_rule"), F.pmod(F.xxhash64("host"), F.lit(2))).alias("half"),
        *(x.cast("double").alias(name) for name, x in zip(FEATURES, (
            F.char_length("url"), F.char_length("host"), F.regexp_count("path", F.lit("/[^/]")), F.size(F.split("host", r"\.")),
            F.regexp_count("url", F.lit("[0-9]")) / F.greatest(F.char_length("url"), F.lit(1)), entropy(F.col("url")),
            F.regexp_count("url", F.lit("[?&][^=&#]+=")), power(F.col("of_suffix") / total), power(F.col("hosts") / F.col("of_suffix"))),
            strict=True))).checkpoint()
    labelled = features.where("found is not null").select(
        "url", "half", *FEATURES, (F.col("found.verdict") == "block").cast("double").alias("label")).groupBy("url", "half", *FEATURES, "label").agg(F.count("*").alias("pages")).checkpoint()
    models = {half: fitted(labelled.where(other), trees) for half, other in (("half = 0", "half = 1"), ("half = 1", "half = 0"), ("half is null", "true"))}

    def scored(rows: DataFrame) -> DataFrame:
        parts = [rows.where(half).withColumn("block_score", F.lit(0.0)) if model is None else model.transform(rows.where(half)).withColumn(
            "block_score", vector_to_array("probability")[1]).select(*rows.columns, "block_score") for half, model in models.items()]
        return reduce(DataFrame.union, parts)

    guess = F.when(F.col("block_score") >= surest(scored(labelled), precision), "block").otherwise("allow")
    return scored(features).select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                                   F.coalesce("found.verdict", guess).alias("verdict"), "block_score")
