"""URL verdicts: rules first, a learned filter for the rest.

A rule allows or blocks a host with all its subdomains, from a path on; the
longest rule that fits decides. URLs that rules decide are also the labelled
examples of gradient-boosted trees over lexical features, which judge every
other URL.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitlake.sources.store import materialize


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
#: Labelled URLs that train the trees, about.
SAMPLE = 20_000
TREES, DEPTH = 15, 4
#: Before its labels are counted, a suffix is taken for as blocked as all URLs, with this many URLs' weight.
PRIOR = 20.0

FEATURES = [
    "length", "host_length", "host_parts", "host_hyphens", "depth", "digits", "entropy", "parameters", "fragment", "suffix_share", "suffix_blocked",
]


def host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z
    in lower case; empty without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def deciding_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits the columns host and path, as a struct
    (rule, verdict); null if none fits. Of equally long rules the first wins."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: -len(r.host + r.path))[::-1]:
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        own = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, own).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character."""
    signs = F.array_sort(F.filter(F.split(text, ""), lambda c: c != ""))
    zero = F.struct(F.lit("").alias("sign"), F.lit(1.0).alias("run"), F.lit(0.0).alias("total"))

    def counted(seen: Column, sign: Column) -> Column:
        """The total grows to the sum of n * log2(n) over the runs of equal characters."""
        run = F.when(seen["sign"] == sign, seen["run"] + 1).otherwise(1.0)
        more = F.when(run > 1, run * F.log2(run) - seen["run"] * F.log2(seen["run"])).otherwise(0.0)
        return F.struct(sign.alias("sign"), run.alias("run"), (seen["total"] + more).alias("total"))

    size = F.greatest(F.length(text), F.lit(1))
    return F.aggregate(signs, zero, counted, lambda seen: F.log2(size) - seen["total"] / size)


def _lexical(rows: DataFrame) -> DataFrame:
    url = F.coalesce(F.col("url"), F.lit(""))
    count = lambda pattern, text=url: F.regexp_count(text, F.lit(pattern)).cast("double")
    return rows.select(
        "*",
        F.regexp_extract("host", r"([^.]*)$", 1).alias("suffix"),
        F.length(url).cast("double").alias("length"),
        F.length("host").cast("double").alias("host_length"),
        count(r"\.", F.col("host")).alias("host_parts"),
        count("-", F.col("host")).alias("host_hyphens"),
        count("/[^/]", F.col("path")).alias("depth"),
        (count("[0-9]") / F.greatest(F.length(url), F.lit(1))).alias("digits"),
        _entropy(F.col("host")).alias("entropy"),
        count("[?&][^?&#=]+=").alias("parameters"),
        F.contains(url, F.lit("#")).cast("double").alias("fragment"),
    )


def url_verdicts(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per page of ``pages`` (page_id, url): page_id, host, path, rule
    (null if none fits), verdict (allow or block) and block_score, the trees'
    probability.

    A null url, or one without ``://``, has an empty host and path. If the
    rules do not give examples of both verdicts, other URLs are allowed."""
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"))
    rows = rows.withColumn("host", host(F.col("url"))).withColumn("path", path(F.col("url")))
    rows = _lexical(rows.withColumn("decided", deciding_rule(rules)))
    blocked = (F.col("decided.verdict") == "block").cast("double")
    suffixes = materialize(rows.groupBy("suffix").agg(F.count("*").alias("urls"), F.count("decided").alias("labelled"), F.sum(blocked).alias("blocked")))
    urls, labelled, bad = (x or 0 for x in suffixes.agg(F.sum("urls"), F.sum("labelled"), F.sum("blocked")).first())
    if not bad or bad == labelled:
        rows = rows.withColumn("block_score", F.lit(0.0))
    else:
        share = bad / labelled
        suffixes = suffixes.select(
            "suffix",
            F.log10(F.col("urls") / urls).alias("suffix_share"),
            ((F.coalesce("blocked", F.lit(0.0)) + PRIOR * share) / (F.col("labelled") + PRIOR)).alias("suffix_blocked"),
        )
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        rows = vectors.transform(rows.join(suffixes, "suffix"))
        part = F.pmod(F.xxhash64("page_id", "url"), F.lit(1_000_000)) / 1e6
        examples = rows.where(F.col("decided").isNotNull() & (part < SAMPLE / labelled)).select("features", blocked.alias("label"))
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=3, cacheNodeIds=False)
        model = trees.fit(materialize(examples.coalesce(4)))
        rows = model.transform(rows).withColumn("block_score", vector_to_array("probability")[1])
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return rows.select(
        "page_id", "host", "path", F.col("decided.rule").alias("rule"), F.coalesce("decided.verdict", learned).alias("verdict"), "block_score"
    )
