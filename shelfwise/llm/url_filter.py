"""Filter URLs by host and path rules, and by a model where no rule speaks.

Rules allow or block hosts with all their subdomains, optionally below a path.
URLs that a rule decides serve as labelled examples: gradient-boosted trees learn
from their spelling which URLs tend to be blocked and judge the rest. All of it
is Spark column expressions and Spark's own tree learner.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.storage import ensure_checkpoint_dir

ALLOW, BLOCK = "allow", "block"
#: The trees learn from at most about this many labelled URLs, chosen by hash.
MAX_TRAINING_URLS = 20_000
#: Statistics of domain endings and first path parts are kept in this many buckets, however many there are.
ENDING_BUCKETS = 1024
FEATURES = (
    "url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_ratio", "mark_ratio",
    "entropy", "n_parameters", "domain_blocked", "section_blocked",
)


@dataclass(frozen=True)
class UrlRule:
    """Decides URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """Host and path in one."""
        return self.host + self.path


def url_host(url: str = "url") -> Column:
    """What stands between ``://`` and the path, A-Z lower-cased; empty if there is no ``://``."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str = "url") -> Column:
    """What follows the host, up to a query or fragment; empty if there is no ``://``."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(rules: tuple[UrlRule, ...], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of ``name`` and ``verdict``; NULL if none does."""
    fits = lambda rule: ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
    ordered = sorted(rules, key=lambda rule: (-len(rule.name), rule.name))
    found = lambda rule: F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))
    return F.coalesce(*(F.when(fits(rule), found(rule)) for rule in ordered)) if ordered else F.lit(None)


def _length_without(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, characters, ""))


def _lexical(urls: DataFrame) -> DataFrame:
    """Spelling features of ``url``, ``host`` and ``path``, and the buckets of its domain ending and first path part."""
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    share = lambda character: (F.length(url) - F.length(F.replace(url, character, F.lit("")))) / length
    characters = F.array_remove(F.array_distinct(F.split(url, "")), "")
    entropy = F.aggregate(
        F.transform(characters, share), F.lit(0.0), lambda total, part: total - part * F.log2(part)
    )
    bucket = lambda text: F.pmod(F.xxhash64(text), F.lit(ENDING_BUCKETS))
    return urls.withColumns(
        {
            "url_length": F.length(url),
            "host_length": F.length("host"),
            "path_length": F.length("path"),
            "host_depth": F.size(F.split("host", r"\.")),
            "path_depth": F.size(F.split("path", "/")),
            "digit_ratio": 1 - _length_without(url, "[0-9]") / length,
            "mark_ratio": _length_without(url, "[A-Za-z0-9]") / length,
            "entropy": entropy,
            "n_parameters": F.length(url) - _length_without(url, "[=]"),
            "domain_bucket": bucket(F.substring_index("host", ".", -1)),
            "section_bucket": bucket(F.coalesce(F.get(F.split("path", "/"), F.lit(1)), F.lit(""))),
        }
    )


def _with_blocked_shares(urls: DataFrame) -> DataFrame:
    """Add how often labelled URLs of the same domain ending, and of the same first path part, are blocked."""
    for part in ("domain", "section"):
        labelled = urls.where("label is not null").groupBy(f"{part}_bucket")
        shares = labelled.agg(((F.sum("label") + 1) / (F.count("label") + 2)).alias(f"{part}_blocked"))
        urls = urls.join(F.broadcast(shares), f"{part}_bucket", "left").fillna(0.5, f"{part}_blocked")
    return urls


def filter_urls(pages: DataFrame, rules: tuple[UrlRule, ...]) -> DataFrame:
    """Judge the URL of every page.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored. Returns one row
    per page: ``page_id``, ``host``, ``path``, ``rule`` (the deciding rule's host and path,
    else NULL), ``block_score`` (the model's, 0 to 1) and ``verdict``, the rule's or, where
    none fits, block if the score is above 0.5. A NULL URL has an empty host and path. If
    the rules decide no URL or decide all alike, there is nothing to learn from and the
    score is 0, or 1 if they only block.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    parts = pages.select("page_id", "url", url_host().alias("host"), url_path().alias("path"))
    rule = parts.withColumn("rule", matching_rule(rules, F.col("host"), F.col("path")))
    label = F.when(F.col("rule").isNotNull(), (F.col("rule.verdict") == BLOCK).cast("double"))
    urls = _with_blocked_shares(_lexical(rule.withColumn("label", label)).checkpoint())
    labels = {row["label"]: row["count"] for row in urls.groupBy("label").count().collect() if row["label"] is not None}
    if len(labels) < 2:
        scored = urls.withColumn("block_score", F.lit(float(next(iter(labels), 0.0))))
    else:
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        keep = min(1.0, MAX_TRAINING_URLS / sum(labels.values()))
        chosen = F.pmod(F.xxhash64("page_id", "url"), F.lit(1_000_000)) < keep * 1_000_000
        examples = assembler.transform(urls.where("label is not null").where(chosen)).select("features", "label")
        trees = GBTClassifier(maxIter=10, maxDepth=4, seed=7).fit(examples.repartition(4).checkpoint())
        scored = trees.transform(assembler.transform(urls)).withColumn(
            "block_score", vector_to_array("probability")[1]
        )
    by_model = F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    return scored.select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        "block_score",
        F.coalesce("rule.verdict", by_model).alias("verdict"),
    )
