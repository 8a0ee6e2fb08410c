"""Allow or block web addresses, by rules and by a classifier for what no rule fits."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.sources.tables import table_path

#: Host and path prefix with a verdict; the longest that fits decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
GRAM = 4
FEATURES = 1 << 14
#: Distinct labelled addresses that the classifier learns from, at most.
TRAINING_ROWS = 20_000


def with_address(pages: DataFrame) -> DataFrame:
    """``pages`` with the ``host``, lower-case, and the ``path`` of ``url``; both empty without ``://``."""
    rest = F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": F.coalesce(host, F.lit("")),
                              "path": F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))})


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule for the host, or a domain above it, and the path; null if none fits."""
    fits = lambda host, path: ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
    cases = [(fits(rule.partition("/")[0], "/" + rule.partition("/")[2]), rule) for rule in sorted(rules, key=len, reverse=True)]
    return reduce(lambda chain, case: chain.when(*case), cases[1:], F.when(*cases[0]))


def _with_grams(pages: DataFrame) -> DataFrame:
    """Character sequences of host and path, told apart by what they come from."""
    grams = lambda name, text: F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - GRAM + 1, F.lit(1))),
                                           lambda i: F.concat(F.lit(name), F.substring(text, i, F.lit(GRAM))))
    return pages.withColumn("grams", F.concat(grams("host:", F.concat(F.lit("."), "host")), grams("path:", F.concat("path", F.lit("$")))))


def fit_classifier(labelled: DataFrame) -> PipelineModel | None:
    """A logistic regression of ``blocked`` (0 or 1) on the sequences of ``host`` and ``path``.

    None if the rows do not show both verdicts.
    """
    if labelled.select("blocked").distinct().count() < 2:
        return None
    return Pipeline(stages=[HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features"),
                            LogisticRegression(labelCol="blocked", regParam=0.01, maxIter=30)]).fit(_with_grams(labelled))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Allow or block each page by its address.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored. A rule
    fits its host and all subdomains where the path starts with the rule's. The
    addresses that a rule decides are the labelled table: a classifier learns
    from up to 20,000 of them and judges the rest. Returns ``page_id``,
    ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` (``allow``
    or ``block``). Addresses that are null or have no ``://`` have an empty host
    and path and are allowed, as is all that no rule fits if the rules' pages
    show one verdict only.
    """
    judged = with_address(pages.select("page_id", "url")).withColumn("rule", matching_rule(rules))
    by_rule = reduce(lambda chain, rule: chain.when(F.col("rule") == rule, rules[rule]), rules, F)
    labelled = judged.filter("rule is not null").select("host", "path", F.when(by_rule == "block", 1.0).otherwise(0.0).alias("blocked"))
    model = fit_classifier(labelled.distinct().orderBy(F.xxhash64("host", "path")).limit(TRAINING_ROWS))
    scored = model.transform(_with_grams(judged)) if model else judged.withColumn("prediction", F.lit(0.0))
    learned = F.when((F.col("prediction") == 1.0) & (F.col("host") != ""), "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce(by_rule, learned).alias("verdict"))


def judge_urls_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the address of every row of ``pages``."""
    return judge_urls(spark.read.parquet(table_path(tables_dir, "pages")))
