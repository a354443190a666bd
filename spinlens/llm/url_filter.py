"""URL filters: rules on host and path, and a classifier for the URLs that no rule fits.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules are (verdict, host, path): a rule fits its host and all subdomains where the path starts with its own.
Rule = tuple[str, str, str]
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ://, up to a slash, question mark, hash sign or the end, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), _CAPITALS, _SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark, hash sign or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); NULL if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _ngrams(host: Column, path: Column, size: int) -> Column:
    """Character n-grams of host and path, kept apart by a prefix, with marks at both ends."""
    def of(text: Column, prefix: str) -> Column:
        # The array of characters is named by an outer function, or it would be built anew for every n-gram.
        chars = F.split(F.concat(F.lit("^"), text, F.lit("$")), "")
        return F.flatten(F.transform(F.array(chars), lambda c: F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(c) - (size - 1), F.lit(1))),
            lambda i: F.concat(F.lit(prefix), F.array_join(F.slice(c, i, F.lit(size)), "")))))

    return F.concat(of(host, "h"), of(path, "p"))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[Rule], size: int = 4, features: int = 1 << 14) -> DataFrame:
    """Judge every page by its url: page_id, host, path, rule, verdict, block_probability.

    `labelled` has columns url and blocked (1 or 0) and should be small: the
    classifier is fitted to all of it. The longest fitting rule decides; without
    one the classifier does. Without labelled URLs it blocks none and the
    probability is 0. A NULL url, or one without ://, has an empty host and path.
    """
    hashing = HashingTF(inputCol="ngrams", outputCol="features", numFeatures=features, binary=True)
    examples = labelled.select(_ngrams(host_of(F.col("url")), path_of(F.col("url")), size).alias("ngrams"),
                               F.col("blocked").cast("double").alias("label")).where("label is not null")
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    if examples.isEmpty():
        scored, chance = parts, F.lit(0.0)
    else:
        model = LogisticRegression(maxIter=50, regParam=0.01).fit(hashing.transform(examples))
        scored = model.transform(hashing.transform(parts.withColumn("ngrams", _ngrams(F.col("host"), F.col("path"), size))))
        chance = F.get(vector_to_array("probability"), F.lit(1)) if model.numClasses > 1 else F.lit(0.0)
    return (scored.withColumn("found", fitting_rule(rules, F.col("host"), F.col("path"))).withColumn("block_probability", chance)
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", F.when(F.col("block_probability") > 0.5, "block").otherwise("allow")).alias("verdict"),
                    "block_probability"))
