"""Judging web addresses: fixed host and path rules first, then boosted trees on lexical features.

The trees learn from labelled addresses and see only the shape of an address: lengths, depth,
digits, entropy, parameters and how often hosts with the same ending are labelled bad.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.tables import smallest_hashes

#: Words that mark a host as unwanted when one stands between its dots and hyphens. They give
#: the training labels where nobody has labelled addresses by hand.
UNWANTED_WORDS = (
    "ads", "adult", "bet", "bets", "betting", "casino", "gambling", "malware", "pharma", "phishing", "pills", "poker",
    "porn", "scam", "sex", "spam", "tracker", "viagra", "warez", "xxx",
)

FEATURES = (
    "url_chars", "host_chars", "labels", "longest_label", "hyphens", "host_digits", "path_chars", "depth", "digit_ratio",
    "entropy", "parameters", "suffix_bad_share",
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, ASCII lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (like ``example.com/en/``) whose host, or a parent of it, and path start fit; or null."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        own = (host == domain) | F.endswith(host, F.lit(f".{domain}"))
        fits = F.when(own & F.startswith(path, F.lit(slash + start)), F.lit(rule)).otherwise(fits)
    return fits


def has_unwanted_word(host: Column) -> Column:
    """Whether one of ``UNWANTED_WORDS`` stands between the dots and hyphens of a host."""
    return F.arrays_overlap(F.split(host, "[.-]"), F.array(*map(F.lit, UNWANTED_WORDS)))


def _suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -2)


def _with_features(urls: DataFrame) -> DataFrame:
    """``urls`` (columns url, host, path and suffix_bad_share) with the other lexical features."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    chars = F.greatest(F.length(url), F.lit(1))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / chars
    letters = F.array_distinct(F.split(url, ""))
    return urls.withColumns(
        {
            "url_chars": F.length(url),
            "host_chars": F.length(host),
            "labels": F.size(F.split(host, r"\.")),
            "longest_label": F.array_max(F.transform(F.split(host, r"\."), F.length)),
            "hyphens": F.length(host) - F.length(F.translate(host, "-", "")),
            "host_digits": F.length(host) - F.length(F.translate(host, string.digits, "")),
            "path_chars": F.length(path),
            "depth": F.length(path) - F.length(F.translate(path, "/", "")),
            "digit_ratio": 1 - F.length(F.translate(url, string.digits, "")) / chars,
            "entropy": F.aggregate(letters, F.lit(0.0), lambda sum, c: sum - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0)),
            "parameters": F.size(F.regexp_extract_all(url, F.lit("[?&][^=&#]+="), F.lit(0))),
        }
    )


class UrlModel:
    """Boosted trees with the statistics of host endings that they were trained with.

    There are no more endings than rows in the training sample, so their table is broadcast.
    """

    def __init__(self, trees, suffixes: DataFrame, usual: float) -> None:
        self.trees, self.suffixes, self.usual = trees, suffixes, usual

    def bad_probability(self, urls: DataFrame) -> DataFrame:
        """``urls`` (columns url, host, path and any others not named like a feature) with bad_probability."""
        known = urls.withColumn("suffix", _suffix(F.col("host"))).join(F.broadcast(self.suffixes), "suffix", "left")
        ready = _with_features(known.fillna(self.usual, ["suffix_bad_share"]))
        if self.trees is None:
            return ready.select(*urls.columns, F.lit(self.usual).alias("bad_probability"))
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(ready)
        scored = self.trees.transform(vectors)
        return scored.select(*urls.columns, vector_to_array("probability")[1].alias("bad_probability"))


def fit(labelled: DataFrame, rows: int = 20_000, trees: int = 20, depth: int = 4, seed: int = 7) -> UrlModel:
    """Fit on a bounded sample of labelled addresses: the ``rows`` with the smallest hashes.

    ``labelled`` has the columns url, host, path and bad (boolean). Where only one label
    occurs there is nothing to learn, and every address gets that label's probability.
    """
    sample = smallest_hashes(labelled.filter("bad IS NOT NULL").distinct(), F.col("url"), rows)
    sample = sample.withColumn("suffix", _suffix(F.col("host"))).withColumn("label", F.col("bad").cast("double")).persist()
    usual = sample.agg(F.avg("label")).first()[0] or 0.0
    # ten addresses' worth of the usual share keep rare endings from giving their label away
    suffixes = sample.groupBy("suffix").agg(((F.sum("label") + 10 * usual) / (F.count("*") + 10)).alias("suffix_bad_share"))
    suffixes = sample.sparkSession.createDataFrame(suffixes.collect(), suffixes.schema)
    model = None
    if 0 < usual < 1:
        ready = _with_features(sample.join(suffixes, "suffix"))
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(ready)
        model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed).fit(vectors.select("features", "label").coalesce(2))
    sample.unpersist()
    return UrlModel(model, suffixes, usual)


def judge_urls(
    pages: DataFrame, rules: dict[str, str], model: UrlModel, id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """The verdict on every address: page_id, host, path, rule (or null), verdict and bad_probability.

    A null address, or one without ``://``, has an empty host and path. Repeated rows stay; an
    empty table gives no rows; other columns are ignored.
    """
    url = F.col(url_column).cast("string")
    parts = pages.select(F.col(id_column).alias("page_id"), url.alias("url"), url_host(url).alias("host"), url_path(url).alias("path"))
    verdicts = F.create_map(*(F.lit(x) for rule in rules.items() for x in rule)) if rules else F.create_map().cast("map<string,string>")
    judged = model.bad_probability(parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)))
    own = F.when(F.col("bad_probability") >= 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(F.try_element_at(verdicts, "rule"), own).alias("verdict"), "bad_probability")
