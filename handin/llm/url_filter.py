"""Decide which URLs to crawl or keep: fixed rules first, then a learned classifier.

A rule names a host, with all its subdomains, and a path prefix. URLs that no rule
fits are judged by gradient-boosted trees on lexical features, which need no page
content: lengths, depth, digits, hyphens, entropy, parameters, and how often URLs of
the same host suffix were blocked in the labelled data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handin.llm.documents import ascii_lower, computed_once, staged

#: Labelled URLs that the trees are fitted on, at most; taken in the order of a hash.
TRAINING_ROWS = 20_000

FEATURES = [
    "url_chars", "host_chars", "path_chars", "host_labels", "depth", "digit_share",
    "hyphens", "parameters", "host_entropy", "suffix_blocked",
]


@dataclass(frozen=True)
class Rule:
    """``host`` and its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = F.col("host")
        return ((host == self.host) | host.endswith("." + self.host)) & F.col("path").startswith(self.path)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null URL or one without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", i), F.lit(""))
    return ascii_lower(part(1)), part(2)


def _entropy(text: Column) -> Column:
    """Bits per character."""
    share = lambda c: (F.char_length(text) - F.char_length(F.replace(text, c, F.lit("")))) / F.char_length(text)
    bits = F.transform(F.array_distinct(F.split(text, "")), lambda c: F.when(c != "", -share(c) * F.log2(share(c))))
    return F.when(text == "", 0.0).otherwise(F.aggregate(bits, F.lit(0.0), lambda a, b: a + F.coalesce(b, F.lit(0.0))))


def with_features(urls: DataFrame, suffixes: DataFrame | None = None) -> DataFrame:
    """Lexical features beside the columns of ``urls``, which has ``url``, ``host`` and ``path``."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    return urls.select(
        "*",
        F.char_length(url).alias("url_chars"),
        F.char_length(host).alias("host_chars"),
        F.char_length(path).alias("path_chars"),
        F.size(F.split(host, r"\.")).alias("host_labels"),
        F.regexp_count(path, F.lit("/[^/]")).alias("depth"),
        (F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.char_length(url), F.lit(1))).alias("digit_share"),
        F.regexp_count(host, F.lit("-")).alias("hyphens"),
        F.regexp_count(url, F.lit(r"[?&][^=&#]+=")).alias("parameters"),
        _entropy(host).alias("host_entropy"),
        F.substring_index(host, ".", -2).alias("suffix"),
    )


class UrlClassifier:
    """Trees and suffix statistics learned from labelled URLs."""

    def __init__(self, labelled: DataFrame, training_rows: int = TRAINING_ROWS):
        """``labelled`` has ``url`` and a boolean ``blocked``; nulls are left out.

        Without examples of both kinds nothing is learned, and every URL is judged
        like the examples there are, or allowed if there are none.
        """
        host, path = url_parts(F.col("url"))
        examples = labelled.select("url", F.col("blocked").cast("double").alias("label")).dropna()
        sample = examples.orderBy(F.xxhash64("url"), "url", "label").limit(training_rows)
        parts = ["url", "label", host.alias("host"), path.alias("path")]
        rows = staged(with_features(sample.select(*parts)), "labelled-urls")
        kinds = rows.agg(F.count_distinct("label")).first()[0]
        # All examples count here, those that the trees are not fitted on too.
        by_suffix = with_features(examples.select(*parts)).groupBy("suffix")
        counts = staged(by_suffix.agg(F.sum("label").alias("blocked"), F.count("*").alias("n")), "url-suffix-counts")
        self.usual = counts.agg(F.coalesce(F.sum("blocked") / F.sum("n"), F.lit(0.0))).first()[0]
        # Smoothed towards the average, so that rare suffixes say little.
        smooth = (F.col("blocked") + 10 * self.usual) / (F.col("n") + 10)
        self.suffixes = counts.select("suffix", smooth.alias("suffix_blocked"))
        self.assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        self.model = None
        if kinds == 2:
            trees = GBTClassifier(maxIter=10, maxDepth=4, seed=7, cacheNodeIds=False)
            self.model = trees.fit(self.assembler.transform(self._with_suffixes(rows)).select("features", "label"))

    def _with_suffixes(self, rows: DataFrame) -> DataFrame:
        """The suffixes are a stored table, by whose size Spark chooses the join."""
        joined = rows.join(self.suffixes, "suffix", "left")
        return joined.fillna(self.usual, ["suffix_blocked"])

    def blocked(self, urls: DataFrame) -> DataFrame:
        """Adds the boolean ``blocked`` to rows with ``url``, ``host`` and ``path``."""
        if self.model is None:
            return urls.withColumn("blocked", F.lit(self.usual > 0.5))
        judged = self.model.transform(self.assembler.transform(self._with_suffixes(with_features(urls))))
        return judged.select(*urls.columns, (F.col("prediction") == 1).alias("blocked"))


def judge_urls(pages: DataFrame, rules: list[Rule], classifier: UrlClassifier, id_col: str = "page_id") -> DataFrame:
    """Per row: ``id_col``, ``host``, ``path``, the ``rule`` that decided (or null) and the ``verdict``.

    Of several fitting rules the longest decides. Other columns of ``pages`` are
    dropped. Null and malformed URLs have an empty host and path and are judged too.
    """
    host, path = url_parts(F.col("url"))
    urls = computed_once(pages.select(F.col(id_col).alias("id"), "url", host.alias("host"), path.alias("path")))
    rule = verdict = F.when(F.lit(False), F.lit(""))
    for r in sorted(rules, key=lambda r: len(r.name), reverse=True):
        rule = rule.when(r.fits(), r.name)
        verdict = verdict.when(r.fits(), "allow" if r.allow else "block")
    learned = F.when(F.col("blocked"), "block").otherwise("allow")
    return classifier.blocked(urls).select(
        F.col("id").alias(id_col), "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict")
    )
