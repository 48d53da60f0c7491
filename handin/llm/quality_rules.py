"""Quality rules learned from labelled documents, as an ordered decision list.

Text statistics are plain column expressions. From the statistics of labelled
documents, sequential covering grows one rule at a time: a conjunction of
thresholds that picks out low-quality documents, extended while it gains, then
pruned on rows that did not help to grow it. Rows that a rule covers are set aside
and the next rule is grown from the rest. The result reads as

    rejected if symbol_share > 0.21
    else rejected if upper_share > 0.6 and ...
    else kept

and is applied as one Spark conditional expression. Every step of the learning is
an aggregate whose result has a fixed size: thresholds by features.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from handin.llm.documents import SPACES, computed_once, read_documents, source_columns, staged

#: Words in a window when looking for repeated passages within a text.
WINDOW = 8

#: Labelled rows that rules are learned from, at most; taken in the order of a hash.
TRAINING_ROWS = 20_000

#: Thresholds tried per feature.
THRESHOLDS = 32

FEATURES = [
    "symbol_share",
    "upper_share",
    "mark_share",
    "digit_share",
    "mean_word_chars",
    "duplicate_line_share",
    "repeated_word_share",
]


# Text statistics


def _neighbours_equal(ordered: Column) -> Column:
    """Indexes (ascending) of the entries of a sorted array of (hash, i) whose hash occurs twice or more."""
    nothing = F.array(F.lit(None).cast("struct<hash:bigint,i:int>"))
    around = F.arrays_zip(
        F.concat(nothing, ordered).alias("before"), F.concat(F.slice(ordered, 2, F.size(ordered)), nothing).alias("after")
    )
    repeated = F.zip_with(
        ordered,
        F.slice(around, 1, F.size(ordered)),
        lambda x, near: F.when(
            (x["hash"] == near["before"]["hash"]) | (x["hash"] == near["after"]["hash"]), x["i"]
        ),
    )
    return F.sort_array(F.filter(repeated, lambda i: i.isNotNull()))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The whole source row as ``doc`` and the statistics of its text; a null text has no words.

    Counts: ``n_words``, ``word_chars``, ``n_symbols`` (``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in eight-word windows that occur twice or more in the
    text). Shares for the rules: see ``FEATURES``; all are zero for a text without
    words.
    """
    spaces = r"[\x20\x09-\x0D]"
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    windows = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - WINDOW + 1, F.lit(0))),
        lambda _, i: F.xxhash64(F.slice("words", i + 1, WINDOW)),
    )
    words = (
        docs.select(F.struct("*").alias("doc"), text.alias("text"))
        .withColumn("words", F.filter(F.split("text", spaces + "+"), lambda w: w != ""))
        .select("doc", "text", "words", lines.alias("lines"), windows.alias("windows"))
    )
    counted = words.select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_upper"),
        F.regexp_count("text", F.lit(r"[!?]")).alias("n_marks"),
        F.regexp_count("text", F.lit(r"[0-9]")).alias("n_digits"),
        # Sorting is only for the few texts in which a window repeats.
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("i")))),
        ).alias("ordered"),
    )
    starts = counted.select(
        *[c for c in counted.columns if c != "ordered"],
        F.when(F.col("ordered").isNotNull(), _neighbours_equal(F.col("ordered"))).alias("starts"),
    )
    following = F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.element_at("starts", -1) + WINDOW))
    covered = F.aggregate(
        F.zip_with("starts", following, lambda a, b: F.least(b - a, F.lit(WINDOW))), F.lit(0), lambda n, x: n + x
    )
    chars, n_words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    complete = starts.select(
        *[c for c in starts.columns if c != "starts"],
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )
    return computed_once(complete).select(
        "doc",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (F.col("n_symbols") / chars).alias("symbol_share"),
        (F.col("n_upper") / chars).alias("upper_share"),
        (F.col("n_marks") / chars).alias("mark_share"),
        (F.col("n_digits") / chars).alias("digit_share"),
        (F.col("word_chars") / n_words).alias("mean_word_chars"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("duplicate_line_share"),
        (F.col("n_repeat_words") / n_words).alias("repeated_word_share"),
    )


def fails_basic_checks(min_words: int = 20, max_repeated_percent: int = 30) -> Column:
    """Too short to judge, or mostly repetition."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))


# Learning


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class DecisionList:
    """Rules tried in order; a row is rejected by the first rule whose conditions all hold."""

    rules: list[tuple[Condition, ...]] = field(default_factory=list)

    def rejects(self) -> Column:
        verdict = F.when(F.lit(False), False)
        for rule in self.rules:
            verdict = verdict.when(_all(rule), True)
        return verdict.otherwise(False)

    def __str__(self) -> str:
        return "\n".join([*("reject if " + " and ".join(map(str, rule)) for rule in self.rules), "keep"])


def _all(rule: Sequence[Condition]) -> Column:
    return reduce(lambda a, b: a & b, (c.column() for c in rule), F.lit(True))


def _gain(bad: float, good: float, bad_before: float, good_before: float) -> float:
    """Information that a condition adds for the low-quality rows it keeps."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def learn_rules(
    labelled: DataFrame,
    features: Sequence[str] = tuple(FEATURES),
    label_col: str = "low_quality",
    min_precision: float = 0.9,
    min_covered: int = 3,
    max_rules: int = 8,
    max_conditions: int = 3,
) -> DecisionList:
    """Learn when to reject from rows with features and a boolean label.

    ``labelled`` is read once per step: pass a stored table. A rule must be right
    for ``min_precision`` of the rows it covers. Rows with a null label or feature
    are left out. Without low-quality rows the list is empty and keeps everything.
    """
    rows = labelled.select(*features, F.col(label_col).alias("bad")).dropna()
    rows = rows.withColumn("grows", F.pmod(F.xxhash64(*features), F.lit(3)) > 0)
    steps = [(i + 0.5) / THRESHOLDS for i in range(THRESHOLDS)]
    sides = rows.groupBy("bad").agg(*(F.percentile(f, F.array(*map(F.lit, steps))).alias(f) for f in features)).collect()
    # Values from both classes, as the rare one may lie beyond the quantiles of all; thresholds lie between them.
    values = {f: sorted({x for side in sides for x in side[f]}) for f in features}
    thresholds = {f: [(a + b) / 2 for a, b in zip(v, v[1:])] for f, v in values.items()}

    def place(feature: str) -> Column:
        """How many thresholds lie below the value."""
        value, limits = F.col(feature), F.array(*map(F.lit, thresholds[feature])).cast("array<double>")
        return F.size(F.filter(limits, lambda t: value > t))

    binned = staged(rows.withColumns({f"{f}_place": place(f) for f in features}), "rule-training")

    def counts(df: DataFrame) -> tuple[int, int]:
        bad, good = df.agg(F.count_if("bad"), F.count_if(~F.col("bad"))).first()
        return bad, good

    def best_condition(df: DataFrame) -> tuple[float, Condition | None]:
        """Counts by feature and place, then every threshold's gain from running totals."""
        places = F.explode(F.array(*(F.struct(F.lit(f).alias("f"), F.col(f"{f}_place").alias("p")) for f in features)))
        table = {
            (r["f"], r["p"]): (r["bad"], r["good"])
            for r in df.select("bad", places.alias("at"))
            .groupBy("at.f", "at.p")
            .agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
            .collect()
        }
        best: tuple[float, Condition | None] = (0.0, None)
        for f in features:
            column = [table.get((f, p), (0, 0)) for p in range(len(thresholds[f]) + 1)]
            bad, good = (sum(c[k] for c in column) for k in (0, 1))
            low_bad = low_good = 0
            for threshold, (b, g) in zip(thresholds[f], column):
                low_bad, low_good = low_bad + b, low_good + g
                for above, inside in ((False, (low_bad, low_good)), (True, (bad - low_bad, good - low_good))):
                    if (gain := _gain(*inside, bad, good)) > best[0] + 1e-9:
                        best = gain, Condition(f, above, threshold)
        return best

    rules: list[tuple[Condition, ...]] = []
    left = binned
    while len(rules) < max_rules:
        growing, rule = left.filter("grows"), ()
        while len(rule) < max_conditions:
            gain, condition = best_condition(growing.filter(_all(rule)))
            if condition is None or gain <= 0:
                break
            rule = (*rule, condition)
        if not rule:
            break
        # Prune: the shortest beginning of the rule that does best on the held-out rows.
        held_out = left.filter(~F.col("grows"))
        beginnings = [rule[: n + 1] for n in range(len(rule))]
        totals = held_out.agg(
            *(F.count_if(_all(r) & F.col("bad")) for r in beginnings), *(F.count_if(_all(r) & ~F.col("bad")) for r in beginnings)
        ).first()
        worth = [(b - g) / (b + g) if b + g else -1.0 for b, g in zip(totals[: len(rule)], totals[len(rule) :])]
        rule = beginnings[worth.index(max(worth))]
        bad, good = counts(left.filter(_all(rule)))
        if bad < min_covered or bad < min_precision * (bad + good):
            break
        rules.append(rule)
        left = left.filter(~_all(rule))
    return DecisionList(rules)


# Jobs


def rules_from_labels(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DecisionList:
    """Learn from documents with a ``quality`` label (0 is low), joined by ``doc_id``.

    At most ``training_rows`` labelled documents take part.
    """
    sample = (
        labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
        .select("doc_id", (F.col("quality") == 0).alias("low_quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(training_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    statistics = text_statistics(texts).filter(~fails_basic_checks())
    return learn_rules(staged(statistics.select("doc.low_quality", *FEATURES), "rule-statistics"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the basic checks and that no learned rule rejects."""
    rules = rules_from_labels(docs, labels)
    return text_statistics(docs).filter(~fails_basic_checks() & ~rules.rejects()).select(*source_columns(docs))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its counts, whether it fails the basic checks, and whether it is kept."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    rules = rules_from_labels(docs, read_documents(spark, data_dir, "labels"))
    return text_statistics(docs).select(
        "doc.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        fails_basic_checks().alias("base_failed"),
        (~fails_basic_checks() & ~rules.rejects()).alias("kept"),
    )
