"""Score the quality of documents with a sparse ensemble of readable rules.

Each text is described by a few statistics: lengths, shares of upper-case
letters, digits and symbols, repetition.  Shallow random trees over labelled
documents propose rules, each a conjunction of thresholds along a path from the
root.  A logistic model with an L1 penalty keeps the few rules that matter, and
these become one Spark column expression that scores any number of documents.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.plans.storage import new_table_path, write_table

FIT_ROWS = 20_000
KEEP_SCORE = 0.7

Rule = tuple[tuple[int, bool, float], ...]


STATISTICS = ("n_words", "word_length", "variety", "upper", "digits", "marks", "stops", "bars", "lines", "repeats")


def once(value: Column, use) -> Column:
    """use(value) with the value computed a single time per row, however often `use` refers to it.

    The optimizer copies a plain column's expression to every place that reads
    it when it moves a filter; a lambda's argument stays as it is.
    """
    return F.transform(F.array(value), use)[0]


def text_statistics(text: Column) -> Column:
    """The STATISTICS of a text that is not NULL, as an array; every share of an empty text is 0."""
    chars = F.greatest(F.length(text), F.lit(1))
    kept = lambda pattern: F.length(F.regexp_replace(text, pattern, "")) / chars

    def described(counts: Column) -> Column:
        return F.array(
            counts[0].cast("double"),
            F.length(text) / counts[0],
            F.log(counts[1] + 1.0) / F.log(counts[0] + 1.0),
            kept(r"[^\p{Lu}]++"),
            kept(r"[^0-9]++"),
            kept(r"[^!?#$%&*|<>{}=_~^@]++"),
            kept(r"[^.,;:]++"),
            kept(r"[^|]++"),
            kept(r"[^\n]++"),
            1 - kept(r"(?<!\S)(\S++)(?=\x20\1(?!\S))"),
        )

    words = F.split(text, r"[\x20\n\t\r]++")
    return once(once(words, lambda w: F.array(F.size(w), F.size(F.array_distinct(w)))), described)


def tree_rules(forest_text: str) -> list[Rule]:
    """The distinct root-to-node paths of a printed forest as (feature, above, threshold) conjunctions."""
    rules: dict[Rule, None] = {}
    path: list[tuple[int, tuple[int, bool, float]]] = []
    for line in forest_text.splitlines():
        indent = len(line) - len(line.lstrip())
        path = [(i, c) for i, c in path if i < indent]
        if test := re.match(r"\s*(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            path.append((indent, (int(test[1]), test[2] == ">", float(test[3]))))
            rules[tuple(sorted({c for _, c in path}))] = None
    return list(rules)


def rule_column(rule: Rule, statistics: list[Column]) -> Column:
    """1.0 where the statistics fulfil every condition of the rule, else 0.0."""
    holds = F.lit(True)
    for feature, above, threshold in rule:
        x = statistics[feature]
        holds = holds & ((x > threshold) if above else (x <= threshold))
    return holds.cast("double")


class RuleEnsemble:
    """Weighted rules; `score` turns them into a column expression between 0 and 1."""

    def __init__(self, intercept: float, rules: list[tuple[float, Rule]]):
        self.intercept, self.rules = intercept, rules

    def score(self, statistics: list[Column]) -> Column:
        total = F.lit(self.intercept)
        for weight, rule in self.rules:
            total = total + F.lit(weight) * rule_column(rule, statistics)
        return 1 / (1 + F.exp(-total))


def fit_rules(labelled: DataFrame, label: str = "label", trees: int = 20, depth: int = 3, penalty: float = 0.001) -> RuleEnsemble:
    """Fit an ensemble to rows of a 0/1 label and a `statistics` array.

    With rows of one label only, every document scores that label; without rows,
    one half.
    """
    rows = labelled.select(F.col(label).cast("double").alias("label"), "statistics")
    seen = {r["label"] for r in rows.select("label").distinct().collect()}
    if len(seen) < 2:
        return RuleEnsemble({0.0: -5.0, 1.0: 5.0}.get(min(seen, default=None), 0.0), [])
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, maxBins=64, featureSubsetStrategy="onethird", minInstancesPerNode=5, seed=11
    ).fit(rows.select("label", array_to_vector("statistics").alias("features")))
    rules = tree_rules(forest.toDebugString)
    statistics = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    fired = rows.select("label", array_to_vector(F.array(*[rule_column(r, statistics) for r in rules])).alias("features"))
    model = LogisticRegression(regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=60).fit(fired)
    weighted = [(float(w), r) for w, r in zip(model.coefficients, rules) if w]
    return RuleEnsemble(float(model.intercept), weighted)


def training_part(doc_id: Column) -> Column:
    """Whether a document may be learned from; the others stay held out for evaluation."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 != 2


def labelled_sample(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """label and statistics of about fit_rows labelled documents outside the held-out part.

    The sample is drawn by a hash of doc_id, so a rerun draws the same rows, and
    is stored once for the fits.
    """
    usable = labels.filter(F.col("quality").isNotNull() & training_part(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    share = min(1.0, fit_rows / max(1, usable.count()))
    drawn = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sample = texts.join(drawn, "doc_id").select("label", text_statistics(F.col("text")).alias("statistics"))
    return write_table(sample, new_table_path(documents.sparkSession, "quality_sample"))


def score_documents(documents: DataFrame, labels: DataFrame, text: str = "text", fit_rows: int = FIT_ROWS) -> DataFrame:
    """documents with a quality_score column between 0 and 1, higher for better texts.

    Only the text decides the score; NULL counts as empty, and equal texts score
    alike.  A column named quality_score is replaced.
    """
    source = documents.withColumn("text", F.col(text)) if text != "text" else documents
    ensemble = fit_rules(labelled_sample(source, labels, fit_rows))
    score = lambda found: ensemble.score([found[i] for i in range(len(STATISTICS))])
    return documents.withColumn("quality_score", once(text_statistics(F.coalesce(F.col(text), F.lit(""))), score))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """doc_id, held_out, score and predicted quality of every document."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return score_documents(documents, labels).select(
        "doc_id",
        (~training_part(F.col("doc_id"))).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )
