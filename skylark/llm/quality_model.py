"""A quality classifier made of rules over text statistics.

Shallow decision trees are fitted to labelled documents, and every path from a root to a
node becomes a rule, a conjunction of limits on statistics. A logistic regression with a
lasso penalty then weighs the rules and drops most. The result is compiled into one Spark
column expression, which can be printed and read.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylark.llm.batches import limit_batches
from skylark.llm.statistics import text_statistics
from skylark.session import new_run_dir


def _per(part: Column, whole: Column) -> Column:
    return part / F.greatest(whole, F.lit(1))


def features(stats: Column) -> dict[str, Column]:
    """The statistics that rules may limit, by name; all 0 for an empty text."""
    words = stats["n_words"]
    return {
        "words": words.cast("double"),
        "word_length": _per(stats["word_chars"], words),
        "symbols_per_word": _per(stats["n_symbols"], words),
        "marks_per_word": _per(stats["n_marks"], words),
        "digits_per_word": _per(stats["n_digits"], words),
        "repeated_words": _per(stats["n_repeat_words"], words),
        "repeated_lines": _per(stats["n_dup_lines"], stats["n_lines"]),
        "words_per_line": _per(words, stats["n_lines"]),
        "capitals": _per(stats["n_capitals"], stats["n_capitals"] + stats["n_small"]),
    }


Rule = tuple[tuple[str, str, float], ...]


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """All paths of the printed trees, each a tuple of (feature, ``<=`` or ``>``, limit)."""
    rules, path = set(), {}
    for line in description.splitlines():
        if found := re.match(r"( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = {at: limit for at, limit in path.items() if at < depth}
            path[depth] = (names[int(found[2])], found[3], float(found[4]))
            rules.add(tuple(sorted(set(path.values()))))
    return sorted(rules)


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; ``score`` gives the probability of the positive label."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, stats: Column) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(_holds(rule, features(stats)), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _holds(rule: Rule, values: dict[str, Column]) -> Column:
    result = F.lit(True)
    for name, sign, limit in rule:
        result = result & (values[name] <= limit if sign == "<=" else values[name] > limit)
    return result


def fit_rules(
    labelled: DataFrame, label: str = "quality", stats: str = "stats", trees: int = 10, depth: int = 3, penalty: float = 0.0005
) -> RuleModel:
    """Fit a ``RuleModel`` to rows with a ``text_statistics`` struct and a 0/1 label.

    All rows count; those without a label are left out. If only one label occurs, the model
    has no rules and returns its smoothed share.
    """
    names = list(features(F.col(stats)))
    folder = new_run_dir(labelled.sparkSession, "quality_model")
    values = [column.alias(name) for name, column in features(F.col(stats)).items()]
    labelled.where(F.col(label).isin(0, 1)).select(F.col(label).cast("double").alias("label"), *values).write.parquet(folder)
    rows = labelled.sparkSession.read.parquet(folder)

    count, positive = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if positive in (0, count):
        return RuleModel(math.log((positive + 1) / (count - positive + 1)), {})

    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5)
    fitted = forest.fit(VectorAssembler(inputCols=names, outputCol="features").transform(rows))
    rules = tree_rules(fitted.toDebugString, names)
    if not rules:
        return RuleModel(math.log(positive / (count - positive)), {})

    flags = [_holds(rule, {name: F.col(name) for name in names}).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)]
    table = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(
        rows.select("label", *flags)
    )
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=60).fit(table.select("label", "features"))
    chosen = {rule: float(weight) for rule, weight in zip(rules, lasso.coefficients) if weight}
    return RuleModel(float(lasso.intercept), chosen)


def fit_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> RuleModel:
    """Fit the model to the documents that ``labels`` (the id and ``quality``) covers.

    Only statistics are joined with the labels, never texts. A document labelled more than
    once counts with its lowest label.
    """
    limit_batches(documents.sparkSession)
    one_each = labels.groupBy(id_column).agg(F.min("quality").alias("quality"))
    described = documents.select(id_column, text_statistics(text_column).alias("stats"))
    return fit_rules(described.join(one_each, id_column))


def score_quality(documents: DataFrame, model: RuleModel, text_column: str = "text") -> DataFrame:
    """Add ``score``, the probability that a document is good; null texts count as empty."""
    limit_batches(documents.sparkSession)
    described = documents.withColumn("_stats", text_statistics(text_column))
    return described.withColumn("score", model.score(F.col("_stats"))).drop("_stats")
