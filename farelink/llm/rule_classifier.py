"""A quality classifier made of rules, compiled to built-in Spark expressions.

Shallow trees are grown on statistics of the labelled texts. Every path in them is a rule: a conjunction of
limits on a few statistics. A logistic regression with lasso penalty gives each rule a weight and drops most of
them. What remains is a sum of weights that Spark computes without Python, and that a person can read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelink.llm.batches import id_and_text, keep_where
from farelink.plans.physical import stage

TREES = 24
DEPTH = 3
LASSO = 0.002
BLANKS = r"\x20\x09-\x0D"


def statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", whole_rows: bool = False) -> DataFrame:
    """``doc_id`` and a struct ``stats`` of numbers about the text; a null text is empty.

    With ``whole_rows``, all columns are kept in the struct ``row``.
    """
    row = ["row"] if whole_rows else []
    split = id_and_text(docs, id_col, text_col, whole_rows).select(
        *row, "doc_id", "text", F.array_remove(F.split("text", f"[{BLANKS}]+"), "").alias("words"), F.split("text", "\n").alias("lines")
    )
    n_words = F.greatest(F.size("words"), F.lit(1))
    chars = F.greatest(F.length("text"), F.lit(1))
    count = lambda signs: F.length("text") - F.length(F.regexp_replace("text", f"[{signs}]+", ""))
    stats = {
        "words": F.size("words").cast("double"),
        "word_length": F.length(F.array_join("words", "")) / n_words,
        "distinct_words": F.size(F.array_distinct("words")) / n_words,
        "distinct_lines": F.size(F.array_distinct("lines")) / F.size("lines"),
        "line_words": n_words / F.size("lines"),
        "capitals": count("A-Z") / chars,
        "digits": count("0-9") / chars,
        "bars": count("|") / n_words,
        "exclamations": count("!?") / n_words,
        "stops": count(".,;:") / n_words,
        "symbols": count("#*$%&<>@~^=_{}+/") / n_words,
    }
    return split.select(*row, "doc_id", F.struct(*(c.alias(n) for n, c in stats.items())).alias("stats"))


@dataclass(frozen=True)
class Rule:
    """Limits on statistics: each must be over ``above`` or at most ``up_to``."""

    above: tuple[tuple[str, float], ...]
    up_to: tuple[tuple[str, float], ...]

    def holds(self, stats: Column) -> Column:
        limits = [stats[n] > v for n, v in self.above] + [stats[n] <= v for n, v in self.up_to]
        return reduce(lambda a, b: a & b, limits)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; ``score`` is the probability of label 1."""

    bias: float
    weights: dict[Rule, float] = field(default_factory=dict)

    def score(self, stats: Column) -> Column:
        total = reduce(lambda a, b: a + b, (F.when(r.holds(stats), w).otherwise(0.0) for r, w in self.weights.items()), F.lit(self.bias))
        return 1 / (1 + F.exp(-total))


def _rules_below(node, names: list[str], above: dict, up_to: dict) -> set[Rule]:
    """Rules of every path from a tree's root to a node under it; a repeated statistic keeps its tightest limit."""
    if node.getClass().getSimpleName() == "LeafNode":
        return set()
    name, at = names[node.split().featureIndex()], node.split().threshold()
    left = (above, {**up_to, name: min(at, up_to.get(name, math.inf))})
    right = ({**above, name: max(at, above.get(name, -math.inf))}, up_to)
    found = set()
    for child, limits in ((node.leftChild(), left), (node.rightChild(), right)):
        found.add(Rule(*(tuple(sorted(x.items())) for x in limits)))
        found |= _rules_below(child, names, *limits)
    return found


def fit_rules(labelled: DataFrame, trees: int = TREES, depth: int = DEPTH, lasso: float = LASSO, seed: int = 7) -> RuleEnsemble:
    """Fit an ensemble to ``stats`` and ``label`` (0 or 1) of all rows; rows without a label are left out.

    Without both labels there is nothing to tell apart: the score is then the share of label 1, or a half
    without any label, for every text.
    """
    names = labelled.schema["stats"].dataType.names
    rows = labelled.where(F.col("label").isin(0, 1)).select(F.col("label").cast("double").alias("label"), "stats.*")
    n, ones = rows.agg(F.count("*"), F.sum("label")).first()
    if not n or ones in (0, n):
        share = min(max(ones / n, 0.01), 0.99) if n else 0.5
        return RuleEnsemble(math.log(share / (1 - share)))
    data = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, featureSubsetStrategy="onethird", seed=seed).fit(data)
    rules = sorted(set().union(*(_rules_below(t._java_obj.rootNode(), names, {}, {}) for t in forest.trees)), key=repr)
    if not rules:
        return RuleEnsemble(math.log(ones / (n - ones)))
    held = rows.select("label", F.struct(*names).alias("stats")).select(
        "label", *(r.holds(F.col("stats")).cast("double").alias(f"r{i}") for i, r in enumerate(rules))
    )
    data = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held).select("label", "features")
    model = LogisticRegression(elasticNetParam=1.0, regParam=lasso, maxIter=60).fit(data)
    weights = {r: float(w) for r, w in zip(rules, model.coefficients) if abs(w) > 1e-6}
    return RuleEnsemble(float(model.intercept), weights)


def train_classifier(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text") -> RuleEnsemble:
    """Fit an ensemble to the documents that ``labels`` (``doc_id`` and ``label_col``) marks."""
    marked = labels.select(F.col("doc_id"), F.col(label_col).alias("label")).where(F.col("label").isNotNull())
    return fit_rules(stage(statistics(docs, id_col, text_col).join(marked, "doc_id").select("label", "stats")))


def score_documents(docs: DataFrame, model: RuleEnsemble, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row. Null and empty texts are scored like any other.

    A null document id stays null and repeated rows are scored each. Other columns play no part.
    """
    return statistics(docs, id_col, text_col).select("doc_id", model.score(F.col("stats")).alias("score"))


def keep_good_documents(docs: DataFrame, model: RuleEnsemble, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows and columns of the documents that score at least ``least``."""
    return keep_where(statistics(docs, id_col, text_col, whole_rows=True), model.score(F.col("stats")) >= least).select("row.*")
