"""Quality classifier: rules from tree paths with sparse logistic weights, as one column expression."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyledger.session import materialize

#: Most labelled texts that a classifier is fitted on.
MOST_LABELLED = 20_000

Condition = tuple[str, str, float]
Rule = tuple[Condition, ...]


def text_parts(text: Column) -> Column:
    """What the statistics of a text are taken from; null is an empty text."""
    text = F.coalesce(text, F.lit(""))
    return F.struct(text.alias("text"), F.split(text, r"[ \t-\r]+").alias("words"))


def text_statistics(parts: Column) -> dict[str, Column]:
    """Statistics of a whole text by name, from its :func:`text_parts`."""
    text, words = parts.getField("text"), parts.getField("words")
    chars = F.greatest(F.length(text), F.lit(1))

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / chars

    return {
        "log_chars": F.log1p(F.length(text)),
        "chars_per_word": F.length(text) / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "symbols": share(r"[#*$%&|<>{}\[\]^~=+_]"),
        "capitals": share(r"\p{Lu}"),
        "digits": share(r"[0-9]"),
        "full_stops": share(r"[.?]"),
        "exclamations": share(r"!"),
        "lines": share(r"\n"),
    }


_BRANCH = re.compile(r"^( *)(If|Else) \(feature (\d+) (<=|>) ([-+.\dEe]+)\)$")


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """Every path from a root to a node below it, from the printed form of a tree ensemble."""
    rules: dict[Rule, None] = {}
    path: list[tuple[int, Condition]] = []
    for line in description.splitlines():
        if not (found := _BRANCH.match(line)):
            path = path if "Predict" in line else []
            continue
        indent, _, feature, sign, value = found.groups()
        path = [p for p in path if p[0] < len(indent)] + [(len(indent), (names[int(feature)], sign, float(value)))]
        rules[tuple(condition for _, condition in path)] = None
    return list(rules)


def rule_column(rule: Rule, statistic: Callable[[str], Column] = F.col) -> Column:
    """Whether all conditions of a rule hold; ``statistic`` gives the column of a name."""
    return reduce(Column.__and__, [statistic(n) <= v if sign == "<=" else statistic(n) > v for n, sign, v in rule])


def fit_rules(
    labelled: DataFrame, text: str, label: str, trees: int = 10, depth: int = 3, penalty: float = 0.002
) -> tuple[float, dict[Rule, float]]:
    """Intercept and weights of the rules that a lasso keeps, learnt from ``label`` (0 or 1).

    ``labelled`` must be bounded by the caller.  Rows without a label don't
    count.  With one class only, there are no rules and the score is that class;
    without any row it is one half.
    """
    statistics = text_statistics(text_parts(F.col(text)))
    names = list(statistics)
    rows = labelled.where(F.col(label).isin(0, 1)).select(
        F.col(label).cast("double").alias("label"), *[c.alias(n) for n, c in statistics.items()])
    rows = materialize(rows).coalesce(8)
    classes = [r["label"] for r in rows.select("label").distinct().collect()]
    if len(classes) < 2:
        return {(): 0.0, (0.0,): -20.0, (1.0,): 20.0}[tuple(classes)], {}
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="onethird")
    grown = forest.fit(VectorAssembler(inputCols=names, outputCol="features").transform(rows))
    rules = tree_rules(grown.toDebugString, names)
    held = rows.select("label", *[rule_column(r).cast("double").alias(f"rule{i}") for i, r in enumerate(rules)])
    held = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held).select("label", "features")
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=60)
    model = lasso.fit(held)
    return model.intercept, {r: w for r, w in zip(rules, model.coefficients.toArray().tolist()) if w}


def score_texts(documents: DataFrame, text: str, intercept: float, weights: dict[Rule, float], score: str) -> DataFrame:
    """``documents`` with ``score``, the probability of label 1: a logistic sum over the rules that hold.

    Parts, statistics and score pass through a one-element array.  As plain
    columns, a filter on the score would compute them anew for every condition.
    """

    def statistics(parts: Column) -> Column:
        return F.struct(*[c.alias(name) for name, c in text_statistics(parts).items()])

    def probability(held: Column) -> Column:
        total = F.lit(float(intercept))
        for rule, weight in weights.items():
            total = total + F.when(rule_column(rule, held.getField), float(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    passed = F.transform(F.array(text_parts(F.col(text))), statistics)
    return documents.withColumn(score, F.transform(passed, probability)[0])


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, doc_id: str = "doc_id", text: str = "text",
    most: int = MOST_LABELLED,
) -> DataFrame:
    """Texts and labels of ``most`` labelled documents at most, chosen by a hash of their id."""
    chosen = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("_id")).agg(
        F.max(label).alias("_label")).orderBy(F.xxhash64("_id"), "_id").limit(most)
    texts = documents.select(F.col(doc_id).alias("_doc_id"), F.col(text).alias("text"))
    return texts.join(F.broadcast(chosen), F.col("_doc_id") == F.col("_id")).select("text", F.col("_label").alias("label"))


def with_quality_score(
    documents: DataFrame, corpus: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``documents`` with ``score``, the probability that ``labels.quality`` is 1, learnt from the texts of ``corpus``.

    Every row is scored by its text alone, so repeated rows score alike, and a
    null text scores like an empty one.  A column ``score`` of ``documents`` is
    replaced; the other ones stay.
    """
    intercept, weights = fit_rules(labelled_sample(corpus, labels, "quality", doc_id, text), "text", "label")
    return score_texts(documents, text, intercept, weights, "score")
