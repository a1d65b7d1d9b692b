"""A sparse rule ensemble classifier (RuleFit; Friedman and Popescu, 2008).

Each path from the root of a shallow decision tree defines a rule: a conjunction of feature
thresholds. Lasso logistic regression is fitted on the rules of a random forest and shrinks most
weights to zero. The remaining rules are compiled into a single column expression, so scoring needs
neither MLlib nor a Python UDF.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.steps import temporary_steps

_ROWS_PER_TASK = 10_000


class Condition(NamedTuple):
    """A threshold test (``>`` or ``<=``) on one feature. Null and NaN are treated as 0."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = _feature_or_zero(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of label 1 are the intercept plus the weights of matching rules."""

    intercept: float
    rules: tuple[Rule, ...] = ()
    weights: tuple[float, ...] = ()

    def score(self) -> Column:
        """Return the probability of label 1 as an expression over the feature columns."""
        terms = [F.lit(self.intercept)]
        for rule, weight in zip(self.rules, self.weights):
            terms.append(F.when(_rule_predicate(rule), weight).otherwise(0.0))
        return 1 / (1 + F.exp(-_balanced_sum(terms)))

    def describe(self) -> list[str]:
        """Format the rules as text, sorted by descending absolute weight."""
        ranked = sorted(zip(self.weights, self.rules), key=lambda pair: -abs(pair[0]))
        return [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for weight, rule in ranked
        ]

    def to_json(self) -> str:
        """Serialise the model to JSON that `from_json` can load."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "RuleEnsemble":
        """Load a model from the output of `to_json`."""
        fields = json.loads(text)
        rules = tuple(
            tuple(Condition(*cond) for cond in rule) for rule in fields["rules"]
        )
        return cls(fields["intercept"], rules, tuple(fields["weights"]))


def fit_rule_ensemble(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    num_trees: int = 16,
    max_depth: int = 3,
    penalty: float = 0.002,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on rows labelled 0 or 1. A higher L1 ``penalty`` keeps fewer rules.

    If there are no rows, only one class or only constant features, returns an intercept-only model
    that predicts the positive rate with Laplace (add-one) smoothing.
    """
    feature_cols = (_feature_or_zero(name).alias(name) for name in features)
    labelled = df.filter(F.col(label).isin(0, 1)).select(
        *feature_cols, F.col(label).cast("double")
    )
    with temporary_steps() as store:
        labelled = store(labelled)
        n_rows, n_positives = labelled.agg(
            F.count("*"), F.count_if(F.col(label) == 1)
        ).first()
        prior = RuleEnsemble(math.log((n_positives + 1) / (n_rows - n_positives + 1)))
        if n_positives in (0, n_rows):
            return prior
        # The forest samples by row position, so partition and sort by content for determinism.
        train_df = labelled.repartition(-(-n_rows // _ROWS_PER_TASK), *labelled.columns)
        train_df = train_df.sortWithinPartitions(*labelled.columns).persist()
        try:
            forest = RandomForestClassifier(
                numTrees=num_trees,
                maxDepth=max_depth,
                maxBins=128,
                featureSubsetStrategy="0.5",
                seed=seed,
            ).fit(
                _to_training_data(train_df, [F.col(name) for name in features], label)
            )
            roots = (tree._java_obj.rootNode() for tree in forest.trees)
            rules = sorted(
                {rule for root in roots for rule in _extract_rules(root, features, ())}
            )
            if not rules:
                return prior
            lasso = LogisticRegression(
                elasticNetParam=1.0, regParam=penalty, maxIter=60
            ).fit(
                _to_training_data(
                    train_df,
                    [_rule_predicate(rule).cast("double") for rule in rules],
                    label,
                )
            )
        finally:
            train_df.unpersist()
    selected = {
        rule: weight
        for rule, weight in zip(rules, lasso.coefficients.toArray())
        if weight
    }
    return RuleEnsemble(
        lasso.intercept, tuple(selected), tuple(map(float, selected.values()))
    )


def _extract_rules(node, features: Sequence[str], path: Rule) -> Iterator[Rule]:
    """Yield a rule for each descendant of an MLlib tree node, dropping redundant conditions."""
    if node.numDescendants() == 0:
        return
    feature = features[node.split().featureIndex()]
    threshold = node.split().threshold()
    for above, child in ((False, node.leftChild()), (True, node.rightChild())):
        other_conditions = [
            cond for cond in path if (cond.feature, cond.above) != (feature, above)
        ]
        rule = tuple(sorted([*other_conditions, Condition(feature, above, threshold)]))
        yield rule
        yield from _extract_rules(child, features, rule)


def _to_training_data(
    df: DataFrame, feature_cols: list[Column], label: str
) -> DataFrame:
    return df.select(array_to_vector(F.array(*feature_cols)), label).toDF(
        "features", "label"
    )


def _feature_or_zero(name: str) -> Column:
    return F.nanvl(F.coalesce(F.col(name).cast("double"), F.lit(0.0)), F.lit(0.0))


def _rule_predicate(rule: Rule) -> Column:
    return reduce(and_, map(Condition.column, rule))


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum the terms as a balanced tree, so the expression stays shallow with many rules."""
    half = len(terms) // 2
    return (
        _balanced_sum(terms[:half]) + _balanced_sum(terms[half:]) if half else terms[0]
    )
