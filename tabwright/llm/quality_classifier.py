"""An interpretable quality classifier based on a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Shallow trees trained on text features generate candidate rules, one per path from a root. L1-regularized logistic
regression selects and weights a small subset of them, which is compiled into a single column expression.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.columns import quote_identifier
from tabwright.functions.draws import DEFAULT_SEED, draw
from tabwright.llm.measures import measure_documents
from tabwright.llm.workspace import workspace
from tabwright.sources import files

# Each feature is a (numerator, denominator) ratio of counts, and is 0 when the denominator is 0.
FEATURE_RATIOS = {
    "length": ("n_words", "1"),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "lettered_word_share": ("n_lettered_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "digit_share": ("n_digits", "word_chars"),
}
SPLIT_CANDIDATES = 128
BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class Condition(NamedTuple):
    statistic: str
    comparison: str
    bound: float


Rule = tuple[Condition, ...]


def _rule_indicator_sql(rule: Rule) -> str:
    """Return SQL for a rule's 0/1 indicator. Hundreds of rules are much faster to build as SQL than as Columns."""
    conditions = (
        f"{quote_identifier(name)} {'>' if op == '>' else '<='} {float(threshold)}D"
        for name, op, threshold in rule
    )
    return f"double({' AND '.join(conditions)})"


@dataclass(frozen=True)
class EnsembleSettings:
    """Training settings. ``most_examples`` caps the training set size; a higher ``penalty`` selects fewer rules."""

    most_examples: int = 20_000
    trees: int = 24
    depth: int = 3
    penalty: float = 0.002
    iterations: int = 60
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as the intercept plus the weights of all rules that a text matches."""

    intercept: float
    rules: tuple[Rule, ...] = ()
    weights: tuple[float, ...] = ()

    def score(self) -> Column:
        """Return the probability of good quality as an expression over the ``extract_features`` columns."""
        terms = "".join(
            f" + {float(weight)}D * {_rule_indicator_sql(rule)}"
            for rule, weight in zip(self.rules, self.weights)
        )
        return F.expr(f"1 / (1 + exp(-({float(self.intercept)}D{terms})))")

    def describe(self) -> list[str]:
        """Return one line per rule, sorted by descending absolute weight."""
        ranked = sorted(zip(self.weights, self.rules), key=lambda entry: -abs(entry[0]))
        return [
            f"{weight:+.3f} if "
            + " and ".join("{} {} {:.4g}".format(*condition) for condition in rule)
            for weight, rule in ranked
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RuleEnsemble":
        payload = files.read_json(spark, path)
        rules = tuple(
            tuple(Condition(*condition) for condition in rule)
            for rule in payload["rules"]
        )
        return cls(payload["intercept"], rules, tuple(payload["weights"]))


def extract_features(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    """Compute ``FEATURE_RATIOS`` over each row's full ``text``, keeping ``passthrough_col`` as ``carried``."""
    ratio_exprs = [
        f"{numerator} / greatest({denominator}, 1) AS {name}"
        for name, (numerator, denominator) in FEATURE_RATIOS.items()
    ]
    return measure_documents(docs, passthrough_col.alias("carried")).selectExpr(
        "carried", *ratio_exprs
    )


def extract_tree_rules(debug_string: str) -> Iterator[Rule]:
    """Yield a rule for each non-root node in an MLlib forest's debug string.

    Each rule keeps only the tightest threshold for each feature and comparison operator.
    """
    feature_names, path = list(FEATURE_RATIOS), []
    for indent, feature_index, op, threshold in BRANCH_PATTERN.findall(debug_string):
        path = [branch for branch in path if branch[0] < len(indent)]
        path.append(
            (
                len(indent),
                Condition(feature_names[int(feature_index)], op, float(threshold)),
            )
        )
        tightest_conditions = {
            (condition.statistic, condition.comparison): condition
            for _, condition in path
        }
        yield tuple(sorted(tightest_conditions.values()))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, settings: EnsembleSettings
) -> DataFrame:
    """Return features and ``label`` for a seeded sample. Ids are sampled first to avoid featurizing other texts."""
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .select("doc_id", F.col("label").cast("double"))
        .orderBy(draw("doc_id", "quality examples", settings.seed), "label")
        .limit(settings.most_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = extract_features(labelled_docs, F.col("label")).withColumnRenamed(
        "carried", "label"
    )
    # Reapply the limit in case duplicate ids fan out the join. Sorting makes row order independent of partitioning.
    return examples.orderBy(F.xxhash64(*examples.columns)).limit(settings.most_examples)


def fit_rule_ensemble(
    docs: DataFrame, labels: DataFrame, settings: EnsembleSettings = EnsembleSettings()
) -> RuleEnsemble:
    """Fit a rule ensemble on the ``text`` of ``docs`` and on ``labels`` (``doc_id``, ``label``; 1 is good, 0 is bad).

    Null, invalid and unmatched labels are ignored; duplicate rows count as separate examples. If either class is
    missing, the model has no rules and always predicts the smoothed positive rate (0.5 when there are no examples).
    """
    with workspace(docs.sparkSession, "quality-examples") as store:
        examples = store(_sample_training_examples(docs, labels, settings)).coalesce(1)
        num_positive, num_negative = examples.agg(
            F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
        ).first()
        prior = RuleEnsemble(math.log((num_positive + 1) / (num_negative + 1)))
        if not num_positive or not num_negative:
            return prior

        forest = RandomForestClassifier(
            numTrees=settings.trees,
            maxDepth=settings.depth,
            maxBins=SPLIT_CANDIDATES,
            seed=settings.seed,
        ).fit(
            examples.select(
                "label", array_to_vector(F.array(*FEATURE_RATIOS)).alias("features")
            )
        )
        rules = sorted(set(extract_tree_rules(forest.toDebugString)))
        if not rules:
            return prior

        # Aggregate examples with the same label and matching rules into one weighted row. Materialize the result so
        # that the solver's many small jobs do not each include every rule in their query plan.
        indicators = examples.groupBy(
            "label",
            F.expr(f"array({', '.join(map(_rule_indicator_sql, rules))}) AS features"),
        ).count()
        indicators = (
            store(indicators)
            .coalesce(1)
            .withColumn("features", array_to_vector("features"))
        )
        # Disable standardization so that low-support rules are penalized the most.
        model = LogisticRegression(
            weightCol="count",
            regParam=settings.penalty,
            elasticNetParam=1.0,
            standardization=False,
            maxIter=settings.iterations,
        ).fit(indicators)
    weights = {
        rule: weight
        for rule, weight in zip(rules, model.coefficients.toArray().tolist())
        if weight
    }
    return RuleEnsemble(model.intercept, tuple(weights), tuple(weights.values()))


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row. Scoring uses only the text and needs no shuffle.

    Texts are never truncated. Null or blank texts are scored with all features set to 0. Duplicate rows and rows with
    null ids each produce an output row. Other columns are ignored, and empty input produces no rows.
    """
    return extract_features(docs, F.col("doc_id")).select(
        F.col("carried").alias("doc_id"), model.score().alias("score")
    )


def filter_by_quality_score(
    docs: DataFrame, model: RuleEnsemble, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving all columns regardless of name."""
    return (
        extract_features(docs, F.struct("*"))
        .filter(model.score() >= min_score)
        .select("carried.*")
    )
