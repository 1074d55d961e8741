"""Rule-based quality filtering, with per-document results stored in a ledger table.

Texts are scanned once to compute their metrics and a bitmask of failed rules. Filtering is a separate, cheap step on
the stored bitmasks, so new policies and ablation studies never need to rescan the texts.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.measures import measure_documents
from tabwright.sources import files

# Failure predicate for each rule. A rule's position determines its bit in stored ledgers, so only append new rules.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "few_real_words": "100 * n_lettered_words < 60 * n_words",
    "shouting": "100 * n_capitals > 60 * n_letters",
    "some_symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "one_word_dominates": "n_top_word >= 10 AND 100 * n_top_word > 25 * n_words",
    "many_digits": "100 * n_digits > 25 * word_chars",
    "unpunctuated": "n_words >= 50 AND n_stops + n_exclamations = 0",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


def rule_bitmask(rules: Iterable[str]) -> int:
    return sum(RULE_BITS[name] for name in set(rules))


@dataclass(frozen=True)
class Policy:
    """Rejects documents that fail any ``hard`` rule or exceed the ``tolerated`` number of ``soft`` rule failures."""

    version: str
    hard: frozenset[str]
    soft: frozenset[str] = frozenset()
    tolerated: int = 0

    def __post_init__(self):
        if unknown_rules := (self.hard | self.soft) - RULES.keys():
            raise ValueError(
                f"policy {self.version} names unknown rules: {sorted(unknown_rules)}"
            )

    def keeps(self) -> Column:
        """Return a predicate that is true for ledger rows that pass this policy."""
        failure_bits = F.col("failure_bits")
        soft_failures = F.bit_count(failure_bits.bitwiseAND(rule_bitmask(self.soft)))
        return (failure_bits.bitwiseAND(rule_bitmask(self.hard)) == 0) & (
            soft_failures <= self.tolerated
        )

    def without(self, rule: str) -> "Policy":
        return replace(
            self,
            version=f"{self.version} without {rule}",
            hard=self.hard - {rule},
            soft=self.soft - {rule},
        )


BASE_POLICY = Policy("base-1", frozenset({"too_few_words", "repeated_passages"}))
JUNK_RULES = BASE_POLICY.hard | {"many_symbols", "few_real_words", "shouting"}
STANDARD_POLICY = Policy(
    "standard-1", JUNK_RULES, soft=frozenset(RULES) - JUNK_RULES, tolerated=1
)
STRICT_POLICY = Policy("strict-1", frozenset(RULES))


def build_ledger(
    docs: DataFrame, passthrough_cols: Sequence[str | Column] = ("doc_id",)
) -> DataFrame:
    """Return ``passthrough_cols``, the ``measure_documents`` counts and ``failure_bits`` per row, without a shuffle.

    Texts are never truncated. Null or blank texts have no words and fail only ``too_few_words``. A ratio exactly at
    its threshold passes. Duplicate rows and rows with null ids each produce an output row. Other columns are ignored,
    and empty input produces an empty ledger.
    """
    bit_exprs = [
        F.when(F.expr(predicate), RULE_BITS[name]).otherwise(0).cast("long")
        for name, predicate in RULES.items()
    ]
    return measure_documents(docs, *passthrough_cols).withColumn(
        "failure_bits", reduce(lambda a, b: a.bitwiseOR(b), bit_exprs)
    )


def write_ledger(ledger: DataFrame, path: str) -> None:
    """Write a ledger and the rule definitions for its bitmask to a new directory."""
    ledger.write.parquet(f"{path}/rows")
    files.write_json(ledger.sparkSession, f"{path}/rules.json", RULES)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored ledger. Raise if it was built with different rules, since policies would misinterpret its bits."""
    if list(files.read_json(spark, f"{path}/rules.json").items()) != list(
        RULES.items()
    ):
        raise files.CorruptFileError(f"the ledger in {path} was built with other rules")
    return spark.read.parquet(f"{path}/rows")


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add a ``kept`` flag and a ``policy`` column containing the policy version."""
    return ledger.withColumns({"kept": policy.keeps(), "policy": F.lit(policy.version)})


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return the rows that pass the policy, preserving all columns regardless of name."""
    return (
        build_ledger(docs, [F.struct("*").alias("row")])
        .filter(policy.keeps())
        .select("row.*")
    )


def _aggregate_failure_patterns(
    ledger: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count documents and words for each observed combination of rule failures."""
    return ledger.groupBy(*group_cols, "failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy = STANDARD_POLICY, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the effect of removing each rule from the policy, overall or per group.

    ``failing`` counts the documents that fail the rule. ``regained`` and ``regained_words`` count the additional
    documents and words that would be kept without it. ``always_with`` and ``ever_with`` are the bitwise AND and OR of
    the failing documents' bitmasks, or null if no document fails.
    """
    rule_effects = [
        F.struct(
            F.lit(name).alias("rule"),
            (F.col("failure_bits").bitwiseAND(bit) != 0).alias("fails"),
            (policy.without(name).keeps() & ~policy.keeps()).alias("decides"),
        )
        for name, bit in RULE_BITS.items()
    ]
    return (
        _aggregate_failure_patterns(ledger, group_cols)
        .select("*", F.inline(F.array(*rule_effects)))
        .groupBy(*group_cols, "rule")
        .agg(
            F.expr("sum(if(fails, documents, 0)) AS failing"),
            F.expr("sum(if(decides, documents, 0)) AS regained"),
            F.expr("sum(if(decides, words, 0)) AS regained_words"),
            F.expr("bit_and(if(fails, failure_bits, null)) AS always_with"),
            F.expr("bit_or(if(fails, failure_bits, null)) AS ever_with"),
        )
    )


def compare_policies(
    ledger: DataFrame,
    old_policy: Policy,
    new_policy: Policy,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count documents and words by ``kept_before`` and ``kept_after`` to show the impact of a policy change."""
    kept_flags = [
        old_policy.keeps().alias("kept_before"),
        new_policy.keeps().alias("kept_after"),
    ]
    totals = [F.sum(name).alias(name) for name in ("documents", "words")]
    return (
        _aggregate_failure_patterns(ledger, group_cols)
        .groupBy(*group_cols, *kept_flags)
        .agg(*totals)
    )
