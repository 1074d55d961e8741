"""Customer sampling, train/holdout split and class balance queries."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators import balance, sampling, splits
from tabwright.operators.ordering import deduplicate_by_key
from tabwright.operators.targets import build_ground_truth
from tabwright.queries.tables import (
    CHURNED,
    KEY,
    TARGETS,
    load_base_core,
    load_churn_labels,
    load_labelled_customers,
    load_next_core,
    load_targets,
)
from tabwright.runtime import materialize

# Sizes of a full training sample and of a trial sample.
SAMPLE_SIZES = (1_000_000, 1_000)

# Number of customers per class for a quick trial run of the training job.
TRIAL_CLASS_SIZES = {1: 20, 0: 40}


def sample_to_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seeded samples of approximately 1,000,000 and 1,000 customers."""
    features_df = load_base_core(spark, data_dir)
    customer_count = features_df.select(KEY).distinct().count()

    def sample_customers(size: int) -> DataFrame:
        sampled_df = deduplicate_by_key(
            sampling.sample_to_size(features_df, KEY, size, key_count=customer_count),
            KEY,
        )
        return sampled_df.select(F.lit(size).cast("long").alias("wanted_rows"), "*")

    return reduce(DataFrame.union, map(sample_customers, SAMPLE_SIZES))


def sample_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample 20 churned and 40 non-churned customers."""
    sampled_df = sampling.sample_per_class(
        load_churn_labels(spark, data_dir), KEY, "y_true", TRIAL_CLASS_SIZES
    )
    return sampled_df.select("y_true", "draw_no", KEY)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to the training or holdout set, holding out exactly 10% of each class."""
    customers_df = materialize(load_labelled_customers(spark, data_dir), "customers")
    training_df, holdout_df = splits.stratified_split(customers_df, KEY, CHURNED)
    select_exprs = [KEY, f"{CHURNED} AS y_true"]
    return training_df.selectExpr(*select_exprs, "false AS in_holdout").union(
        holdout_df.selectExpr(*select_exprs, "true")
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of three folds with equal size and class distribution."""
    labels_df = materialize(load_churn_labels(spark, data_dir), "classes")
    return labels_df.withColumn(
        "fold", splits.stratified_fold(labels_df, KEY, "y_true")
    )


def approx_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out approximately 10% of each class, keeping each customer in the same split in both monthly snapshots."""
    targets_df = load_targets(spark, data_dir)
    base_df, next_df = (
        build_ground_truth(features_df, targets_df, KEY, CHURNED).select(
            F.lit(name).alias("snapshot_name"), "*"
        )
        for name, features_df in (
            ("base", load_base_core(spark, data_dir)),
            ("next", load_next_core(spark, data_dir)),
        )
    )
    return base_df.union(next_df).withColumn("in_holdout", splits.stable_holdout(KEY))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive count, negative count and imbalance ratio for both targets."""
    return balance.class_balance(
        load_labelled_customers(spark, data_dir, [KEY]), TARGETS
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each customer so that the churned and non-churned classes have equal total weight."""
    labels_df = load_churn_labels(spark, data_dir)
    return labels_df.withColumn(
        "weight",
        balance.class_weight("y_true", balance.positive_weight(labels_df, "y_true")),
    )
