"""Queries that apply preprocessing rules, individually or combined to build model-ready tables."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.columns import string_array_literal
from tabwright.functions.naming import build_indicator_names
from tabwright.models.examples import raw_examples
from tabwright.operators import encoding, scaling
from tabwright.operators.flags import add_yes_no_flags, fill_flags
from tabwright.operators.imputation import impute_missing, fit_means, fit_modes
from tabwright.operators.recipes import fit_recipe_by_type
from tabwright.operators.schemas import columns_by_type
from tabwright.operators.summary import summarize
from tabwright.plans import datasets, preparation
from tabwright.queries.rules import create_rule_folder, save_base_rules
from tabwright.queries.tables import (
    CATEGORICAL_COLUMNS,
    CHURNED,
    CORE_FIELDS,
    CORE_NUMERIC_COLUMNS,
    CORE_STRING_COLUMNS,
    ID_COLUMNS,
    KEY,
    RETIRED_FIELDS,
    TARGETS,
    YES_NO_FIELDS,
    load_base_core,
    load_base_month,
    load_next_core,
    load_next_month,
    write_labelled_customers,
    table_path,
)
from tabwright.queries.views import role_view, scaled_view
from tabwright.runtime import create_scratch_folder
from tabwright.sources.csv_lines import LineOrigins, keep_line_origins

# Output schemas for the tables built from field roles.
DELIVERY_INPUT_SCHEMA = """
    customer_key bigint, tenure_months int, monthly_charge double, balance double, support_calls int, data_kb bigint,
    upsell_propensity double, risk_index double, autopay int, paperless int,
    segment_slot int, tariff_slot int, device_model_slot int, pay_method_slot int, promo_code_slot int,
    credit_class_slot int, flg_opted_in int, flg_on_contract int
"""
DELIVERY_SCHEMA = f"{DELIVERY_INPUT_SCHEMA}, churned int, upgraded int"
SNAPSHOT_SCHEMA = """
    customer_key bigint, tenure_months int, monthly_charge double, balance double, support_calls int, data_kb bigint,
    outage_minutes bigint, upsell_propensity double, risk_index double, autopay int, has_video int, paperless int,
    segment_slot int, tariff_slot int, device_model_slot int, pay_method_slot int, promo_code_slot int,
    credit_class_slot int, flg_opted_in int, flg_on_contract int, churned int, upgraded int
"""


def normalize_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the base month's nullable flags and Y/N fields to non-null 0/1 features."""
    flag_columns = ["autopay", "paperless", "has_video"]
    features_df = load_base_month(spark, folder).select(
        KEY, *flag_columns, *YES_NO_FIELDS
    )
    return add_yes_no_flags(fill_flags(features_df, flag_columns), YES_NO_FIELDS)


def impute_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """Impute the next month's categorical columns with the base month's modes, leaving Y/N fields unchanged."""
    modes = fit_modes(
        summarize(load_base_core(spark, folder), categorical=CORE_STRING_COLUMNS)
    )
    return impute_missing(
        load_next_core(spark, folder).select(KEY, *CORE_STRING_COLUMNS),
        modes,
        CATEGORICAL_COLUMNS,
    )


def impute_null_as_category(spark: SparkSession, folder: str) -> DataFrame:
    """Impute the base month's string columns, treating null as its own category where it is the most frequent value."""
    features_df = load_base_core(spark, folder).select(KEY, *CORE_STRING_COLUMNS)
    return impute_missing(
        features_df,
        fit_modes(
            summarize(features_df, categorical=CORE_STRING_COLUMNS),
            null_as_category=True,
        ),
    )


def impute_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Impute the next month's numeric columns with the base month's means, preserving column types."""
    base_df = load_base_month(spark, folder)
    next_df = load_next_month(spark, folder)
    numeric_columns = columns_by_type(next_df, ID_COLUMNS).numeric
    shared_columns = [
        name for name in columns_by_type(base_df).numeric if name in numeric_columns
    ]
    return impute_missing(
        next_df.select(KEY, *numeric_columns),
        fit_means(summarize(base_df, shared_columns)),
    )


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode the next month with the base vocabularies and return each column's active indicator name."""
    vocabularies = summarize(
        load_base_core(spark, folder), categorical=CATEGORICAL_COLUMNS
    ).vocabularies
    encoded_df = encoding.one_hot(
        load_next_core(spark, folder).select(KEY, *CATEGORICAL_COLUMNS), vocabularies
    )
    indicator_names = build_indicator_names(vocabularies)

    def get_active_indicator(column_name: str) -> Column:
        indicators = indicator_names.get(column_name, [])
        return F.get(
            F.expr(string_array_literal(indicators)),
            encoding.active_slot(indicators) - 1,
        ).alias(f"{column_name}_hot")

    return encoded_df.select(
        KEY, *CATEGORICAL_COLUMNS, *map(get_active_indicator, CATEGORICAL_COLUMNS)
    )


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Add standardized copies of the next month's core numeric columns, using scalers fitted on the base month."""
    fitted_scalers = scaling.fit_scalers(
        summarize(load_base_core(spark, folder), CORE_NUMERIC_COLUMNS).moments
    )
    scalers = (
        dict.fromkeys(CORE_NUMERIC_COLUMNS, scaling.Scaler(0.0, None)) | fitted_scalers
    )
    return scaling.standardize(
        load_next_core(spark, folder).select(KEY, *CORE_NUMERIC_COLUMNS), scalers
    )


def _numeric_and_categorical_columns(df: DataFrame) -> list[str]:
    numeric_columns, categorical_columns = columns_by_type(df)
    return [
        name
        for name in df.columns
        if name in numeric_columns or name in categorical_columns
    ]


def fit_transform_all(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and apply imputation, encoding and scaling rules on the base month, selecting columns by type."""
    path = table_path(folder, "customer_features")
    transformed_df, rules, _ = preparation.fit_and_apply_rules(
        spark, path, create_rule_folder(spark).path, ID_COLUMNS
    )
    return scaled_view(
        transformed_df,
        rules,
        _numeric_and_categorical_columns(load_base_month(spark, folder)),
        rules.numeric,
    )


def apply_saved_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the base month's saved rules to the next month, tolerating schema drift."""
    path = table_path(folder, "customer_features_next")
    transformed_df, rules, skipped = preparation.apply_saved_rules(
        spark, path, save_base_rules(spark, folder).path
    )
    scaled_columns = [name for name in rules.numeric if name not in dict(skipped)]
    return scaled_view(
        transformed_df,
        rules,
        _numeric_and_categorical_columns(load_next_month(spark, folder)),
        scaled_columns,
    )


def prepare_without_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Preprocess the training and holdout sets with rules fitted on the training set only."""
    customers_path = write_labelled_customers(spark, folder)
    scratch_folder = create_scratch_folder(spark, "prepared")
    training_df, holdout_df, rules = preparation.prepare_without_leakage(
        spark, customers_path, scratch_folder, KEY, CHURNED, ID_COLUMNS + TARGETS
    )
    combined_df = training_df.withColumn("in_holdout", F.lit(False)).union(
        holdout_df.withColumn("in_holdout", F.lit(True))
    )
    scaled_df = scaled_view(
        combined_df, rules, [KEY, CHURNED, "in_holdout", *rules.numeric], rules.numeric
    )
    return scaled_df.withColumnRenamed(CHURNED, "y_true")


def build_delivery_dataset(
    spark: SparkSession,
    folder: str,
    features_path: str,
    output_folder: str,
    archived: bool,
    as_delivered: LineOrigins = keep_line_origins,
) -> datasets.ModelingDataset:
    return datasets.build_modeling_dataset(
        spark,
        features_path=features_path,
        targets_path=table_path(folder, "customer_targets"),
        roles_path=table_path(folder, "field_roles"),
        output_folder=output_folder,
        key=KEY,
        exclude=RETIRED_FIELDS,
        fields=CORE_FIELDS,
        archived=archived,
        as_delivered=as_delivered,
    )


def training_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full training table from archived CSV lines: key, numeric features, flags, indicators and targets."""
    lines_path = table_path(folder, "feature_csv_lines")
    scratch_folder = create_scratch_folder(spark, "dataset")
    return build_delivery_dataset(
        spark, folder, lines_path, scratch_folder, archived=True
    ).table


def dataset_from_csv_files(
    spark: SparkSession,
    folder: str,
    csv_folder: str,
    as_delivered: LineOrigins = keep_line_origins,
) -> DataFrame:
    """Write the training table from CSV files, targets and field roles; return it with indicators as slot indices."""
    scratch_folder = create_scratch_folder(spark, "dataset")
    training_df, recipe = build_delivery_dataset(
        spark,
        folder,
        csv_folder,
        scratch_folder,
        archived=False,
        as_delivered=as_delivered,
    )
    empty_columns = set(recipe.rules.numeric) - set(recipe.rules.means)
    return role_view(training_df.drop(*empty_columns), recipe.rules, DELIVERY_SCHEMA)


def build_validation_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build the next month's validation table using the base month's field roles and rules."""
    _, validation_df, recipe = datasets.build_validation_dataset(
        spark,
        training_features_path=table_path(folder, "customer_features"),
        validation_features_path=table_path(folder, "customer_features_next"),
        targets_path=table_path(folder, "customer_targets"),
        roles_path=table_path(folder, "field_roles"),
        output_folder=create_scratch_folder(spark, "validation-dataset"),
        key=KEY,
        exclude=RETIRED_FIELDS,
    )
    return role_view(validation_df, recipe.rules, SNAPSHOT_SCHEMA)


def split_features_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's churn label and feature vector, with ordered ``feature_names`` in the column metadata."""
    customers_df = spark.read.parquet(write_labelled_customers(spark, folder))
    recipe = fit_recipe_by_type(customers_df, ID_COLUMNS + TARGETS)
    examples_df = raw_examples(
        customers_df, recipe, {KEY: F.col(KEY), "y_true": F.col(CHURNED)}
    )
    feature_names = [feature.name for feature in recipe.features]
    feature_array = vector_to_array(F.col("features")).alias(
        "features", metadata={"feature_names": feature_names}
    )
    return examples_df.select(
        KEY, "y_true", F.lit(len(feature_names)).alias("feature_count"), feature_array
    )
