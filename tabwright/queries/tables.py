"""Schemas, shared column definitions and common loaders for the provider's tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tabwright.functions.columns import is_numeric, is_string
from tabwright.operators.ordering import deduplicate_by_key
from tabwright.operators.targets import build_ground_truth, with_labels
from tabwright.runtime import create_scratch_folder

KEY = "customer_key"
NODE = "node"
CHURNED = "churned"
UPGRADED = "upgraded"
TARGETS = (CHURNED, UPGRADED)

# The key and the network node identify customers and are never model inputs.
ID_COLUMNS = (KEY, NODE)

# Third-party scores that are no longer purchased.
RETIRED_FIELDS = ("legacy_score",)

# The fields shared by the snapshots, CSV deliveries and JSON scoring records, in column order.
CORE_FIELDS = StructType(
    [
        StructField("customer_key", LongType()),
        StructField("node", StringType()),
        StructField("segment", StringType()),
        StructField("tariff", StringType()),
        StructField("device_model", StringType()),
        StructField("pay_method", StringType()),
        StructField("promo_code", StringType()),
        StructField("credit_class", IntegerType()),
        StructField("autopay", IntegerType()),
        StructField("paperless", IntegerType()),
        StructField("opted_in", StringType()),
        StructField("on_contract", StringType()),
        StructField("tenure_months", IntegerType()),
        StructField("support_calls", IntegerType()),
        StructField("data_kb", LongType()),
        StructField("monthly_charge", DoubleType()),
        StructField("balance", DoubleType()),
        StructField("upsell_propensity", DoubleType()),
        StructField("risk_index", DoubleType()),
        StructField("legacy_score", DoubleType()),
        StructField("licenc_count", IntegerType()),
    ]
)
CORE_NUMERIC_COLUMNS = [
    field.name
    for field in CORE_FIELDS
    if is_numeric(field.dataType) and field.name not in ID_COLUMNS
]
CORE_STRING_COLUMNS = [
    field.name
    for field in CORE_FIELDS
    if is_string(field.dataType) and field.name not in ID_COLUMNS
]

# Categorical columns (strings or numeric codes) and Y/N flag columns.
CATEGORICAL_COLUMNS = [
    "segment",
    "tariff",
    "device_model",
    "pay_method",
    "promo_code",
    "credit_class",
]
YES_NO_FIELDS = ["opted_in", "on_contract"]

# Tables with a fixed schema. The feature tables gain and lose columns, so their schemas are read from their files.
TABLE_SCHEMAS = {
    "customer_targets": "customer_key bigint, churned int, upgraded int, index_level_0 bigint",
    "field_roles": "line_no bigint, field_nm string, field_type string",
    "feature_csv_lines": "file_name string, line_no bigint, delivered_at timestamp_ntz, line_text string",
    "scoring_records": "record_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz, vals string",
    "model_scores": "customer_key bigint, model_name string, scored_at timestamp_ntz, score double, y_pred int",
    "lookup_requests": "request_id bigint, requested_at timestamp_ntz, customer_key bigint",
    "account_activity": """
        activity_id bigint, customer_key bigint, occurred_at timestamp_ntz, posted_at timestamp_ntz,
        activity_type string, channel string, reason_code string, terminal_code string,
        amount decimal(12,2), duration_s int, agent_note string
    """,
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    reader = (
        spark.read.schema(TABLE_SCHEMAS[table_name])
        if table_name in TABLE_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_path(data_dir, table_name))


def register_tables(spark: SparkSession, data_dir: str, *table_names: str) -> None:
    """Register each table as a temporary view of the same name."""
    for table_name in table_names:
        table(spark, data_dir, table_name).createOrReplaceTempView(table_name)


def load_base_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot used to fit rules and models. Rows with the same key are exact duplicates."""
    return table(spark, data_dir, "customer_features")


def load_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the next month's snapshot, which has data and schema drift relative to the base month."""
    return table(spark, data_dir, "customer_features_next")


def load_base_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the core fields of the base month's snapshot."""
    return spark.read.schema(CORE_FIELDS).parquet(
        table_path(data_dir, "customer_features")
    )


def load_next_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the core fields of the next month's snapshot."""
    return spark.read.schema(CORE_FIELDS).parquet(
        table_path(data_dir, "customer_features_next")
    )


def load_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "customer_targets")


def load_churn_labels(
    spark: SparkSession, data_dir: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per base-month customer, with ``y_true`` set to 1 for churned customers."""
    return build_ground_truth(
        load_base_core(spark, data_dir),
        load_targets(spark, data_dir),
        KEY,
        CHURNED,
        passthrough_cols,
    )


def load_labelled_customers(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Return one row per base-month customer, with the given columns and both binary targets."""
    customers_df = deduplicate_by_key(
        load_base_month(spark, data_dir).select(*columns), KEY
    )
    return with_labels(customers_df, load_targets(spark, data_dir), KEY, TARGETS)


def write_labelled_customers(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ("*",)
) -> str:
    """Write ``load_labelled_customers`` output as a training table for model jobs to reuse, and return its path."""
    path = f"{create_scratch_folder(spark, 'customers')}/labelled"
    load_labelled_customers(spark, data_dir, columns).write.parquet(path)
    return path
