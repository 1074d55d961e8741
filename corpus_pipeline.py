"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Every stage except the last
returns unmodified rows and preserves the input schema, including any extra columns. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tabwright.llm import queries
from tabwright.llm.minhash import MinHash
from tabwright.llm.near_duplicates import drop_near_duplicates
from tabwright.llm.packing import pack_documents
from tabwright.llm.quality_classifier import filter_by_quality_score
from tabwright.llm.quality_rules import filter_by_policy
from tabwright.llm.workspace import materialize, workspace


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose full text fails the default quality policy, including those with null or empty text."""
    return filter_by_policy(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a quality score below 0.5. Null text is scored as an empty string.

    The classifier is trained on the raw corpus because the quality rules leave very few negative examples in ``docs``.
    """
    return filter_by_quality_score(docs, queries.train_quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Rows with no id or no words are not clustered."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the training mix, emitting each at most twice.

    Documents with no words are dropped. A null source is treated as a separate source.
    """
    return queries.plan_training_mix(docs).whole_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks and assign each chunk a position in a packed sequence.

    Null text yields only the end-of-document token.
    """
    return pack_documents(
        docs, queries.get_tokenizer_path(), queries.END_OF_DOCUMENT_ID
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each as Parquet on shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    with workspace(spark, "corpus") as materializer:
        for _, stage in STAGES[:-1]:
            docs = materializer(stage(spark, docs, sf_dir))
        name, last_stage = STAGES[-1]
        return materialize(last_stage(spark, docs, sf_dir), name)
