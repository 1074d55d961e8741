"""Preconfigured queries over a corpus folder containing ``documents``, ``labels``, ``embeddings``, ``pages`` and
``conversations``. Each query takes a SparkSession and the folder path."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm import chat, packing, quality_rules
from tabwright.llm.embedding_duplicates import CosineSearch, find_similar_vectors
from tabwright.llm.language_model import score_leave_one_out
from tabwright.llm.licences import scan_licences
from tabwright.llm.minhash import MinHash
from tabwright.llm.mixing import MixPlan, MixSettings, plan_mix, round_robin_weights
from tabwright.llm.near_duplicates import find_near_duplicates
from tabwright.llm.quality_classifier import (
    RuleEnsemble,
    fit_rule_ensemble,
    score_quality,
)
from tabwright.llm.urls import classify_urls, create_rule_table
from tabwright.runtime import create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 0
SOURCE_WEIGHTS = (3, 1, 2)
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_tokenizer_path() -> str:
    """Return the URI of the corpus tokenizer in ``TOKENIZER_DIR``. A path without a scheme is treated as local."""
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder if '://' in folder else 'file://' + os.path.abspath(folder)}/{TOKENIZER_FILE}"


def is_held_out() -> Column:
    """Return a predicate for the holdout set: a third of the documents, whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_quality_model(spark: SparkSession, folder: str) -> RuleEnsemble:
    """Fit a rule ensemble on the labelled documents outside the holdout set."""
    labels = (
        read_table(spark, folder, "labels")
        .filter(~is_held_out())
        .select("doc_id", F.col("quality").alias("label"))
    )
    return fit_rule_ensemble(read_table(spark, folder, "documents"), labels)


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a training mix of 1.5 times the corpus size, with at most two epochs per source."""
    return plan_mix(
        docs,
        round_robin_weights(SOURCE_WEIGHTS),
        MixSettings(volume=1.5, most_epochs=2),
    )


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram model trained on all other documents."""
    return score_leave_one_out(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, its predicted label and its holdout flag."""
    scores = score_quality(
        read_table(spark, folder, "documents"), train_quality_model(spark, folder)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs that share at least 85% of their three-word shingles."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), MinHash(shingle_words=3, threshold=0.85)
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed 2048-token sequences, with a checksum instead of its ids."""
    docs = read_table(spark, folder, "documents")
    pieces = packing.tokenize_and_split(docs, get_tokenizer_path(), END_OF_DOCUMENT_ID)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), docs.count()
    )


def declared_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences declared in each document."""
    return scan_licences(read_table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, failure bits, and base and standard policy results from a persisted ledger."""
    ledger_folder = create_scratch_folder(spark, "ledger")
    quality_rules.write_ledger(
        quality_rules.build_ledger(read_table(spark, folder, "documents")),
        ledger_folder,
    )
    policy_results = quality_rules.apply_policy(
        quality_rules.read_ledger(spark, ledger_folder)
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = (~quality_rules.BASE_POLICY.keeps()).alias("base_failed")
    return policy_results.select(
        "doc_id", *metric_cols, base_failed, "kept", "failure_bits", "policy"
    )


def mix_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_training_mix(read_table(spark, folder, "documents")).usage()


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the formatted output.

    Each hash must cover a whole conversation in order. Only multi-segment conversations need to be reassembled,
    which happens after formatting.
    """
    loss_text = chat.extract_loss_text(F.col("formatted"), F.col("loss_spans"))
    segments = chat.format_conversations(turns).withColumn("trained", loss_text)
    text_cols = ("formatted", "trained")
    multi_segment_df = (
        segments.filter("n_segments > 1")
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("segment", *text_cols))).alias(
                "segments"
            )
        )
        .select(
            "conv_id", *[F.array_join(f"segments.{name}", "") for name in text_cols]
        )
    )
    conversations = (
        segments.filter("n_segments = 1")
        .select("conv_id", *text_cols)
        .union(multi_segment_df)
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return conversations.withColumn(
        "turns", chat.parse_turns(F.col("formatted"))
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def similar_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's links and group, linking pairs with a cosine similarity of at least 0.9."""
    return find_similar_vectors(
        read_table(spark, folder, "embeddings"), CosineSearch(threshold=0.9)
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching rule."""
    return classify_urls(
        read_table(spark, folder, "pages"), create_rule_table(spark, URL_RULES)
    )
