"""Mix data sources to target weights using only native Spark expressions. Tokens are words in this module.

1. Concatenate each source's documents in a seeded random order and split them into fixed-length blocks.
2. For each output shard, sample the number of slots per source. The counts are multinomial, conditioned on the source
   totals, so shards vary as if sampled independently while the overall mix meets its targets exactly.
3. Number each source's slots across shards and map them to block numbers with a pseudorandom permutation that changes
   every epoch. Within an epoch, blocks are sampled without replacement.
4. Join slots to blocks on the block number.

Planning shuffles only ids and counts. All randomness comes from seeded hashes, so retries and reruns are deterministic.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.columns import with_non_inlined_column
from tabwright.functions.draws import DEFAULT_SEED
from tabwright.llm.words import WORD_PATTERN
from tabwright.llm.workspace import materialize, workspace
from tabwright.operators.ordering import with_running_totals
from tabwright.operators.skew import lookup_join
from tabwright.runtime import get_shuffle_partitions

SHUFFLE_ROUNDS = 32
DRAWS_PER_ROW = 4096
DOCUMENT_COLUMNS = ("source_key", "first_token", "doc_id", "text_hash")


@dataclass(frozen=True)
class MixSettings:
    """The mix targets ``volume`` times the corpus token count, with each source capped at ``most_epochs`` epochs."""

    volume: float = 1.0
    most_epochs: float = 2.0
    block_tokens: int = 1024
    shard_blocks: int = 1024
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if (
            self.volume < 0
            or self.most_epochs < 0
            or self.block_tokens < 1
            or self.shard_blocks < 1
        ):
            raise ValueError(
                f"volumes cannot be negative, and blocks and shards cannot be empty: {self}"
            )


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Return an expression that looks up each source's weight by name."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(float(default)))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    return F.get(
        F.array(*[F.lit(float(weight)) for weight in weights]),
        F.col("source_rank") % len(weights),
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``size`` - 1. Works for any size.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012): each round pairs up the indices by reflection,
    and a hash of each pair determines whether to swap it.
    """

    def swap_or_not(current: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - current, size)
        return F.when(
            F.xxhash64(key, round_number, F.greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _document_key_columns() -> list[Column]:
    """Return a document's composite key. ``source_key`` is never null and sorts like ``source`` with nulls last."""
    source_key = F.coalesce(F.concat(F.lit("+"), F.col("source")), F.lit("-"))
    return [
        source_key.alias("source_key"),
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _with_running_total(
    df: DataFrame, value_col: str, order_col: str, low: int, high: int
) -> DataFrame:
    """Add ``so_far``, the running total of ``value_col`` per source, ordered by ``order_col``.

    Range bucketing spreads large sources across tasks, so ``order_col`` should be uniformly distributed.
    """
    range_id = F.width_bucket(
        order_col,
        F.lit(float(low)),
        F.lit(float(high)),
        4 * get_shuffle_partitions(df.sparkSession),
    )
    return with_running_totals(
        df,
        {"so_far": F.col(value_col)},
        order_col,
        ["source_key"],
        range_number=range_id,
    )


def _plan_sources(
    doc_sizes: DataFrame, weight: Column, settings: MixSettings
) -> DataFrame:
    """Return one row per source with its token target and slot ``quota``. The global windows scan only these rows.

    Targets are ``min(cap, level * weight)`` (water-filling). Sources reach their caps in ``cap / weight`` order.
    Capping a prefix of that order and splitting the remainder by weight gives a candidate level; the maximum is used.
    """
    global_window = Window.partitionBy()
    name_window = Window.orderBy("source_key")
    cap_ratio_window = Window.orderBy(F.try_divide("cap", "weight"), "source_key")
    capped_tokens = F.sum("cap").over(cap_ratio_window) - F.col("cap")
    uncapped_weight = F.sum("weight").over(
        Window.orderBy(F.try_divide("cap", "weight").desc(), F.desc("source_key"))
    )
    token_budget = settings.volume * F.sum("source_size").over(global_window)
    block_size = settings.block_tokens
    slots_needed = F.expr(
        f"tokens div source_size * blocks + ceil(tokens % source_size / {block_size})"
    )
    return (
        doc_sizes.groupBy("source_key", "source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_rank", F.row_number().over(name_window) - 1)
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn(
            "cap",
            F.when(
                F.col("weight") > 0, F.col("source_size") * float(settings.most_epochs)
            ).otherwise(0),
        )
        .withColumn(
            "level", F.try_divide(token_budget - capped_tokens, uncapped_weight)
        )
        .withColumn(
            "target",
            F.least("cap", F.col("weight") * F.max("level").over(global_window)),
        )
        .withColumn("tokens", F.least(F.round("target").cast("long"), F.floor("cap")))
        .withColumn("blocks", F.ceil(F.col("source_size") / block_size))
        .withColumn("quota", F.when(F.col("tokens") > 0, slots_needed).otherwise(0))
        .withColumn("first_draw", F.sum("quota").over(name_window) - F.col("quota"))
        .drop("source_rank", "cap", "level")
    )


def _with_token_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``first_token``, each document's token offset within its source."""
    with_sort_key = doc_sizes.drop("source").withColumn(
        "order", F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    )
    with_totals = _with_running_total(with_sort_key, "size", "order", -(2**63), 2**63)
    return with_totals.withColumn(
        "first_token", F.col("so_far") - F.col("size")
    ).select(*DOCUMENT_COLUMNS, "size")


def _sample_shard_slots(
    sources: DataFrame, num_slots: int, settings: MixSettings
) -> DataFrame:
    """Return the ``count`` and ``positions`` of the slots assigned to each source in each ``shard``."""
    draw_ranges = sources.filter("quota > 0").select(
        "source_key",
        F.expr("first_draw + quota - 1 AS last"),
        F.expr(
            f"explode(sequence(first_draw, first_draw + quota - 1, {DRAWS_PER_ROW})) AS first"
        ),
    )
    draws = draw_ranges.repartition(
        get_shuffle_partitions(sources.sparkSession), "first"
    ).select(
        "source_key",
        F.expr(
            f"explode(sequence(first, least(first + {DRAWS_PER_ROW - 1}, last))) AS draw"
        ),
    )
    return (
        draws.withColumn(
            "slot",
            permute_index(
                F.col("draw"), F.lit(max(num_slots, 1)), F.lit(settings.seed)
            ),
        )
        .groupBy("source_key", F.expr(f"slot div {settings.shard_blocks} AS shard"))
        .agg(
            F.count("*").alias("count"),
            F.sort_array(F.collect_list(F.col("slot") % settings.shard_blocks)).alias(
                "positions"
            ),
        )
    )


def _assign_blocks_to_slots(
    shards: DataFrame, sources: DataFrame, num_slots: int, settings: MixSettings
) -> DataFrame:
    """Assign each slot a ``block`` and the number of tokens to read from it (``length``)."""
    with_totals = _with_running_total(
        shards, "count", "shard", 0, num_slots // settings.shard_blocks + 1
    )
    block_size = settings.block_tokens
    num_full_blocks = F.expr(f"source_size div {settings.block_tokens}")
    permuted_block = permute_index(F.col("step"), num_full_blocks, F.col("epoch_key"))
    return (
        lookup_join(
            with_totals,
            sources.select("source_key", "source_size", "tokens", "blocks"),
            "source_key",
        )
        .select("*", F.posexplode("positions").alias("nth", "position"))
        .withColumn("index", F.expr("so_far - count + nth"))
        .withColumns(
            {"epoch": F.expr("index div blocks"), "step": F.expr("index % blocks")}
        )
        .withColumn(
            "epoch_key", F.xxhash64(F.lit(settings.seed), "source_key", "epoch")
        )
        .select(
            "shard",
            "position",
            "source_key",
            "epoch",
            F.when(F.col("step") < num_full_blocks, permuted_block)
            .otherwise(F.col("step"))
            .alias("block"),
            F.expr(
                f"least({block_size}, least(source_size, tokens - epoch * source_size) - step * {block_size}) AS length"
            ),
        )
    )


@dataclass(frozen=True)
class MixPlan:
    """A mix plan stored as three materialized tables: ``sources``, the document ``layout`` and ``slots``.

    A source can have two partial blocks: its last block, which ends every epoch, and the one truncated at its target.
    """

    sources: DataFrame
    layout: DataFrame
    slots: DataFrame
    settings: MixSettings

    def _spans(self) -> DataFrame:
        block_size = self.settings.block_tokens
        spanned_blocks = F.expr(
            f"explode(sequence(first_token div {block_size}, (first_token + size - 1) div {block_size}))"
        )
        return (
            self.layout.filter("size > 0")
            .withColumn("block", spanned_blocks)
            .join(self.slots, ["source_key", "block"])
            .withColumn(
                "start", F.expr(f"greatest(block * {block_size} - first_token, 0)")
            )
            .withColumn("offset", F.expr(f"first_token + start - block * {block_size}"))
            .withColumn("length", F.expr("least(size - start, length - offset)"))
            .filter("length > 0")
        )

    def spans(self) -> DataFrame:
        """Return each slot's spans: ``length`` words of ``doc_id`` from word ``start``, at ``offset`` in the block."""
        return self._spans().select(
            "shard", "position", "offset", "doc_id", "start", "length", "epoch"
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Build the mix from the planned ``docs``: ``shard``, ``position``, ``source`` and ``words`` for each slot.

        Each text is tokenized once, however many slots it fills. No aggregation group exceeds one block of words.
        """
        doc_key = F.struct("source_key", "doc_id", "text_hash").alias("identity")
        span_list = F.collect_list(
            F.struct("shard", "position", "offset", "start", "length")
        ).alias("cuts")
        doc_spans = (
            self._spans()
            .groupBy(*DOCUMENT_COLUMNS)
            .agg(span_list)
            .select(doc_key, "cuts")
        )
        texts = docs.select(
            F.struct(*_document_key_columns()).alias("identity"), "source", "text"
        ).dropDuplicates(["identity"])
        words = F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)

        def with_span_words(span: Column) -> Column:
            return span.withField(
                "words",
                F.slice(
                    "words", span["start"].cast("int") + 1, span["length"].cast("int")
                ),
            )

        return (
            with_non_inlined_column(texts.join(doc_spans, "identity"), "words", words)
            .select("source", F.inline(F.transform("cuts", with_span_words)))
            .groupBy("shard", "position", "source")
            .agg(
                F.flatten(
                    F.sort_array(F.collect_list(F.struct("offset", "words")))["words"]
                ).alias("words")
            )
        )

    def usage(self) -> DataFrame:
        """Return each document's ``size``, words sampled (``taken``), ``source``, ``source_size`` and ``target``."""
        span_usage = self._spans().select(
            *DOCUMENT_COLUMNS, "size", F.col("length").alias("taken")
        )
        totals = span_usage.union(
            self.layout.filter("size > 0").withColumn("taken", F.lit(0))
        )
        totals = totals.groupBy(*DOCUMENT_COLUMNS, "size").agg(
            F.sum("taken").alias("taken")
        )
        totals = totals.union(
            self.layout.filter("size = 0").withColumn("taken", F.lit(0))
        )
        with_source = lookup_join(totals, self.sources, "source_key")
        return with_source.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return each of the planned ``docs`` once for every time its middle word is sampled, preserving all columns.

        Texts are not split, so sources meet their targets in expectation rather than exactly. Copies are divided
        evenly among duplicate rows, rounded to the nearest integer.
        """
        doc_key = F.struct("source_key", "doc_id", "text_hash").alias("identity")
        midpoint_spans = self._spans().filter(
            "size div 2 BETWEEN start AND start + length - 1"
        )
        flags = midpoint_spans.select(doc_key, F.lit(True).alias("taken")).union(
            self.layout.select(doc_key, F.lit(False))
        )
        copy_counts = flags.groupBy("identity").agg(
            F.expr("int(round(count_if(taken) / count_if(NOT taken))) AS copies")
        )
        copy_counts = materialize(copy_counts.filter("copies > 0"), "mix-copies")
        keyed_docs = docs.select(
            F.struct(*_document_key_columns()).alias("identity"),
            F.struct("*").alias("row"),
        )
        return (
            keyed_docs.join(copy_counts, "identity")
            .select("row", F.expr("explode(sequence(1, copies))"))
            .select("row.*")
        )


def plan_mix(
    docs: DataFrame, weight: Column, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a mix of ``docs`` (``doc_id``, ``text``, ``source``).

    ``weight`` is an expression over ``source``, ``source_rank`` and ``source_size``, such as ``weights_by_source`` or
    ``pow(source_size, 0.7)``. Null and negative weights are treated as 0. Any allocation above a source's cap is
    redistributed to the other sources by weight. A null source is treated as a separate source. Null or blank texts
    have size 0 and are never sampled; long texts span multiple blocks. Duplicate rows and rows with null ids are
    treated as regular documents. Other columns are ignored, and empty input produces an empty mix.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    with workspace(docs.sparkSession, "mix") as store:
        doc_sizes = store(
            docs.select(*_document_key_columns(), "source", word_count.alias("size"))
        )
        sources = materialize(_plan_sources(doc_sizes, weight, settings), "mix-sources")
        num_slots = sources.agg(F.sum("quota")).first()[0] or 0
        slots = _assign_blocks_to_slots(
            store(_sample_shard_slots(sources, num_slots, settings)),
            sources,
            num_slots,
            settings,
        )
        layout = materialize(
            _with_token_offsets(doc_sizes, settings.seed), "mix-layout"
        )
        return MixPlan(sources, layout, materialize(slots, "mix-slots"), settings)
