"""Format conversations for training using only native Spark expressions.

Turns are collected and sorted, consecutive turns with the same role are merged into a message, and messages are
rendered with a chat template. Escaping prevents content from being mistaken for a marker and makes formatting lossless.

Long conversations are split into segments that can be aggregated in separate tasks. Each segment gets the roles at its
boundaries from a summary that excludes the text, so a message can span any number of segments.
"""

import re
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_TURNS = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a message as ``start``, role, ``body``, turn texts joined by ``separator``, and ``end``.

    The control strings are these markers plus the ``reserved`` strings, which a tokenizer may treat as special tokens.
    In roles and texts, they are escaped with a backslash after the first character; already escaped forms get one more.
    """

    start: str = "<s>"
    body: str = "[TEXT]"
    separator: str = "[MORE]"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self):
        special_chars = {control[:1] for control in self.controls} | {"\\"}
        if any(
            len(control) < 2 or control[0] == "\\" or special_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and first characters used only there"
            )
        if any(a.startswith(b) for a, b in permutations(self.controls, 2)):
            raise ValueError("no control string may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.body, self.separator, self.end, *self.reserved

    def _openings(self, backslash_pattern: str) -> str:
        """A pattern for the first character of a control string, if ``backslashes`` and its remainder follow."""
        patterns = (
            f"{re.escape(control[0])}(?={backslash_pattern}{re.escape(control[1:])})"
            for control in self.controls
        )
        first_chars = "".join(
            sorted({re.escape(control[0]) for control in self.controls})
        )
        return f"(?=[{first_chars}])({'|'.join(patterns)})"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._openings(r"\\*+"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._openings(r"\\++") + r"\\", "$1")


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns in a sorted array into messages with ``role`` and ``texts`` fields."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last_message = F.try_element_at(messages, F.lit(-1))
        merged_message = last_message.withField(
            "texts", F.array_append(last_message["texts"], turn["text"])
        )
        with_merged = F.array_append(
            F.slice(messages, 1, F.size(messages) - 1), merged_message
        )
        with_new = F.array_append(
            messages,
            F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts")),
        )
        return F.when(last_message["role"] == turn["role"], with_merged).otherwise(
            with_new
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _compute_segment_boundaries(segmented_df: DataFrame) -> DataFrame:
    """Compute boundary metadata, the ``seams`` struct, for each segment of a multi-segment conversation.

    The struct holds ``n_segments``, ``continues`` (the first message started in an earlier segment) and ``goes_on``
    (the last message extends into the next segment).
    """
    numbered_role = F.struct("turn.number", "turn.role")
    conv_window = Window.partitionBy("conv_id")
    boundaries = F.struct(
        F.count("*").over(conv_window).alias("n_segments"),
        F.lag("last")
        .over(conv_window.orderBy("segment"))
        .eqNullSafe(F.col("first"))
        .alias("continues"),
        F.lead("first")
        .over(conv_window.orderBy("segment"))
        .eqNullSafe(F.col("last"))
        .alias("goes_on"),
    )
    return (
        segmented_df.groupBy("conv_id", "segment")
        .agg(
            F.min(numbered_role)["role"].alias("first"),
            F.max(numbered_role)["role"].alias("last"),
        )
        .select("conv_id", "segment", boundaries.alias("seams"))
        .filter("seams.n_segments > 1")
    )


def _build_fragments(
    messages: Column, boundaries: Column, template: ChatTemplate
) -> Column:
    """Build a struct per turn with its ``text``, the markers ``before`` and ``after`` it, and a ``trained`` loss flag."""

    def build_message_fragments(message: Column, message_index: Column) -> Column:
        header = F.concat(F.lit(template.start), message["role"], F.lit(template.body))
        prefix = F.when(
            (message_index == 0) & boundaries["continues"], template.separator
        ).otherwise(header)
        suffix = F.when(
            (message_index == F.size(messages) - 1) & boundaries["goes_on"], ""
        ).otherwise(template.end)
        return F.transform(
            message["texts"],
            lambda text, turn_index: F.struct(
                F.when(turn_index == 0, prefix)
                .otherwise(template.separator)
                .alias("before"),
                text.alias("text"),
                F.when(turn_index == F.size(message["texts"]) - 1, suffix)
                .otherwise("")
                .alias("after"),
                (message["role"] == template.trained_role).alias("trained"),
            ),
        )

    return F.flatten(F.transform(messages, build_message_fragments))


def _compute_loss_spans(fragments: Column) -> Column:
    def accumulate_spans(acc: Column, fragment: Column) -> Column:
        start = acc["position"] + F.length(fragment["before"])
        length = F.length(fragment["text"])
        with_span = F.array_append(
            acc["spans"], F.struct(start.alias("start"), length.alias("length"))
        )
        spans = F.when(fragment["trained"], with_span).otherwise(acc["spans"])
        return F.struct(
            (start + length + F.length(fragment["after"])).alias("position"),
            spans.alias("spans"),
        )

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    return F.aggregate(
        fragments,
        F.struct(F.lit(0).alias("position"), empty_spans.alias("spans")),
        accumulate_spans,
    )["spans"]


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``. Text is shuffled only once.

    Returns ``conv_id``, ``segment``, ``n_segments``, ``formatted`` and ``loss_spans``. Each span holds the zero-based
    ``start`` and the ``length``, in code points, of a text from the trained role. Conversations produce one row per
    range of ``segment_turns`` turn numbers, which distributes very long ones across tasks. Concatenating the segments
    in order gives the same text for any segment size.

    Null roles and texts become empty strings, and long texts are not truncated. Turns with a null number sort last,
    ties are broken by role and text, and duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form
    one conversation. Extra columns are ignored, and empty input yields empty output.
    """
    turn_number = F.col("turn").cast("long").alias("number")
    segment = F.coalesce(
        F.call_function("div", turn_number, F.lit(segment_turns)), F.lit(2**63 - 1)
    )
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))

    def escape_turn(turn: Column) -> Column:
        return F.struct(
            *[template.escape(turn[name]).alias(name) for name in ("role", "text")]
        )

    def render_fragment(fragment: Column) -> Column:
        return F.concat(fragment["before"], fragment["text"], fragment["after"])

    segmented_df = turns_df.select(
        "conv_id",
        segment.alias("segment"),
        F.struct(turn_number, role, text).alias("turn"),
    )
    return (
        segmented_df.unionByName(
            _compute_segment_boundaries(segmented_df), allowMissingColumns=True
        )
        .groupBy("conv_id", "segment")
        .agg(
            F.sort_array(F.collect_list("turn")).alias("turns"),
            F.max("seams").alias("seams"),
        )
        .withColumn(
            "messages", _merge_adjacent_turns(F.transform("turns", escape_turn))
        )
        .withColumn(
            "fragments", _build_fragments(F.col("messages"), F.col("seams"), template)
        )
        .select(
            "conv_id",
            "segment",
            F.coalesce("seams.n_segments", F.lit(1)).alias("n_segments"),
            F.array_join(F.transform("fragments", render_fragment), "").alias(
                "formatted"
            ),
            _compute_loss_spans(F.col("fragments")).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a complete conversation into an array of ``role`` and ``text`` structs, reversing merging and escaping."""

    def parse_message(fields: Column) -> Column:
        role = template.unescape(fields[0]).alias("role")
        texts = F.slice(fields, 2, F.size(fields) - 2)
        return F.transform(
            texts, lambda text: F.struct(role, template.unescape(text).alias("text"))
        )

    delimiter_pattern = "|".join(
        map(re.escape, (template.body, template.separator, template.end))
    )
    messages = F.array_remove(F.split(formatted, re.escape(template.start)), "")
    return F.flatten(
        F.transform(
            F.transform(messages, lambda message: F.split(message, delimiter_pattern)),
            parse_message,
        )
    )


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without a separator."""
    texts = F.transform(
        loss_spans,
        lambda span: template.unescape(
            formatted.substr(span["start"] + 1, span["length"])
        ),
    )
    return F.array_join(texts, "")
