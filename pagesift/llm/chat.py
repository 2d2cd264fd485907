"""Format chat turns as training text with a loss mask, using only Spark expressions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_remove,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    isnull,
    lag,
    lead,
    length,
    lit,
    max_by,
    min_by,
    raise_error,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

from pagesift.operators.joins import SizedLookup, shuffle_join

_MESSAGES_SCHEMA = "array<struct<role: string, texts: array<string>>>"
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a message as ``opening``, role, ``role_end``, texts and ``closing``.

    Consecutive turns with the same role are merged into one message, separated by ``joint``. These
    four markers and the ``reserved`` strings are control strings. A control string in a text or
    role is escaped by inserting a backslash after its first character, in addition to any already
    there. This prevents marker injection, leaves other text unchanged, and keeps parsing lossless.
    """

    opening: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    joint: str = "<|im_next|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = (
        "<s>",
        "[INST]",
        "[/INST]",
        "<|im_end|>",
        "<|endoftext|>",
    )
    learned_role: str = "assistant"

    def __post_init__(self) -> None:
        controls = self.controls
        first_chars = {c[:1] for c in controls}
        suffix_chars = "".join(c[1:] for c in controls)
        n_prefixes = sum(a.startswith(b) for a in controls for b in controls)
        if min(map(len, controls)) < 2 or "\\" in "".join(controls):
            raise ValueError(
                "Control strings need two characters or more, and no backslash"
            )
        if first_chars & set(suffix_chars) or n_prefixes > len(controls):
            raise ValueError(
                "No control string may be able to start inside or begin another"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that must be escaped in message content."""
        return (self.opening, self.role_end, self.joint, self.closing, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Disarm the control strings in a text."""
        return regexp_replace(text, self._control_start(), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return regexp_replace(text, rf"({self._control_start()})\\", "$1")

    def head(self, role: Column) -> Column:
        """Build the message header for ``role``."""
        return concat(lit(self.opening), self.escape(role), lit(self.role_end))

    def read_turns(
        self, formatted: Column, continued_role: Column | None = None
    ) -> Column:
        """Parse formatted text into an array of ``role, text`` structs, splitting merged turns.

        ``continued_role`` is required for conversation parts that start mid-message.
        """
        if continued_role is not None:
            body = substr(formatted, lit(len(self.joint) + 1))
            formatted = coalesce(concat(self.head(continued_role), body), formatted)
        else:
            error = raise_error(
                "A text that begins inside a message needs its continued_role"
            )
            formatted = when(formatted.startswith(self.joint), error).otherwise(
                formatted
            )

        def parse_message(message: Column) -> Column:
            role = substring_index(
                substring_index(message, self.role_end, 1), self.opening, -1
            )
            texts = split(
                substring_index(message, self.role_end, -1), re.escape(self.joint)
            )
            roles = array_repeat(self.unescape(role), size(texts))
            return zip_with(
                roles,
                texts,
                lambda r, t: struct(r.alias("role"), self.unescape(t).alias("text")),
            )

        messages = array_remove(split(formatted, re.escape(self.closing)), "")
        return flatten(transform(messages, parse_message))

    def read_learned(self, formatted: Column, spans: Column) -> Column:
        """Return an array of the unescaped texts covered by the loss spans."""
        return transform(
            spans,
            lambda s: self.unescape(
                formatted.substr(s["start"] + 1, s["end"] - s["start"])
            ),
        )

    def _control_start(self) -> str:
        """Matches the first character of a control string, escaped or not."""
        suffixes: dict[str, list[str]] = {}
        for control in self.controls:
            suffixes.setdefault(re.escape(control[0]), []).append(
                re.escape(control[1:])
            )
        return "|".join(
            rf"{first}(?=\\*+(?:{'|'.join(rest)}))" for first, rest in suffixes.items()
        )


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_part: int = 256
) -> DataFrame:
    """Return ``conv_id, part, n_parts, continued_role, text, loss_spans`` per conversation part.

    ``turns`` must have ``conv_id, turn, role, text``. ``loss_spans`` holds the code point offsets
    (``start``, exclusive ``end``) of each training target within its part. To bound task memory,
    conversations are split into parts of ``turns_per_part`` turns, numbered from 0. Concatenating
    the parts in order gives the full conversation. If a part starts mid-message, ``continued_role``
    is that message's role. Texts are shuffled once, or twice for multi-part conversations.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, and rows with a
    null ID form one conversation. Ties on turn number are broken by role and then text, and
    duplicate rows are kept. Other columns are ignored, and empty input returns no rows.
    """
    content_cols = (coalesce(c, lit("")).alias(c) for c in ("role", "text"))
    keyed = turns.select(
        # Wrap the key in a struct to make joins null-safe.
        struct("conv_id").alias("whole"),
        struct(isnull("turn").alias("is_unnumbered"), "turn", *content_cols).alias("t"),
    )
    sizes = keyed.groupBy("whole").agg(
        ceil(count("*") / turns_per_part).alias("n_parts")
    )
    long_chats = SizedLookup.store(sizes.filter("n_parts > 1"))
    sorted_turns = sort_array(collect_list("t")).alias("turns")
    single_part = (
        long_chats.join(keyed, "whole", "left_anti").groupBy("whole").agg(sorted_turns)
    )
    indexed = _with_turn_positions(long_chats.join(keyed, "whole"), turns_per_part)
    multi_part = indexed.groupBy("whole", "part", "n_parts").agg(
        sorted_turns,
        min_by("continued_role", "at").alias("continued_role"),
        max_by("goes_on", "at").alias("goes_on"),
    )
    parts = multi_part.unionByName(
        single_part.selectExpr("*", "0L AS part", "1L AS n_parts"),
        allowMissingColumns=True,
    )
    starts_open = col("continued_role").isNotNull()
    segments = _pieces(
        _merge_consecutive_turns(col("turns")), template, starts_open, col("goes_on")
    )
    return parts.withColumn("pieces", segments).select(
        "whole.conv_id",
        "part",
        "n_parts",
        "continued_role",
        array_join("pieces.text", "").alias("text"),
        _compute_loss_spans(col("pieces")).alias("loss_spans"),
    )


def _with_turn_positions(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's position (``at``), its ``part`` and the message continuation columns.

    Turns are bucketed by turn number and sorted within each bucket. The conversation-level window
    sorts only one summary row per bucket, without texts, to get offsets and neighbouring roles.
    """
    bucket = struct("whole", floor(col("t.turn") / turns_per_part).alias("number"))
    df = df.withColumn("stretch", bucket)
    sort_key = struct("t.is_unnumbered", "t.turn", "t.role")
    bucket_stats = df.groupBy("stretch").agg(
        count("*").alias("n_turns"),
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
    )
    chat_window = Window.partitionBy("stretch.whole").orderBy("first")
    boundaries = bucket_stats.select(
        "stretch",
        (F.sum("n_turns").over(chat_window) - col("n_turns")).alias("n_before"),
        lag("last.role").over(chat_window).alias("role_before"),
        lead("first.role").over(chat_window).alias("role_after"),
    )
    bucket_window = Window.partitionBy("stretch").orderBy("t")
    role = col("t.role")
    prev_role = coalesce(lag(role).over(bucket_window), "role_before")
    next_role = coalesce(lead(role).over(bucket_window), "role_after")
    indexed = shuffle_join(df, boundaries, "stretch").withColumns(
        {
            "at": col("n_before") + row_number().over(bucket_window) - 1,
            "continued_role": when(prev_role == role, role),
            "goes_on": next_role == role,
        }
    )
    return indexed.withColumn("part", floor(col("at") / turns_per_part))


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns of a sorted array into ``role, texts`` messages."""

    def add_turn(messages: Column, turn: Column) -> Column:
        def make_message(texts: Column) -> Column:
            return struct(turn["role"].alias("role"), texts.alias("texts"))

        last = try_element_at(messages, lit(-1))
        earlier = F.slice(messages, 1, size(messages) - 1)
        merged = array_append(
            earlier, make_message(array_append(last["texts"], turn["text"]))
        )
        appended = array_append(messages, make_message(array(turn["text"])))
        return when(last["role"] == turn["role"], merged).otherwise(appended)

    return aggregate(turns, array().cast(_MESSAGES_SCHEMA), add_turn)


def _pieces(
    messages: Column, template: ChatTemplate, starts_open: Column, ends_open: Column
) -> Column:
    """Render messages as an array of ``text, learned`` segments.

    If ``starts_open``, the first message continues from the previous part and has no header. If
    ``ends_open``, the last message continues in the next part and has no closing marker.
    """

    def make_segment(text: Column, is_target: Column = lit(False)) -> Column:
        return struct(text.alias("text"), is_target.alias("learned"))

    def render(message: Column, index: Column) -> Column:
        role = message["role"]
        header = when(starts_open & (index == 0), template.joint).otherwise(
            template.head(role)
        )
        segment_pairs = transform(
            message["texts"],
            lambda text, i: array(
                make_segment(when(i == 0, header).otherwise(template.joint)),
                make_segment(template.escape(text), role == template.learned_role),
            ),
        )
        return array_prepend(flatten(segment_pairs), close_message(unless=index == 0))

    def close_message(unless: Column) -> Column:
        return make_segment(when(unless, "").otherwise(template.closing))

    return array_append(
        flatten(transform(messages, render)), close_message(unless=ends_open)
    )


def _compute_loss_spans(segments: Column) -> Column:
    def make_state(offset: Column, spans: Column) -> Column:
        return struct(offset.alias("at"), spans.alias("spans"))

    def merge(acc: Column, segment: Column) -> Column:
        end = acc["at"] + length(segment["text"])
        span = struct(acc["at"].alias("start"), end.alias("end"))
        spans = when(segment["learned"], array_append(acc["spans"], span))
        return make_state(end, spans.otherwise(acc["spans"]))

    return aggregate(segments, make_state(lit(0), array().cast(_SPANS_SCHEMA)), merge)[
        "spans"
    ]
