"""Format conversations of typed content parts as training text, using only built-in Spark functions.

A message is a row of ``conv_id``, ``turn``, ``role`` and ``parts``. A visitor converts each part to text or to an
attachment placeholder. The chat template then wraps each turn in markers::

    [SYS]system text[/SYS][INST]user text[/INST]<s>assistant text</s>[ROLE]any other role[TURN]its text[/TURN]

Markers in message text are escaped by inserting a backslash after their first character, even if backslashes are
already present there. This prevents marker injection, leaves all other text unchanged, and is reversible.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

# Content part schema. ``type`` is text, image, audio or document; fields that do not apply to the type are null.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

# Opening and closing markers for each standard role.
TURN_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}

# Matches the first character of any marker or placeholder, escaped or not.
_MARKER_START = (
    r"(<(?=\\*+(?:/?s|image|audio|document)>)|\[(?=\\*+(?:/?SYS|/?INST|/?TURN|ROLE)\]))"
)
_TURN_OPENING = r"(?s)\A(?:\[SYS\]|\[INST\]|<s>|\[ROLE\](.*?)\[TURN\])"
_TURN_CLOSING = r"\[/SYS\]|\[/INST\]|</s>|\[/TURN\]"


@dataclass(frozen=True)
class PartVisitor:
    """Flattens a content part into its ``text`` and, for an attachment, its ``type``, ``uri`` and ``tokens``.

    ``tokens`` is the placeholder's token count after the model's encoder has expanded it. A missing or invalid
    size defaults to one patch, one token or one page. Subclass this for models that count tokens differently.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. Unknown types fall back to document if ``uri`` is set, and text otherwise."""
        part_type = part["type"]
        return (
            when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(
                (part_type == "document") | part["uri"].isNotNull(),
                self.visit_document(part),
            )
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Return a flattened part containing the escaped text."""
        return _make_flattened_part(escape(coalesce(part["text"], lit(""))))

    def visit_image(self, part: Column) -> Column:
        """Return an image placeholder with one token per patch."""
        patches_x, patches_y = (
            _ceil_or_one(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return make_placeholder("image", part, patches_x * patches_y)

    def visit_audio(self, part: Column) -> Column:
        """Return an audio placeholder with a fixed number of tokens per second."""
        return make_placeholder(
            "audio", part, _ceil_or_one(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        """Return a document placeholder with a fixed number of tokens per page."""
        return make_placeholder(
            "document", part, _ceil_or_one(part["pages"]) * self.tokens_per_page
        )


def make_placeholder(part_type: str, part: Column, tokens: Column) -> Column:
    """Build the flattened placeholder that a visitor returns for an image, audio or document part."""
    return _make_flattened_part(lit(f"<{part_type}>"), part_type, part["uri"], tokens)


def make_content_part(part_type: str, **fields: Column | str | float) -> Column:
    """Build a content part of the given type from columns or literals for a subset of ``PART_FIELDS``."""
    values = {"type": part_type, **fields}
    return struct(
        *(
            lit(values.get(name)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


def to_text_messages(df: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and plain ``text`` to single-part messages."""
    return df.select(
        "conv_id",
        "turn",
        "role",
        array(make_content_part("text", text=col("text"))).alias("parts"),
    )


def escape(text: Column) -> Column:
    """Escape all turn markers and placeholders in the text."""
    return regexp_replace(text, _MARKER_START, r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return regexp_replace(text, _MARKER_START + r"\\", "$1")


def format_conversations(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    turns_per_segment: int = 512,
    learn_end: bool = False,
) -> DataFrame:
    """Apply the chat template, returning one row per ``conv_id`` and ``segment`` (``turn // turns_per_segment``).

    A typical conversation fits in one segment. A very long one is split across tasks, and concatenating its segments
    in order gives the full text. Offsets are in code points from the start of the segment.

    * ``formatted``: the formatted turns in order. The parts of a message are joined with newlines.
    * ``loss_spans``: ``start`` and ``length`` of each assistant text part and, with ``learn_end``, of each assistant
      turn's closing marker.
    * ``attachments``: ``start``, ``type``, ``uri`` and ``tokens`` of each placeholder, in order.
    * ``attachment_tokens``: the total token count of those attachments.

    Null roles, parts and texts are treated as empty. Messages with the same turn are all kept, ordered by role and
    content. Null turns sort last, and messages with a null ``conv_id`` are grouped into one conversation.
    """
    role = coalesce(col("role"), lit(""))
    flat_parts = col("flat")
    parts = coalesce(col("parts"), array())
    turn = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    flattened_df = messages.select(
        "conv_id",
        floor(turn / turns_per_segment).alias("segment"),
        turn.alias("turn"),
        role.alias("role"),
        transform(parts, visitor.visit).alias("flat"),
    )

    window = Window.partitionBy("conv_id", "segment").orderBy("turn", "role", "flat")
    turn_text = concat(
        _opening_marker(role),
        array_join(flat_parts["text"], "\n"),
        _closing_marker(role),
    )
    start = zeroifnull(
        F.sum(F.length(turn_text)).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    offsets_df = flattened_df.withColumn("start", start).withColumns(
        {
            "marked": turn_text,
            "flat": _with_start_offsets(
                flat_parts, col("start") + F.length(_opening_marker(role))
            ),
        }
    )

    loss_parts = F.filter(
        flat_parts, lambda part: part["type"].isNull() & (role == "assistant")
    )
    spans = transform(loss_parts, lambda part: _fields(part, "start", "length"))
    if learn_end:
        length = F.length(_closing_marker(role)).cast("long")
        end_span = struct(
            (col("start") + F.length("marked") - length).alias("start"),
            length.alias("length"),
        )
        spans = when(role == "assistant", array_append(spans, end_span)).otherwise(
            spans
        )
    attachment_parts = F.filter(flat_parts, lambda part: part["type"].isNotNull())
    message = struct(
        "start",
        "marked",
        spans.alias("spans"),
        transform(
            attachment_parts,
            lambda part: _fields(part, "start", "type", "uri", "tokens"),
        ).alias("attachments"),
    )
    attachments = flatten("messages.attachments")
    return (
        offsets_df.groupBy("conv_id", "segment")
        .agg(sort_array(collect_list(message)).alias("messages"))
        .select(
            "conv_id",
            "segment",
            array_join("messages.marked", "").alias("formatted"),
            flatten("messages.spans").alias("loss_spans"),
            attachments.alias("attachments"),
            _array_sum(attachments["tokens"]).alias("attachment_tokens"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """Parse formatted text into the ``role`` and unescaped ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role_cases = (
            when(turn.startswith(opening), role)
            for role, (opening, _) in TURN_MARKERS.items()
        )
        role = coalesce(*role_cases, unescape(regexp_extract(turn, _TURN_OPENING, 1)))
        return struct(
            role.alias("role"),
            unescape(regexp_replace(turn, _TURN_OPENING, "")).alias("text"),
        )

    return transform(array_remove(split(formatted, _TURN_CLOSING), ""), parse_turn)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(
            substring(
                formatted, (span["start"] + 1).cast("int"), span["length"].cast("int")
            )
        )

    return array_join(transform(loss_spans, extract_span), "")


def audit_conversations(segments: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests from formatted segments, to reconcile with the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` hashes the text in
    the loss spans. Partial SHA-256 digests cannot be merged, so each conversation must fit in a single value.
    """
    formatted = col("formatted")
    turns = col("turns")
    serialized_turns = transform(
        turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return (
        segments.groupBy("conv_id")
        .agg(
            sort_array(collect_list(struct("segment", formatted, "loss_spans"))).alias(
                "segments"
            ),
            F.sum(F.length(formatted)).alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "formatted_chars",
            flatten(transform("segments.formatted", read_turns)).alias("turns"),
            array_join(
                zip_with("segments.formatted", "segments.loss_spans", read_loss_text),
                "",
            ).alias("loss"),
        )
        .select(
            "conv_id",
            size(turns).cast("long").alias("n_turns"),
            sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )


def _make_flattened_part(
    text: Column,
    part_type: str | None = None,
    uri: Column | None = None,
    tokens: Column | None = None,
) -> Column:
    return struct(
        text.alias("text"),
        lit(part_type).cast("string").alias("type"),
        lit(uri).cast("string").alias("uri"),
        lit(tokens).cast("long").alias("tokens"),
    )


def _ceil_or_one(value: Column) -> Column:
    return when(value.between(1, 2**31), ceil(value)).otherwise(1)


def _opening_marker(role: Column) -> Column:
    role_cases = (
        when(role == name, opening) for name, (opening, _) in TURN_MARKERS.items()
    )
    return coalesce(*role_cases, concat(lit("[ROLE]"), escape(role), lit("[TURN]")))


def _closing_marker(role: Column) -> Column:
    return coalesce(
        *(when(role == name, closing) for name, (_, closing) in TURN_MARKERS.items()),
        lit("[/TURN]"),
    )


def _with_start_offsets(parts: Column, base_offset: Column) -> Column:
    def add_span(part: Column, index: Column) -> Column:
        offset = _array_sum(
            transform(
                F.slice(parts, 1, index),
                lambda previous: F.length(previous["text"]) + 1,
            )
        )
        return part.withField("start", base_offset + offset).withField(
            "length", F.length(part["text"]).cast("long")
        )

    return transform(parts, add_span)


def _fields(record: Column, *names: str) -> Column:
    return struct(*(record[name].alias(name) for name in names))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)
