"""Format multimodal conversations for training, using only built-in DataFrame functions.

A turn is a list of parts: text, image, audio or document. A visitor renders each part as either
escaped text or a numbered placeholder, and reports how many tokens it expands to::

    <|im_start|>user
    <|image_1|>
    What is this?<|im_end|>

Every special token begins with ``<|``. Escaping inserts an extra backslash between those two
characters wherever they occur, so input text cannot inject a turn. Other text is unchanged.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.frames import broadcast_if_small
from flowsieve.llm.workspace import materialize_to_parquet

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
PART_SEPARATOR = "\n"
TURNS_PER_SEGMENT = 256

PART_TYPES = ("text", "image", "audio", "document")
_PART_FIELDS = {
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


def content_part(part_type: Column | str, **fields: Column) -> Column:
    """Build a content part struct of one of ``PART_TYPES``. The optional fields are text, uri,
    width, height, seconds and pages."""
    if unknown := fields.keys() - _PART_FIELDS.keys():
        raise ValueError(f"A part has no field {', '.join(sorted(unknown))}.")
    cols = [
        F.lit(fields.get(name)).cast(dtype).alias(name)
        for name, dtype in _PART_FIELDS.items()
    ]
    return F.struct(F.lit(part_type).alias("type"), *cols)


def escape(text: Column) -> Column:
    """Escape all special tokens in ``text``."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Restore text escaped by :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


class RenderedPart(NamedTuple):
    """A part's rendered text and the number of tokens it expands to."""

    text: Column
    n_tokens: Column


@dataclass(frozen=True)
class PartVisitor:
    """Renders each type of part. Override a ``visit_`` method to support another model.

    Images use one token per patch, audio a fixed number per second, and documents a fixed number
    per page. Attachments of unknown size use ``unknown_size_tokens``. Text token counts are
    estimated as one token per word or other non-whitespace character.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256
    unknown_size_tokens: int = 256

    def visit(self, part: Column, number: Column) -> RenderedPart:
        """Dispatch on the part type, defaulting to text. ``number`` is the attachment number."""
        result = self.visit_text(part)
        for kind in PART_TYPES[1:]:
            branch = getattr(self, f"visit_{kind}")(part, number)
            result = RenderedPart(
                *(
                    F.when(part.type == kind, new).otherwise(old)
                    for new, old in zip(branch, result)
                )
            )
        return result

    def visit_text(self, part: Column) -> RenderedPart:
        """Render the escaped text, treating null as an empty string."""
        text = F.coalesce(part.text, F.lit(""))
        return RenderedPart(
            escape(text), F.regexp_count(text, F.lit(r"[\p{L}\p{M}\p{N}]+|\S"))
        )

    def visit_image(self, part: Column, number: Column) -> RenderedPart:
        """Render an image placeholder, counting one token per patch."""
        n_cols = F.ceil(F.when(part.width > 0, part.width) / self.patch_pixels)
        return self._placeholder(
            "image", number, n_cols * F.ceil(part.height / self.patch_pixels)
        )

    def visit_audio(self, part: Column, number: Column) -> RenderedPart:
        """Render an audio placeholder, counting tokens by duration."""
        seconds = F.when(part.seconds < float("inf"), part.seconds)
        return self._placeholder(
            "audio", number, F.ceil(seconds * self.tokens_per_second)
        )

    def visit_document(self, part: Column, number: Column) -> RenderedPart:
        """Render a document placeholder, counting tokens by number of pages."""
        return self._placeholder(
            "document", number, part.pages.cast("long") * self.tokens_per_page
        )

    def _placeholder(self, kind: str, number: Column, n_tokens: Column) -> RenderedPart:
        return RenderedPart(
            F.concat(F.lit(f"<|{kind}_"), number.cast("string"), F.lit("|>")),
            F.when(n_tokens > 0, n_tokens).otherwise(self.unknown_size_tokens),
        )


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format ``turns_df`` (conv_id, turn, role, parts), shuffling the text only once.

    Returns one row per ``conv_id`` and ``segment``. A segment covers ``turns_per_segment`` turn
    numbers, so very long conversations are spread across tasks. The other columns are
    ``formatted``; ``n_turns``; ``loss_spans`` (start, end), covering the text of ``trained_role``;
    ``attachments`` (number, type, uri, start, end, n_tokens), in order; and ``n_tokens``, the total
    for all parts. Offsets are zero-based code point positions within the segment, with exclusive
    ends. Attachments are numbered across the whole conversation, so its text does not depend on
    the segment size.

    Each input row is a turn; duplicates are kept. Turns with a null number come last, in a null
    segment, and ties are broken by role and then by parts. Null roles and parts are treated as
    empty. Roles are percent-encoded. Rows with a null ``conv_id`` form one conversation.
    """
    keys = ["conv_id", "segment"]
    turn = F.col("turn").cast("long")
    part = F.col("part")
    segment = F.call_function("div", turn, F.lit(turns_per_segment))
    turn_window = Window.partitionBy(*keys).orderBy("turn", "role", "parts")
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("turn_no", "part_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    role = F.coalesce("role", F.lit("")).alias("role")
    turns_df = turns_df.select(
        "conv_id", segment.alias("segment"), turn.alias("turn"), role, "parts"
    )
    segment_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Union each segment's prior attachment count as an extra row; a join would reshuffle the text.
    parts_df = (
        turns_df.unionByName(
            _count_prior_attachments(turns_df), allowMissingColumns=True
        )
        .withColumn(
            "last_number", F.coalesce(F.max("n_before").over(segment_window), F.lit(0))
        )
        .where("n_before is null")
        .withColumns(
            {"turn_no": F.row_number().over(turn_window), "n_parts": F.size("parts")}
        )
        .select("*", F.posexplode_outer("parts").alias("part_no", "part"))
        .drop("parts")
        .withColumn("attached", _is_attachment(part))
        .withColumn(
            "number", F.col("last_number") + F.count_if("attached").over(running_window)
        )
    )

    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    body, n_tokens = visitor.visit(part, F.col("number"))
    prefix = F.when(F.col("part_no") > 0, PART_SEPARATOR).otherwise(header)
    suffix = F.when(F.col("part_no") < F.col("n_parts") - 1, "").otherwise(TURN_END)
    rendered_text = F.concat(prefix, "body", suffix)
    offsets_df = (
        parts_df.select(
            "*", "part.type", "part.uri", body.alias("body"), n_tokens.alias("n_tokens")
        )
        .withColumn(
            "end",
            F.sum(F.length(rendered_text)).over(running_window) - F.length(suffix),
        )
        .withColumn("start", F.col("end") - F.length("body"))
    )

    def collect_sorted(condition: Column, *fields: Column | str) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.struct(*fields))))

    attached = F.col("attached")
    rendered_parts = collect_sorted(F.lit(True), "start", rendered_text.alias("text"))
    attachments = collect_sorted(
        attached, "number", "type", "uri", "start", "end", "n_tokens"
    )
    return offsets_df.groupBy(*keys).agg(
        F.array_join(rendered_parts.text, "").alias("formatted"),
        F.max("turn_no").cast("long").alias("n_turns"),
        collect_sorted(
            ~attached & (F.col("role") == trained_role), "start", "end"
        ).alias("loss_spans"),
        attachments.alias("attachments"),
        F.sum("n_tokens").alias("n_tokens"),
    )


def _is_attachment(part: Column) -> Column:
    return F.coalesce(part.type.isin(*PART_TYPES[1:]), F.lit(False))


def _count_prior_attachments(turns_df: DataFrame) -> DataFrame:
    """Count the attachments in earlier segments of the same conversation as ``n_before``.

    Only segments that have attachments and a nonzero count are returned.
    """
    n_attachments = F.size(F.filter("parts", _is_attachment))
    conv_window = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("segment"))
    return (
        turns_df.where(n_attachments > 0)
        .groupBy("conv_id", "segment")
        .agg(F.sum(n_attachments).alias("n"))
        .select(
            "conv_id",
            "segment",
            (F.sum("n").over(conv_window) - F.col("n")).alias("n_before"),
        )
        .where("n_before > 0")
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of (role, text), leaving placeholders unchanged."""

    def parse_turn(turn: Column) -> Column:
        header_end = F.instr(turn, "\n")
        body = F.substr(
            turn, header_end + 1, F.length(turn) - header_end - len(TURN_END)
        )
        role = F.url_decode(F.left(turn, header_end - 1))
        return F.struct(role.alias("role"), unescape(body).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def extract_span_texts(formatted: Column, spans: Column) -> Column:
    """Extract and unescape each span of the formatted text."""
    return F.transform(
        spans,
        lambda span: unescape(
            F.substr(formatted, span.start + 1, span.end - span.start)
        ),
    )


def compute_round_trip_digests(segments_df: DataFrame) -> DataFrame:
    """Hash the text a trainer would read from formatted segments, to validate against the source.

    Returns one row per conversation with ``n_turns``; ``turns_sha256`` over the newline-terminated
    roles and texts; ``loss_chars`` and ``loss_sha256`` over all text under the loss mask; and
    ``formatted_chars``. Segments are parsed within their partitions. Only multi-segment
    conversations are reshuffled: SHA-256 is sequential, so one task must see all of their text.
    """
    formatted = F.col("formatted")
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parsed_df = segments_df.withColumn("turns", parse_turns(formatted)).select(
        "conv_id",
        "segment",
        F.array_join(lines, "").alias("lines"),
        F.array_join(extract_span_texts(formatted, F.col("loss_spans")), "").alias(
            "loss"
        ),
        F.size("turns").alias("n_turns"),
        F.length(formatted).alias("formatted_chars"),
        "n_tokens",
    )

    def concat_segments(name: str) -> Column:
        segments = F.collect_list(F.struct(F.col("segment").isNull(), "segment", name))
        return F.array_join(F.sort_array(segments)[name], "").alias(name)

    counts_df = (
        segments_df.groupBy(F.col("conv_id").alias("long_id"))
        .count()
        .where("count > 1")
    )
    long_ids_df = broadcast_if_small(
        materialize_to_parquet(counts_df, "long-conversations")
    )
    is_long = F.col("conv_id").eqNullSafe(F.col("long_id"))
    merged_df = (
        parsed_df.join(long_ids_df, is_long, "left_semi")
        .groupBy("conv_id")
        .agg(
            *map(concat_segments, ("lines", "loss")),
            *(
                F.sum(name).alias(name)
                for name in ("n_turns", "formatted_chars", "n_tokens")
            ),
        )
    )
    return merged_df.unionByName(
        parsed_df.join(long_ids_df, is_long, "left_anti").drop("segment")
    ).select(
        "conv_id",
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_tokens",
    )
