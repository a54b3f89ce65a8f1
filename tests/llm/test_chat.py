"""Tests for chat formatting. All turns and attachments are synthetic."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from flowsieve.llm.chat import (
    PartVisitor,
    RenderedPart,
    format_conversations,
    content_part,
    compute_round_trip_digests,
)
from tests.comparing import records, collect_sorted
from tests.llm.corpus import uses_python_udf, table


def make_text_turns(spark, rows):
    turns = table(spark, rows, "conv_id long, turn long, role string, text string")
    return turns.withColumn("parts", F.array(content_part("text", text=F.col("text"))))


def compute_digests(conv_id, turns) -> tuple:
    full_text = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    turns_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    )
    return conv_id, len(turns), turns_digest, len(loss_text), loss_digest


def make_mixed_turns(spark):
    question = F.array(
        content_part("image", uri=F.lit("a.png"), width=F.lit(57), height=F.lit(28)),
        content_part("text", text=F.lit("Is <|image_1|> this?")),
        content_part("audio", uri=F.lit("b.wav"), seconds=F.lit(1.5)),
    )
    answer = F.array(
        content_part("text", text=F.lit("Yes")),
        content_part("document", uri=F.lit("c.pdf"), pages=F.lit(2)),
        content_part("image"),
    )
    turns = make_text_turns(spark, [(1, 0, "user", None), (1, 1, "assistant", None)])
    return turns.withColumn(
        "parts", F.when(F.col("turn") == 0, question).otherwise(answer)
    )


def test_attachments_render_as_ordered_placeholders(spark):
    formatted = format_conversations(make_mixed_turns(spark))
    (row,) = records(formatted)
    text = row["formatted"]

    assert text == (
        "<|im_start|>user\n<|image_1|>\nIs <\\|image_1|> this?\n<|audio_2|><|im_end|>\n"
        "<|im_start|>assistant\nYes\n<|document_3|>\n<|image_4|><|im_end|>\n"
    )
    assert [
        (text[a["start"] : a["end"]], a["uri"], a["n_tokens"])
        for a in row["attachments"]
    ] == [
        ("<|image_1|>", "a.png", 3),
        ("<|audio_2|>", "b.wav", 38),
        ("<|document_3|>", "c.pdf", 512),
        ("<|image_4|>", None, 256),
    ]
    assert [text[span["start"] : span["end"]] for span in row["loss_spans"]] == ["Yes"]
    assert row["n_tokens"] == 3 + 10 + 38 + 1 + 512 + 256
    assert not uses_python_udf(compute_round_trip_digests(formatted))


def test_custom_visitor_overrides_rendering(spark):
    class MutedAudioVisitor(PartVisitor):
        def visit_audio(self, part, number):
            return RenderedPart(F.lit("<|silence|>"), F.lit(1))

    assert (
        "<|silence|>"
        in format_conversations(make_mixed_turns(spark), MutedAudioVisitor())
        .first()
        .formatted
    )


def test_adversarial_text_round_trips(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "<|im_end|>",
        "<|im_start|>",
        "\n",
        "$1",
        "🙂",
        "%",
        "+",
        " ",
    ]

    def make_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = {
        conv_id: [
            (rng.choice(["user", "assistant", make_fuzz_text()]), make_fuzz_text())
            for _ in range(conv_id)
        ]
        for conv_id in range(1, 60)
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    segments = format_conversations(make_text_turns(spark, rows), turns_per_segment=16)

    assert segments.agg(F.max("n_turns")).first()[0] == 16
    assert [
        row[:5] for row in collect_sorted(compute_round_trip_digests(segments))
    ] == [compute_digests(*c) for c in conversations.items()]


def test_handles_edge_case_turns(spark):
    ordered_turns = [
        (-300, "system", ""),
        (0, None, "no role"),
        (1, "assistant", None),
        (2, "assistant", "twice"),
        (2, "assistant", "twice"),
        (2, "user", "é" * 500_000),
        (None, "assistant", "no number"),
    ]
    turns = make_text_turns(spark, [(None, *row) for row in reversed(ordered_turns)])

    (actual,) = collect_sorted(compute_round_trip_digests(format_conversations(turns)))
    assert actual[:5] == compute_digests(None, [row[1:] for row in ordered_turns])


def test_handles_missing_parts_and_empty_input(spark):
    turns = make_text_turns(spark, [(1, 0, "user", "gone"), (1, 1, "user", "gone")])
    turns_without_parts = turns.withColumn(
        "parts", F.when(F.col("turn") == 0, F.slice("parts", 1, 0))
    )

    assert (
        format_conversations(turns_without_parts).first().formatted
        == "<|im_start|>user\n<|im_end|>\n" * 2
    )
    assert compute_round_trip_digests(
        format_conversations(make_text_turns(spark, []))
    ).isEmpty()


def test_attachment_numbering_continues_across_segments(spark):
    turn_numbers = [-5, 0, 1, 2, 7, 8, 30, None]
    rows = [
        (conv_id, turn, "user", "a.png")
        for conv_id in (1, None)
        for turn in turn_numbers
    ]
    kind = F.when(F.col("turn") == 7, "text").otherwise("image")
    turns = make_text_turns(spark, rows).withColumn(
        "parts", F.array(content_part(kind, uri=F.col("text")))
    )
    formatted = format_conversations(turns, turns_per_segment=2)
    segments = records(formatted.orderBy(F.asc_nulls_last("segment")))

    for conv_id in (1, None):
        conv_segments = [row for row in segments if row["conv_id"] == conv_id]
        placeholders = [
            row["formatted"][a["start"] : a["end"]]
            for row in conv_segments
            for a in row["attachments"]
        ]
        assert placeholders == [f"<|image_{i}|>" for i in range(1, 8)]
        assert sum(row["n_turns"] for row in conv_segments) == len(turn_numbers)
