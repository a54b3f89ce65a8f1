"""Text helpers shared by several operators."""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    """Lower-case only A-Z, using the much faster ``lower`` when the text is all ASCII."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: bytes | None) -> list[bytes]:
    """Split UTF-8 text on ASCII whitespace and lower-case A-Z. Return an empty list for null."""
    return text.lower().split() if text else []


def replace_spans(text: str, spans: Iterable[tuple[int, int, str]]) -> str:
    """Apply each (start, end, replacement). Overlapping spans merge and use the first replacement."""
    parts, cursor = [], 0
    for start, end, replacement in sorted(spans, key=lambda span: (span[0], -span[1])):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
