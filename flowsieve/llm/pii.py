"""PII detection and redaction using anchor expansion.

A single Aho-Corasick pass finds all anchors in a text: at-signs, URL schemes, digit pairs and
keywords. The parsers in :mod:`flowsieve.llm.pii_parsers` then expand and validate each anchor
locally. Runtime is linear in the text length regardless of the number of detectors, and no
shuffle is required.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.pii_parsers import DETECTORS, Detector
from flowsieve.llm.text import replace_spans

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class Span(NamedTuple):
    """A PII match. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class PiiScanner:
    """Scans text for PII using one Aho-Corasick automaton built from all detector anchors."""

    def __init__(self, detectors: Sequence[Detector] = DETECTORS):
        self._detectors = detectors
        detector_ids_by_anchor = defaultdict(list)
        for detector_id, detector in enumerate(detectors):
            for anchor in detector.anchors:
                detector_ids_by_anchor[anchor].append(detector_id)
        self._automaton = ahocorasick.Automaton()
        for anchor, detector_ids in detector_ids_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), detector_ids))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return matches sorted by start, then detector order. Same-kind matches never overlap."""
        # Replace each non-ASCII code point with "?" to preserve offsets, even after lowercasing.
        ascii_text = text.encode("ascii", "replace").decode()
        prev_ends = [0] * len(self._detectors)
        matches = []
        for last, (length, detector_ids) in self._automaton.iter(ascii_text.lower()):
            start = last + 1 - length
            for detector_id in detector_ids:
                if start < prev_ends[detector_id]:
                    continue
                candidate = self._detectors[detector_id].parse(
                    ascii_text, start, last + 1, prev_ends[detector_id]
                )
                if candidate:
                    prev_ends[detector_id] = candidate.end
                    if candidate.valid:
                        matches.append((candidate.start, detector_id, candidate.end))
        spans, max_end = [], 0
        for start, detector_id, end in sorted(matches):
            if end > max_end or not self._detectors[detector_id].fallback:
                spans.append(Span(self._detectors[detector_id].kind, start, end))
            max_end = max(max_end, end)
        return spans

    def redact(self, text: str) -> str:
        """Replace each PII match in the text with a tag such as ``[EMAIL]``."""
        tags = (
            (start, end, f"[{kind.upper()}]") for kind, start, end in self.spans(text)
        )
        return replace_spans(text, tags)


def pii_spans(text: Column | str, detectors: Sequence[Detector] = DETECTORS) -> Column:
    """Return an array of (kind, start, end) for all PII in the text; empty for null input."""

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def find_pii(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = PiiScanner(detectors)
        for texts in batches:
            yield pa.array(
                [scanner.spans(text.as_py() or "") for text in texts], _SPANS_TYPE
            )

    return find_pii(text)


def redacted(text: Column | str, detectors: Sequence[Detector] = DETECTORS) -> Column:
    """Return the text column with PII redacted. Nulls are preserved."""

    @F.arrow_udf("string")
    def redact_pii(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = PiiScanner(detectors)
        for texts in batches:
            masked = [
                scanner.redact(text.as_py()) if text.is_valid else None
                for text in texts
            ]
            yield pa.array(masked, texts.type)

    return redact_pii(text)


def redact(docs: DataFrame, detectors: Sequence[Detector] = DETECTORS) -> DataFrame:
    """Redact PII in ``text``, preserving all rows (including duplicates) and other columns."""
    return docs.withColumn("text", redacted("text", detectors))
