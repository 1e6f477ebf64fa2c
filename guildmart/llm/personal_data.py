"""PII detection and redaction using validated regex matches and a skip-chain tagger for free-form entities."""

from __future__ import annotations

import re
from bisect import bisect_left
from functools import partial
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildmart.llm.batches import make_text_udf
from guildmart.llm.corpus import sample_training_data, whole_text
from guildmart.llm.mentions import generate_synthetic_examples
from guildmart.llm.skip_chain import SkipChainTagger, Span

# Minimum confidence required for the tagger to label a token.
CONFIDENCE_THRESHOLD = 0.7

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    return (
        12 <= len(digits) <= 19
        and (sum(digits) + sum(digit + (digit > 4) for digit in digits[1::2])) % 10 == 0
    )


def _is_phone_number(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


# Maps each PII kind to (pattern captured as group 1, skip pattern, validator). The skip pattern consumes a run
# that cannot start a match, which would otherwise be rescanned from each of its characters.
_PATTERNS = {
    "email": (
        r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)",
        "|[A-Za-z0-9._%+-]+",
        bool,
    ),
    "ip": (r"([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)", "|[0-9]+", _is_ip_address),
    "card": (r"([0-9](?:[\x20-]?[0-9])+)", "", _is_card_number),
    "phone": (r"(\+[0-9][\x20().0-9-]+[0-9])", "", _is_phone_number),
}
PATTERN_KINDS = tuple(_PATTERNS)


def fit_tagger(
    docs: DataFrame,
    max_rows: int = 1000,
    max_text_bytes: int = 32_768,
    examples: int = 1000,
) -> SkipChainTagger:
    """Train a tagger for names, secrets and local phone numbers on synthetic mentions in a sample of ``docs``.

    The sample contains at most ``max_rows`` texts of up to ``max_text_bytes`` and may be empty. If annotated
    texts are available, use :meth:`SkipChainTagger.fit` instead.
    """
    sample = sample_training_data(
        docs, docs.select("doc_id").distinct(), max_rows, max_text_bytes
    )
    backgrounds = [text for _, text in sorted(sample.select("lot", "text").collect())]
    return SkipChainTagger.fit(generate_synthetic_examples(backgrounds, examples))


def find_personal_data(
    docs: DataFrame, tagger: SkipChainTagger, confidence: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` (``kind``, ``start``, ``end``) in the full text of each input row.

    Offsets are in code points. Spans are sorted by start, then in :data:`PATTERN_KINDS` order. Spans from
    different patterns may overlap; tagger spans are added only if they overlap no pattern match. Null and empty
    texts have no spans. Rows are tagged independently without a shuffle, so ids may be null or duplicated.
    Empty input returns no rows.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(_find_pii_spans(texts, tagger, confidence), _ARROW_SPANS_TYPE)

    return docs.select(
        "doc_id", make_text_udf(detect_spans, _SPANS_TYPE)(whole_text()).alias("spans")
    )


def redact_personal_data(
    docs: DataFrame, tagger: SkipChainTagger, confidence: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Replace each span that :func:`find_personal_data` detects in ``text`` with a placeholder like ``[EMAIL]``.

    All rows are kept. Overlapping spans share one placeholder, null text stays null, and other columns are unchanged.
    """
    redacted = make_text_udf(
        partial(_redact, tagger=tagger, confidence=confidence), "string"
    )(whole_text())
    return docs.withColumn("text", F.when(F.isnotnull("text"), redacted))


def _find_pii_spans(
    texts: pa.Array, tagger: SkipChainTagger, confidence: float
) -> list[list[Span]]:
    strings = texts.to_pylist()
    spans_by_row = [[] for _ in strings]
    for kind, (pattern, skip_pattern, is_valid) in _PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = re.finditer(pattern + skip_pattern, strings[row])
            spans_by_row[row] += [
                Span(kind, *match.span())
                for match in matches
                if match[1] and is_valid(match[1])
            ]

    for spans, tagger_spans in zip(
        spans_by_row, tagger.tag(strings, confidence), strict=True
    ):
        spans.sort(key=lambda span: span.start)
        starts, max_ends = [span.start for span in spans], list(
            accumulate((span.end for span in spans), max, initial=0)
        )
        spans += [
            span
            for span in tagger_spans
            if max_ends[bisect_left(starts, span.end)] <= span.start
        ]
        spans.sort(key=lambda span: span.start)
    return spans_by_row


def _redact(texts: pa.Array, tagger: SkipChainTagger, confidence: float) -> pa.Array:
    redacted = []
    for text, spans in zip(
        texts.to_pylist(), _find_pii_spans(texts, tagger, confidence), strict=True
    ):
        parts, cursor = [], 0
        for kind, start, end in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        redacted.append("".join([*parts, text[cursor:]]))
    return pa.array(redacted, pa.string())
