"""Detect and redact personal data (PII) using only built-in Spark functions, with no Python UDFs or shuffles.

A regular expression finds candidate spans, a validator such as Luhn or mod 97 confirms them, and context words raise
or lower their score. Every pattern runs in linear time, even on very long runs of letters or digits.
"""

import codecs
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import text_or_empty

CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
CONTEXT_WEIGHT = 0.3
# Words that mark a nearby number as something other than personal data.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "release",
    "invoice",
    "isbn",
    "serial",
    "sku",
    "tracking",
)

_SPANS_SCHEMA = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"
_CHUNK_SIZE = 128


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    Matches of ``pattern`` that pass ``valid`` get the base ``score``, which ``context`` words boost. A ``mandatory``
    kind is reported regardless of its score. Texts containing none of the ``needs`` characters are skipped.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: tuple[str, ...]
    mandatory: bool = False
    needs: str = "0123456789"


def passes_luhn(number: Column) -> Column:
    """Return whether a card number has a valid Luhn check digit."""
    digits = F.split(F.reverse(_extract_digits(number)), "")
    weighted = F.transform(
        digits, lambda digit, index: (F.ascii(digit) - ord("0")) * (1 + index % 2)
    )
    return (
        F.aggregate(
            weighted, F.lit(0), lambda acc, x: acc + x - 9 * (x > 9).cast("int")
        )
        % 10
        == 0
    )


def passes_mod_97(iban: Column) -> Column:
    """Return whether an IBAN equals 1 mod 97, with its first four characters moved last and A-Z mapped to 10-35."""
    rotated = F.regexp_replace(F.replace(iban, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    values = F.transform(
        F.split(rotated, ""), lambda character: F.conv(character, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            values,
            F.lit(0),
            lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97,
        )
        == 1
    )


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _digit_count_between(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: F.length(_extract_digits(match)).between(
        min_digits, max_digits
    )


def _is_card_number(match: Column) -> Column:
    return F.when(_digit_count_between(14, 19)(match), passes_luhn(match)).otherwise(
        False
    )


def _is_ipv4_address(match: Column) -> Column:
    return match.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|$)){4}$")


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|0000$")


_CARD_CONTEXT_WORDS = (
    "card",
    "visa",
    "mastercard",
    "amex",
    "credit",
    "debit",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        0.8,
        ("email", "mail", "contact", "courriel", "correo"),
        mandatory=True,
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4_address,
        0.6,
        ("ip", "address", "host", "client"),
        mandatory=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card_number,
        0.7,
        _CARD_CONTEXT_WORDS,
        mandatory=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _digit_count_between(10, 15),
        0.6,
        _PHONE_CONTEXT_WORDS,
        mandatory=True,
        needs="+",
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}[0-9])?)\b",
        passes_mod_97,
        0.8,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        _is_valid_ssn,
        0.4,
        ("ssn", "social security"),
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+][ .(-]{0,2})"
        r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}(?![0-9])",
        _digit_count_between(9, 12),
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    # A card number directly followed by its expiry date or security code, so the full digit run fails validation.
    Recognizer(
        "leading_card",
        r"(?=[2-6])(?<![0-9][ -]?)[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?=[ -][0-9])",
        passes_luhn,
        0.5,
        _CARD_CONTEXT_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``spans`` column with the ``(kind, start, end, score)`` of each personal data match in ``text``.

    Offsets are in code points, end exclusive. Spans are sorted by start, with ties broken by ``recognizers`` order.
    Spans of the same kind are leftmost matches and never overlap; spans of different kinds may.

    A null or empty text has no spans. Texts are never truncated, and duplicate rows are processed independently.
    Other columns pass through, but an existing ``spans`` column is replaced. Empty input produces empty output.
    """
    return docs.withColumn(
        "spans", detect_spans(text_or_empty(), recognizers, min_score)
    )


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each personal data span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Texts without spans, including nulls, and all other columns are left unchanged.
    """
    edits_expr = build_redaction_edits(
        detect_spans(text_or_empty(), recognizers, min_score)
    )
    return docs.withColumn(
        "text", _let(edits_expr, lambda edits: _apply_text_edits(F.col("text"), edits))
    )


def detect_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Build the ``spans`` expression of :func:`find_personal_data` for any non-null text column."""
    prefilters = list(dict.fromkeys(recognizer.needs for recognizer in recognizers))

    def run_recognizers(hits: Column) -> Column:
        empty = F.array().cast(_SPANS_SCHEMA)
        spans_by_kind = [
            F.when(
                hits[prefilters.index(recognizer.needs)],
                _spans(text, recognizer, rank, min_score),
            ).otherwise(empty)
            for rank, recognizer in enumerate(recognizers)
        ]
        fields = ("kind", "start", "end", "score")
        sorted_spans = F.sort_array(F.concat(*spans_by_kind))
        return F.transform(
            sorted_spans,
            lambda span: F.struct(*[span[name].alias(name) for name in fields]),
        )

    return _let(
        F.array(*[text.rlike(rf"[\Q{characters}\E]") for characters in prefilters]),
        run_recognizers,
    )


def build_redaction_edits(spans: Column) -> Column:
    """Build the ``(start, end, replacement)`` edits that redact ``spans``, clipped so none overlaps an earlier one."""

    def to_edits(items: Column, max_ends: Column) -> Column:
        clipped = F.transform(
            items,
            lambda span, index: F.struct(
                F.greatest(span["start"], F.get(max_ends, index - 1)).alias("start"),
                span["end"].alias("end"),
                F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">")).alias(
                    "replacement"
                ),
            ),
        )
        return F.filter(clipped, lambda edit: edit["start"] < edit["end"])

    return _let(
        spans,
        lambda items: _let(
            _cumulative_scan(items["end"], F.greatest),
            lambda ends: to_edits(items, ends),
        ),
    )


def _spans(text: Column, recognizer: Recognizer, rank: int, min_score: float) -> Column:
    """Find one recognizer's spans. Spark returns no match offsets, so they are derived from match and gap lengths."""

    def build_span(match: Column, end: Column, utf32: Column) -> Column:
        start = end - F.length(match)
        left_context = _slice_utf32(
            utf32, F.greatest(start - CONTEXT_BEFORE, F.lit(0)), start
        )
        context = F.concat_ws(
            " ", left_context, _slice_utf32(utf32, end, end + CONTEXT_AFTER)
        )
        boost = _contains_any_word(context, recognizer.context) - _contains_any_word(
            context, NEGATIVE_CONTEXT_WORDS
        )
        score = F.greatest(
            F.lit(0.0),
            F.least(F.lit(1.0), F.round(recognizer.score + CONTEXT_WEIGHT * boost, 6)),
        )
        return F.struct(start, F.lit(rank), end, F.lit(recognizer.kind), score)

    def locate_matches(parts: Column) -> Column:
        matches, gaps = parts[0], parts[1]
        lengths = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        ends = _cumulative_scan(lengths, operator.add)
        candidates = F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(match.alias("match"), end.alias("end")),
        )
        return F.filter(candidates, lambda x: recognizer.valid(x["match"]))

    def score_matches(matches: Column) -> Column:
        encoded = F.when(F.size(matches) > 0, F.encode(text, "UTF-32"))
        return _let(
            encoded,
            lambda utf32: F.transform(
                matches, lambda x: build_span(x["match"], x["end"], utf32)
            ),
        )

    text_parts = F.array(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0),
        F.split(text, recognizer.pattern),
    )
    threshold = 0.0 if recognizer.mandatory else min_score
    return F.filter(
        _let(_let(text_parts, locate_matches), score_matches).cast(_SPANS_SCHEMA),
        lambda span: span["score"] >= threshold,
    )


def _contains_any_word(text: Column, words: Sequence[str]) -> Column:
    alternatives = "|".join(rf"\Q{word}\E" for word in words)
    return (
        text.rlike(rf"(?iU)\b(?:{alternatives})\b").cast("int") if words else F.lit(0)
    )


def _slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
    """Slice UTF-32 text by code point. Indexing is constant-time, whereas UTF-8 needs a scan from the start."""
    # The decoder strips one leading byte order mark, so prepend one to preserve any that belongs to the text.
    with_bom = F.concat(
        F.lit(codecs.BOM_UTF32_BE), F.substring(utf32, 4 * start + 1, 4 * (end - start))
    )
    return F.decode(with_bom, "UTF-32")


def _apply_text_edits(text: Column, edits: Column) -> Column:
    def rebuild_text(utf32: Column) -> Column:
        segments = F.transform(
            edits,
            lambda edit, index: F.concat(
                _slice_utf32(
                    utf32,
                    F.coalesce(F.get(edits, index - 1)["end"], F.lit(0)),
                    edit["start"],
                ),
                edit["replacement"],
            ),
        )
        return F.concat(
            F.array_join(segments, ""),
            _slice_utf32(utf32, F.element_at(edits, -1)["end"], F.length(text)),
        )

    return F.when(
        F.size(edits) > 0, _let(F.encode(text, "UTF-32"), rebuild_text)
    ).otherwise(text)


def _cumulative_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima starting from 0. Appending copies the array, so long ones are scanned in chunks."""

    def accumulate(acc: Column, x: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), x)))

    def scan(values: Column) -> Column:
        return F.aggregate(values, F.array(F.lit(0)), accumulate)

    def scan_chunks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_CHUNK_SIZE))
        return F.transform(
            starts, lambda start: scan(F.slice(values, start, _CHUNK_SIZE))
        )

    def apply_prefixes(chunks: Column, prefixes: Column) -> Column:
        return F.transform(
            chunks,
            lambda chunk, index: F.transform(
                F.slice(chunk, 2, _CHUNK_SIZE), lambda x: combine(prefixes[index], x)
            ),
        )

    def merge_chunks(chunks: Column) -> Column:
        totals = F.transform(chunks, lambda chunk: F.element_at(chunk, -1))
        return F.flatten(
            _let(scan(totals), lambda prefixes: apply_prefixes(chunks, prefixes))
        )

    return _let(_let(numbers, scan_chunks), merge_chunks)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it on every reference."""
    return F.transform(F.array(value), body)[0]
