"""PII detection: find candidate spans by regex, validate them, and score them by context.

Detection is a single column expression, so it needs no Python on the executors and no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.tables import let, null_to_empty

CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3

# Words suggesting that a nearby number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = (
    "build|imei|invoice|isbn|order|reference|serial|sku|ticket|tracking|version"
)


@dataclass(frozen=True)
class Detector:
    """Detection rule for one kind of PII.

    ``pattern`` is a Java regular expression, run only on texts that match the cheap ``hint``
    prefilter. A validated match scores ``prior``, adjusted up near one of the ``context`` words and
    down near a negative context word. A ``base`` kind is reported regardless of its score.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    prior: float
    context: str
    base: bool = False
    hint: str = "[0-9]"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: F.length(_extract_digits(match)).between(
        min_digits, max_digits
    )


def _luhn_validator(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    def weight_digit(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (position % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    def validate(match: Column) -> Column:
        values = F.transform(
            F.split(F.reverse(_extract_digits(match)), ""), weight_digit
        )
        total = F.aggregate(values, F.lit(0), lambda acc, value: acc + value)
        return F.when(
            _digit_count_validator(min_digits, max_digits)(match), total % 10 == 0
        ).otherwise(False)

    return validate


def _passes_mod_97(match: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    remainder = F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)
    return F.length(rotated).between(15, 34) & (remainder == 1)


def _has_valid_octets(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _pattern_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda match: match.rlike(f"^(?:{pattern})$")


# Quantifiers are possessive, and a match may only begin at the start of a run of its first
# character class, or where the previous match ended. The matches are the same as with the plain
# patterns, but a run of a million letters or digits takes linear time and constant stack space.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        prior=0.8,
        context="contact|e-?mail|mailto|reply",
        base=True,
        hint="@",
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _has_valid_octets,
        prior=0.6,
        context="address|client|host|ip|login|server",
        base=True,
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _luhn_validator(16, 19),
        prior=0.7,
        context="card|credit|cvv|debit|mastercard|visa",
        base=True,
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _digit_count_validator(8, 15),
        prior=0.7,
        context="call|fax|mobile|phone|tel|telephone",
        base=True,
        hint=r"\+",
    ),
    Detector(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)(?!\w)",
        _passes_mod_97,
        prior=0.85,
        context="account|bank|bic|iban|transfer",
    ),
    Detector(
        "short_card",
        r"\+?[0-9](?:[ -]?[0-9])++",
        lambda match: ~match.startswith("+") & _luhn_validator(13, 15)(match),
        prior=0.4,
        context="amex|card|credit|cvv|debit|diners|visa",
    ),
    Detector(
        "local_phone",
        r"[+(0-9][ ().0-9-]+[0-9]",
        lambda match: _pattern_validator(
            r"(\(\d{2,5}\) ?|\d{2,5}[ .-])\d{3,4}[ .-]?\d{3,4}"
        )(match),
        prior=0.3,
        context="call|fax|mobile|phone|tel|telephone",
    ),
    Detector(
        "ssn",
        r"(?<![0-9+-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _pattern_validator(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
        prior=0.4,
        context="social security|ssn|taxpayer",
    ),
)


def detect_pii(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, min_score: float = 0.5
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of (kind, start, end, score), for every row.

    Spans are ordered by kind, following ``detectors``, then by start. Offsets are in code points
    and ends are exclusive. Matches of one kind are leftmost and non-overlapping, and substrings of
    a match that fails validation are not retried. Spans of different kinds may overlap. Spans of
    non-base kinds must score at least ``min_score``.

    A null or empty text has no spans, and long texts are searched in full. Null ids and duplicate
    rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    text = null_to_empty("text")
    span_arrays = [_detect_spans(text, detector, min_score) for detector in detectors]
    return docs.select(
        "doc_id", F.flatten(F.array_compact(F.array(*span_arrays))).alias("spans")
    )


def _detect_spans(text: Column, detector: Detector, min_score: float) -> Column:
    """Return the detector's spans, or null if there are no candidate matches.

    Spark's regex functions don't return match offsets, so they are computed as cumulative lengths
    of the matches and the gaps between them. The gaps also provide each match's context.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            score = _score_match(detector, gaps[i], gaps[i + 1])
            span = F.struct(
                F.lit(detector.kind).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                score.alias("score"),
            )
            should_report = F.lit(detector.base) | (score >= min_score)
            return F.when(detector.confirms(matches[i]) & should_report, span)

        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.array_compact(
            F.transform(_prefix_sums(lengths, F.size(matches)), build_span)
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.split(text, detector.pattern)
        return F.when(
            F.size(matches) > 0, let(gaps, lambda gaps: build_spans(matches, gaps))
        )

    candidates = F.regexp_extract_all(text, F.lit(detector.pattern), 0)
    return F.when(text.rlike(detector.hint), let(candidates, locate_matches))


def _score_match(detector: Detector, before: Column, after: Column) -> Column:
    context_chars = F.lit(CONTEXT_CHARS)
    context = F.concat_ws(
        " ", F.right(before, context_chars), F.left(after, context_chars)
    )

    def has_keyword(keywords: str) -> Column:
        return context.rlike(rf"(?i)\b(?:{keywords})\b").cast("int")

    delta = CONTEXT_WEIGHT * (
        has_keyword(detector.context) - has_keyword(_NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), detector.prior + delta)), 2
    )


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute prefix sums in log2(count) passes; appending one element at a time is quadratic."""

    def scan_step(sums: Column, level: Column) -> Column:
        offset = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            sums, lambda total, i: total + F.zeroifnull(F.get(sums, i - offset))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(count).cast("int")), values, scan_step
    )
