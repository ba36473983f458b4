"""PII detection using only column expressions, with no shuffle.

For each kind of PII, a regex finds candidate spans, a checksum or range check validates them, and nearby context
words raise or lower their score. Base kinds are reported regardless of score; the others must reach `MIN_SCORE`.

The patterns use possessive quantifiers and match only from the start of a run of their characters. They find the
same spans as the naive patterns, but in linear time and constant stack space, even on a megabyte of digits.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    flatten,
    forall,
    isnotnull,
    least,
    left,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from afterbell.llm.corpus import let, select_texts

MIN_SCORE = 0.5
SPAN_TYPE = "struct<start: int, rank: int, end: int, kind: string, score: double, base: boolean>"

_CONTEXT_CHARACTERS = 40
_CONTEXT_WEIGHT = 0.3
# Words that suggest a nearby number is not PII.
_NEGATIVE_CONTEXT_WORDS = (
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)
_PREFIX_SUM_BLOCK_SIZE = 128


def _digits(span: Column) -> Column:
    return regexp_replace(span, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    return _array_sum(transform(split(reverse(digits), ""), weight_digit)) % 10 == 0


def _is_card(span: Column) -> Column:
    return F.length(_digits(span)).between(14, 19) & _passes_luhn(_digits(span))


def _is_iban(span: Column) -> Column:
    """Validate an IBAN's length and ISO 7064 checksum.

    With the first four characters moved to the end and letters mapped to 10-35, the number must equal 1 modulo 97.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    compact = replace(span, lit(" "), lit(""))
    rotated = concat(substr(compact, lit(5)), substring(compact, 1, 4))
    return F.length(compact).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), update_remainder) == 1
    )


def _is_ipv4(span: Column) -> Column:
    return forall(
        split(span, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_ipv6(span: Column) -> Column:
    n_groups = regexp_count(span, lit("[^:]+"))
    n_double_colons = regexp_count(span, lit(":(?=:)"))
    return when(n_double_colons == 0, n_groups == 8).otherwise(
        (n_double_colons == 1) & n_groups.between(3, 7)
    )


def _has_phone_length(span: Column) -> Column:
    return F.length(_digits(span)).between(10, 15)


def _is_ssn(span: Column) -> Column:
    return ~span.rlike("^(000|666|9)|-00-|0000$")


@dataclass(frozen=True)
class Recognizer:
    """The pattern, validator and scoring settings for one kind of PII."""

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    context_words: Sequence[str]
    # Cheap prefilter regex. It must match every text that contains a valid span.
    sign: str
    base: bool = False


_CARD_WORDS = ("amex", "card", "credit", "debit", "mastercard", "visa")
_PHONE_WORDS = ("call", "cell", "fax", "mobile", "phone", "tel", "telephone")
_ADDRESS_WORDS = ("address", "client", "host", "ip", "server")
_FOUR_DIGITS = "[0-9]{4}"
_CARD_NUMBER = r"(?<![0-9])(?:3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}|[2-6][0-9]{3}(?:[ -]?[0-9]{4}){3})(?![0-9])"
_EXPIRY_DATE = r"(?:[ -]?[0-9]){4}|[ -][01]?[0-9]/[0-9]{2}"
# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# Fixed lengths keep trailing capitals and digits out of the match. The fallback for other countries matches greedily.
_IBAN_FORMS = [
    *(
        f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    ),
    "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
]

RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirms=isnotnull,
        score=0.8,
        context_words=("contact", "email", "mail", "mailto"),
        sign="@",
        base=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4,
        0.6,
        _ADDRESS_WORDS,
        r"[0-9]\.[0-9]",
        base=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card,
        0.7,
        _CARD_WORDS,
        "[0-9][0-9 -]{13}",
        base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _has_phone_length,
        0.7,
        _PHONE_WORDS,
        r"\+[0-9]",
        base=True,
    ),
    # A card number next to other digits, such as its expiry date. The combined run is too long to pass as a `card`.
    Recognizer(
        kind="pan",
        pattern=rf"(?<=[0-9]{{4}}[ -]){_CARD_NUMBER}|{_CARD_NUMBER}(?={_EXPIRY_DATE})",
        confirms=_is_card,
        score=0.5,
        context_words=_CARD_WORDS,
        sign="[0-9](?:[0-9 -]{19}|[0-9 -]{16}/)",
    ),
    Recognizer(
        kind="iban",
        pattern=rf"\b(?=[A-Z]{{2}}[0-9])(?:{'|'.join(_IBAN_FORMS)})\b",
        confirms=_is_iban,
        score=0.8,
        context_words=("account", "bank", "iban", "transfer"),
        sign="[A-Z]{2}[0-9]{2}",
    ),
    Recognizer(
        kind="ipv6",
        pattern=r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){3,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        confirms=_is_ipv6,
        score=0.6,
        context_words=_ADDRESS_WORDS,
        sign=":[0-9A-Fa-f]{0,4}:",
    ),
    # The last two kinds have no checksum, so they reach `MIN_SCORE` only with a context word nearby.
    Recognizer(
        kind="ssn",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirms=_is_ssn,
        score=0.3,
        context_words=("social security", "ssn", "taxpayer"),
        sign=f"-{_FOUR_DIGITS}",
    ),
    # A phone number without a country code. The first alternative consumes numbers that have one, to skip them.
    Recognizer(
        kind="tel",
        pattern=r"\+[0-9][ ().0-9-]++|(?<![\w-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        confirms=lambda span: ~span.startswith("+"),
        score=0.3,
        context_words=_PHONE_WORDS,
        sign=f"[0-9][ .-]{_FOUR_DIGITS}",
    ),
)
BASE_KINDS = [recognizer.kind for recognizer in RECOGNIZERS if recognizer.base]


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)


def _prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty array. Works in blocks because each append copies the array."""

    def append_sum(sums: Column, value: Column) -> Column:
        return array_append(sums, element_at(sums, -1) + value)

    def scan(values: Column, initial: Column) -> Column:
        return aggregate(values, array(initial), append_sum)

    def scan_blocks(blocks: Column) -> Column:
        def scan_from_offsets(offsets: Column) -> Column:
            return transform(
                blocks,
                lambda block, index: F.slice(
                    scan(block, offsets[index]), 2, _PREFIX_SUM_BLOCK_SIZE
                ),
            )

        return flatten(
            let(scan(transform(blocks, _array_sum), lit(0)), scan_from_offsets)
        )

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(lit(1), size(values), lit(_PREFIX_SUM_BLOCK_SIZE))
        return transform(
            starts, lambda start: F.slice(values, start, _PREFIX_SUM_BLOCK_SIZE)
        )

    return let(let(numbers, split_into_blocks), scan_blocks)


def _score(recognizer: Recognizer, text_before: Column, text_after: Column) -> Column:
    context_length = lit(_CONTEXT_CHARACTERS)
    context = concat_ws(
        " ", right(text_before, context_length), left(text_after, context_length)
    )

    def contains_any(words: Sequence[str]) -> Column:
        return context.rlike(rf"(?i)\b(?:{'|'.join(words)})\b").cast("int")

    context_score = contains_any(recognizer.context_words) - contains_any(
        _NEGATIVE_CONTEXT_WORDS
    )
    return F.round(
        least(lit(1.0), recognizer.score + _CONTEXT_WEIGHT * context_score), 2
    )


def _recognize_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return the validated spans for one recognizer.

    Spark does not return match offsets, so they are computed as prefix sums of the gap and match lengths.
    """

    def locate_spans(parts: Column) -> Column:
        matches, gaps = parts["matches"], parts["gaps"]

        def build_span(end: Column, index: Column) -> Column:
            score = _score(recognizer, gaps[index], gaps[index + 1])
            fields = [
                end - F.length(matches[index]),
                lit(rank),
                end,
                lit(recognizer.kind),
                score,
            ]
            candidate = struct(*fields, lit(recognizer.base)).cast(SPAN_TYPE)
            return when(recognizer.confirms(matches[index]), candidate)

        segment_lengths = transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return when(
            size(matches) > 0,
            array_compact(transform(_prefix_sums(segment_lengths), build_span)),
        )

    matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
    parts = struct(
        matches.alias("matches"), split(text, recognizer.pattern).alias("gaps")
    )
    return when(text.rlike(recognizer.sign), let(parts, locate_spans))


def pii_spans(text: Column, min_score: float = MIN_SCORE) -> Column:
    """Return the PII in a non-null text as an array of `SPAN_TYPE`, sorted by `start` and then recognizer `rank`.

    Offsets are zero-based code point indices, and `end` is exclusive. Matches of one kind are leftmost and do not
    overlap; a match that fails validation is dropped and not rescanned. Spans of different kinds may overlap.
    """
    spans_by_kind = array(
        *(
            _recognize_spans(text, recognizer, rank)
            for rank, recognizer in enumerate(RECOGNIZERS)
        )
    )
    spans = F.filter(
        flatten(array_compact(spans_by_kind)),
        lambda span: span["base"] | (span["score"] >= min_score),
    )
    return when(text.rlike("[0-9:@]"), sort_array(spans)).otherwise(array())


def find_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return `doc_id` and PII `spans` for every row, even with a null or duplicate id. An empty text has no spans."""
    return select_texts(docs).select(
        "doc_id", pii_spans(col("text"), min_score).alias("spans")
    )
