"""PII detection and redaction using only built-in Spark functions.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and context
words adjust their scores. Everything runs as a single per-row expression with no shuffle. The cost
is near linear in the text length, regardless of the number of spans.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from re import escape

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    forall,
    get,
    greatest,
    least,
    left,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from floorpulse.functions.values import ColumnOrName
from floorpulse.llm.texts import sanitize_text

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.3, 0.2

SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string, score: double>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    A match of `pattern` (a Java regex that must not match the empty string) that passes `is_valid`
    gets the base `score`. A nearby `supporting` word adds `SUPPORT`, and a nearby `doubting` word
    subtracts `DOUBT`. Every match must contain a character from the character class `clue`, which
    acts as a prefilter to skip the search for most texts.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    supporting: Sequence[str] = ()
    doubting: Sequence[str] = ()
    clue: str = "0-9"


def passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    return (
        aggregate(transform(split(reverse(digits), ""), weight_digit), lit(0), _add)
        % 10
        == 0
    )


def passes_mod_97(iban: Column) -> Column:
    """Validate the ISO 7064 checksum of an IBAN without spaces, mapping letters to 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(match: Column) -> Column:
    return when(
        F.length(_extract_digits(match)).between(14, 19),
        passes_luhn(_extract_digits(match)),
    )


# Country codes by IBAN length.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}
_IBAN_FORMS = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_LENGTHS.items()
)
_PHONE_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_REFERENCE_WORDS = ("order", "invoice", "serial", "tracking", "part", "isbn")

# Lookbehinds and possessive quantifiers keep Java regex matching linear and avoid stack overflows on
# long alphanumeric runs. A base score of at least MIN_SCORE + DOUBT is reported regardless of context.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
        score=0.8,
        supporting=("email", "mail", "contact", "courriel", "correo"),
        doubting=("ssh", "git"),
        clue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip,
        score=0.7,
        supporting=("ip", "address", "host", "client", "login"),
        doubting=("version", "release", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){13,}+",
        _is_card,
        score=0.7,
        supporting=(
            "card",
            "credit",
            "visa",
            "mastercard",
            "kreditkarte",
            "carte",
            "tarjeta",
        ),
        doubting=_REFERENCE_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(10, 15),
        score=0.7,
        supporting=_PHONE_WORDS,
        doubting=_REFERENCE_WORDS,
    ),
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{_IBAN_FORMS})(?![A-Za-z0-9])",
        lambda match: passes_mod_97(replace(match, lit(" "))),
        score=0.8,
        supporting=("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000"),
        score=0.3,
        supporting=("ssn", "social security"),
        doubting=_REFERENCE_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        lambda match: _extract_digits(match).rlike("^[2-9][0-9]{2}[2-9]"),
        score=0.3,
        supporting=_PHONE_WORDS,
        doubting=_REFERENCE_WORDS,
    ),
)


def find_pii_spans(
    text: ColumnOrName,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans (`start`, `end`, `kind`, `score`) that score at least `min_score`.

    Offsets are zero-based code point positions, with `end` exclusive. Matches of the same kind are
    leftmost and non-overlapping, and substrings of a match that fails validation are not retried.
    Spans of different kinds may overlap. Spans are sorted by `start`, with ties broken by the order
    of `recognizers`. Null or empty text produces no spans.
    """

    def search(text: Column) -> Column:
        candidates = _let(
            _encode_utf32(text),
            lambda utf32: concat(
                *[
                    _find_recognizer_spans(text, utf32, r, rank)
                    for rank, r in enumerate(recognizers)
                ]
            ),
        )
        accepted_spans = sort_array(
            F.filter(candidates, lambda span: span["score"] >= min_score)
        )
        passes_prefilter = text.rlike(
            f"[{''.join(sorted({r.clue for r in recognizers}))}]"
        )
        spans = transform(accepted_spans, lambda span: span.dropFields("rank"))
        return when(passes_prefilter, spans).otherwise(array().cast(SPANS_SCHEMA))

    return _let(sanitize_text(text), search)


def redact_spans(text: ColumnOrName, spans: Column) -> Column:
    """Replace each span with a `[KIND]` placeholder. Overlapping spans share the first span's placeholder.

    Text without spans, including null text, is returned unchanged.
    """

    def replace_spans(spans: Column, utf32: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= prev_end,
                concat(_slice_utf32(utf32, prev_end, span["start"]), placeholder),
            )

        suffix = _slice_utf32(
            utf32, element_at(max_ends, -1), (F.length(utf32) / 4).cast("int")
        )
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    def redact(spans: Column) -> Column:
        ends = _prefix_scan(transform(spans, lambda span: span["end"]), greatest)
        utf32 = _encode_utf32(sanitize_text(text))
        redacted = _let(
            utf32,
            lambda utf32: _let(
                ends, lambda max_ends: replace_spans(spans, utf32, max_ends)
            ),
        )
        return coalesce(when(size(spans) > 0, redacted), text)

    return _let(spans, redact)


def redact_documents(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Redact PII in the full `text` of every row, preserving duplicate rows and all other columns.

    Null and empty texts are unchanged, and an empty input produces an empty DataFrame.
    """
    return documents.withColumn(
        "text", redact_spans("text", find_pii_spans("text", recognizers, min_score))
    )


def _find_recognizer_spans(
    text: Column, utf32: Column, recognizer: Recognizer, rank: int
) -> Column:
    """Return one recognizer's validated spans, deriving offsets from cumulative match and gap lengths."""

    def build_span(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        before = _slice_utf32(utf32, start - CONTEXT_CHARS, start)
        after = _slice_utf32(utf32, end, end + CONTEXT_CHARS)
        score = _let(
            concat_ws("\n", before, after), lambda context: _score(recognizer, context)
        )
        fields = {
            "start": start,
            "rank": lit(rank),
            "end": end,
            "kind": lit(recognizer.kind),
            "score": score,
        }
        return when(
            recognizer.is_valid(match),
            struct(*[v.alias(name) for name, v in fields.items()]),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, recognizer.pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.filter(
            zip_with(matches, _prefix_scan(lengths, _add), build_span),
            lambda span: span.isNotNull(),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return _let(regexp_extract_all(text, lit(recognizer.pattern), 0), locate_matches)


def _score(recognizer: Recognizer, context: Column) -> Column:
    score = lit(recognizer.score)
    for words, adjustment in (
        (recognizer.supporting, SUPPORT),
        (recognizer.doubting, -DOUBT),
    ):
        if words:
            has_context_word = context.rlike(
                rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(escape, words))})(?!\p{{L}})"
            )
            score += when(has_context_word, adjustment).otherwise(0.0)
    return F.round(least(score, lit(1.0)), 6)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark does not eliminate common subexpressions in lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def _add(one: Column, other: Column) -> Column:
    return one + other


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of a non-empty array of non-negative integers in O(log n) passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        passes = sequence(lit(0), log2(size(values)).cast("int"))
        return aggregate(
            transform(passes, lambda k: F.pow(2, k).cast("int")), values, scan_step
        )

    return _let(values.cast("array<int>"), scan)


def _encode_utf32(text: Column) -> Column:
    """Encode text as UTF-32 (four bytes per code point) for constant-time access by offset."""
    return encode(text, "UTF-32")


def _slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
    start = greatest(start, lit(0))
    # The decoder strips a leading byte order mark (BOM), so prepend one to preserve any BOM in the text.
    with_bom = concat(
        lit(BOM_UTF32_BE), substring(utf32, start * 4 + 1, (end - start) * 4)
    )
    return decode(with_bom, "UTF-32")
