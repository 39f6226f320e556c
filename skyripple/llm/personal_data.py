"""Finding personal data with built-in SQL functions alone, in one pass and without a shuffle.

Regular expressions propose spans, validators such as the Luhn and mod-97 checksums confirm them,
and the words around a span raise or lower its score.

The work stays close to linear in a text's length, however many spans it holds: no pattern
backtracks far or recurses, offsets come from one scan over the lengths of matches and gaps, and
excerpts are cut from fixed-size chunks rather than counted from the start of the text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    least,
    lit,
    log2,
    nvl,
    regexp_extract_all,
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

from skyripple.llm import validators

# Words within this many code points of a span are its context, and move its score by this much.
CONTEXT_LENGTH, CONTEXT_WEIGHT = 40, 0.35
_CHUNK_LENGTH = 256


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data. Its `pattern` is a Java regular expression that is never empty."""

    kind: str
    pattern: str
    # The score of a confirmed match without any telling word nearby.
    score: float
    confirms: Callable[[Column], Column] | None = None
    # Words, separated by spaces, that make this kind more likely or less likely.
    supporting: str = ""
    opposing: str = ""
    # Whether a confirmed match is reported whatever its score and whatever it overlaps.
    always: bool = False
    # Text that every match holds. Texts without it are not searched.
    needs: str = ""


def _with_token_boundaries(pattern: str) -> str:
    return rf"(?<![0-9A-Za-z])(?:{pattern})(?![0-9A-Za-z])"


def _with_number_boundaries(pattern: str) -> str:
    """Matches that are no part of a longer number, not even behind a point or a dash."""
    return rf"(?=[0-9(])(?<![0-9][.-]){_with_token_boundaries(pattern)}(?![.-][0-9])"


def _iban_pattern() -> str:
    """Each country's number has a fixed length, so a following word is never taken for its end."""
    shapes = (
        rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[0-9A-Z]){{{length - 4}}}"
        for length, countries in validators.IBAN_COUNTRIES_BY_LENGTH.items()
    )
    return "(?=[A-Z]{2}[0-9]{2})" + _with_token_boundaries("|".join(shapes))


_LOCAL_PART = "[A-Za-z0-9._%+-]"
_CARD_CONTEXT_WORDS = (
    "card credit debit visa mastercard amex cvv expires carte karte kreditkarte tarjeta"
)
_PHONE_CONTEXT_WORDS = (
    "phone telephone tel mobile cell call fax téléphone telefon teléfono móvil"
)
_NETWORK_CONTEXT_WORDS = (
    "ip ipv4 ipv6 address host client server login adresse dirección"
)
_CATALOGUE_CONTEXT_WORDS = "order invoice tracking isbn serial sku part"

RECOGNIZERS = (
    Recognizer(
        "email",
        # An address starts where a run of its characters does, or where the last one ended.
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.85,
        supporting="email mail mailto contact courriel correo",
        always=True,
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        score=0.6,
        confirms=validators.is_ipv4,
        supporting=_NETWORK_CONTEXT_WORDS,
        opposing="version release build section chapter",
        always=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){13,}+",
        score=0.65,
        confirms=validators.is_card_number,
        supporting=_CARD_CONTEXT_WORDS,
        opposing=_CATALOGUE_CONTEXT_WORDS,
        always=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.65,
        confirms=validators.is_international_phone,
        supporting=_PHONE_CONTEXT_WORDS,
        always=True,
        needs="+",
    ),
    Recognizer(
        "iban",
        _iban_pattern(),
        score=0.9,
        confirms=validators.passes_mod97,
        supporting="iban account bank transfer konto compte cuenta",
    ),
    Recognizer(
        # A card number that runs on into other digits, such as its expiry date or a second card.
        "embedded_card",
        _with_token_boundaries(
            r"[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})"
        ),
        score=0.3,
        confirms=validators.is_card_number,
        supporting=_CARD_CONTEXT_WORDS,
        opposing=_CATALOGUE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        _with_number_boundaries(r"[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}"),
        score=0.3,
        confirms=validators.is_social_security_number,
        supporting="ssn social taxpayer",
        opposing=_CATALOGUE_CONTEXT_WORDS,
    ),
    Recognizer(
        "routing_number",
        _with_number_boundaries("[0-9]{9}"),
        score=0.2,
        confirms=validators.is_routing_number,
        supporting="routing aba rtn",
    ),
    Recognizer(
        "national_phone",
        _with_number_boundaries(
            r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|0[1-9](?:[ ./-]?[0-9]){7,10}"
        ),
        score=0.3,
        supporting=_PHONE_CONTEXT_WORDS,
        opposing=_CATALOGUE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{0,4}+(?![\w:]|\.[0-9])",
        score=0.6,
        confirms=validators.is_ipv6,
        supporting=_NETWORK_CONTEXT_WORDS,
        needs=":",
    ),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often a lambda refers to it."""
    return transform(array(value), lambda bound: use(bound))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each of some non-negative integers combined with all before it, by doubling the distance."""

    def reach_back(partial: Column, step: Column) -> Column:
        distance = F.pow(2, step).cast("int")
        return transform(
            partial,
            lambda own, at: combine(own, nvl(get(partial, at - distance), lit(0))),
        )

    def scan(start: Column) -> Column:
        steps = sequence(lit(0), log2(size(start) + 1).cast("int"))
        return aggregate(steps, start, reach_back)

    return _let(values.cast("array<int>"), scan)


def _chunks(text: Column) -> Column:
    return regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_LENGTH}}}"), 0)


def _chunked_substring(chunks: Column, start: Column, end: Column) -> Column:
    """The code points from `start` up to `end` of the text that was cut into `chunks`."""
    start = greatest(start, lit(0))
    length = greatest(end - start, lit(0))
    first, more = ((n / _CHUNK_LENGTH).cast("int") for n in (start, length))
    around = array_join(F.slice(chunks, first + 1, more + 2), "")
    return substring(around, start % _CHUNK_LENGTH + 1, length)


def _find_validated_matches(
    text: Column, recognizer: Recognizer, number: int
) -> Column:
    """`start`, `end` and the recognizer's `number` of each confirmed match; null without any."""

    def locate(matches: Column) -> Column:
        gaps = split(text, recognizer.pattern)
        strides = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )

        def span(match: Column, end: Column) -> Column:
            confirmed = (
                recognizer.confirms(match) if recognizer.confirms else match.isNotNull()
            )
            fields = {"start": end - F.length(match), "end": end, "number": lit(number)}
            return when(
                confirmed, struct(*(v.alias(name) for name, v in fields.items()))
            )

        return when(
            size(matches) > 0, zip_with(matches, _prefix_scan(strides, add), span)
        )

    matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
    return when(text.contains(recognizer.needs), array_compact(_let(matches, locate)))


def _score(recognizer: Recognizer, context: Column) -> Column:
    score = lit(recognizer.score)
    for words, sign in ((recognizer.supporting, 1), (recognizer.opposing, -1)):
        if words:
            listed = "|".join(rf"\Q{word}\E" for word in words.split())
            is_near = context.rlike(rf"(?iu)(?<!\p{{L}})(?:{listed})(?!\p{{L}})")
            score += sign * CONTEXT_WEIGHT * is_near.cast("int")
    return F.round(greatest(least(score, lit(1.0)), lit(0.0)), 6)


def _sort_spans(spans: Column, *keys: Callable[[Column], Column]) -> Column:
    keyed = transform(
        spans, lambda s: struct(*(key(s) for key in keys), s.alias("span"))
    )
    return sort_array(keyed)["span"]


def _score_and_filter_spans(
    text: Column, spans: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    """Score confirmed spans by their context, and keep those that are worth reporting."""

    def of_recognizer(span: Column, value: Callable[[Recognizer], object]) -> Column:
        cases = (
            when(span["number"] == n, value(each)) for n, each in enumerate(recognizers)
        )
        return coalesce(*cases)

    def scored(chunks: Column, span: Column) -> Column:
        before = _chunked_substring(
            chunks, span["start"] - CONTEXT_LENGTH, span["start"]
        )
        after = _chunked_substring(chunks, span["end"], span["end"] + CONTEXT_LENGTH)
        score = _let(
            concat_ws(" ", before, after),
            lambda context: of_recognizer(span, lambda each: _score(each, context)),
        )
        return struct(
            of_recognizer(span, lambda each: each.kind).alias("kind"),
            *(span[name].alias(name) for name in ("start", "end", "number")),
            score.alias("score"),
            of_recognizer(span, lambda each: each.always).alias("always"),
        )

    def outermost(ordered: Column) -> Column:
        def stands_out(reached: Column) -> Column:
            return F.filter(
                ordered,
                lambda s, at: s["always"]
                | (at == 0)
                | (s["end"] > get(reached, at - 1)),
            )

        return _let(_prefix_scan(ordered["end"], greatest), stands_out)

    rated = _let(
        _chunks(text), lambda chunks: transform(spans, lambda s: scored(chunks, s))
    )
    likely = F.filter(rated, lambda s: s["always"] | (s["score"] >= min_score))
    nested = _sort_spans(
        likely, lambda s: s["start"], lambda s: -s["end"], lambda s: s["number"]
    )
    kept = _sort_spans(
        _let(nested, outermost), lambda s: s["start"], lambda s: s["number"]
    )
    return transform(kept, lambda s: s.dropFields("number", "always"))


def detect_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """The spans of `find_personal_data`, for any text column."""
    found = (
        _find_validated_matches(text, recognizer, n)
        for n, recognizer in enumerate(recognizers)
    )
    return _let(
        flatten(array_compact(array(*found))),
        lambda spans: when(size(spans) == 0, array()).otherwise(
            _score_and_filter_spans(text, spans, recognizers, min_score)
        ),
    )


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add `spans`: the `kind`, `start`, `end` and `score` (0 to 1) of each piece of personal data.

    Offsets count code points from 0, end excluded. Spans are ordered by start, and ties as the
    recognizers are listed. Each recognizer takes its leftmost matches that do not overlap, and a
    match that its validator refuses is not tried again in part. E-mail addresses, IPv4 addresses,
    cards and international phone numbers are always reported. Other kinds need `min_score`, and
    are left out where they lie within another span.

    Rows are judged alone, so repeated rows stay and an empty table stays empty. A null or empty
    text has no spans. A task holds a few copies of one text at a time.
    """
    return docs.withColumn(
        "spans", detect_pii_spans(col("text"), recognizers, min_score)
    )


def redact(found: DataFrame) -> DataFrame:
    """In the result of `find_personal_data`, replace each span of `text` by `[KIND]`.

    A span that ends within an earlier one gets no mark of its own. A null text stays null, and
    `spans` keeps the offsets of the original text.
    """
    text, spans = col("text"), col("spans")

    def rewrite(chunks: Column, reached: Column) -> Column:
        def up_to_mark(span: Column, at: Column) -> Column:
            done = nvl(get(reached, at - 1), lit(0))
            mark = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["end"] > done,
                concat(_chunked_substring(chunks, done, span["start"]), mark),
            )

        marked = array_join(transform(spans, up_to_mark), "")
        return concat(marked, substr(text, array_max(reached) + 1))

    reach = _prefix_scan(spans["end"], greatest)
    redacted = _let(
        _chunks(text), lambda chunks: _let(reach, lambda ends: rewrite(chunks, ends))
    )
    return found.withColumn("text", when(size(spans) > 0, redacted).otherwise(text))
