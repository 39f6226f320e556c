"""Column expressions that validate identifiers with checksums and range rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    forall,
    get,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    substr,
    transform,
    when,
)

# Maps each IBAN length (ISO 13616) to the countries that use it.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
}


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def _digit_values(text: Column) -> Column:
    return regexp_extract_all(text, lit("[0-9]"), 0).cast("array<int>")


def _is_multiple_of_ten(terms: Column) -> Column:
    return aggregate(terms, lit(0), lambda acc, term: (acc + term) % 10) == 0


def passes_luhn(text: Column) -> Column:
    """Check the Luhn checksum (mod 10, with every second digit from the right doubled)."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return when(index % 2 == 0, digit).otherwise(
            2 * digit - 9 * (digit > 4).cast("int")
        )

    return _is_multiple_of_ten(transform(reverse(_digit_values(text)), luhn_term))


def passes_mod97(text: Column) -> Column:
    """Check the IBAN checksum: with the first four characters moved to the end, mod 97 must be 1.

    Letters map to the numbers 10 to 35, and non-alphanumeric characters are ignored.
    """
    alphanumeric = regexp_replace(text, "[^0-9A-Za-z]+", "")
    rotated = concat(substr(alphanumeric, lit(5)), left(alphanumeric, lit(4)))
    characters = regexp_extract_all(rotated, lit("."), 0)
    values = transform(
        characters, lambda character: conv(character, 36, 10).cast("int")
    )

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    return aggregate(values, lit(0), update_remainder) == 1


def is_card_number(text: Column) -> Column:
    """Check that the text has 14 to 19 digits and passes the Luhn check."""
    return length(_extract_digits(text)).between(14, 19) & passes_luhn(text)


def is_international_phone(text: Column) -> Column:
    """Check that the text has 10 to 15 digits."""
    return length(_extract_digits(text)).between(10, 15)


def is_routing_number(text: Column) -> Column:
    """Check the US ABA routing number checksum (mod 10, with repeating weights 3, 7, 1)."""
    weights = lit([3, 7, 1])
    terms = transform(
        _digit_values(text), lambda digit, index: digit * get(weights, index % 3)
    )
    return _is_multiple_of_ten(terms)


def is_social_security_number(text: Column) -> Column:
    """Check that a US Social Security number has a valid area, group and serial number."""
    return _extract_digits(text).rlike(
        "^(?!000|666|9)[0-9]{3}(?!00)[0-9]{2}(?!0000)[0-9]{4}$"
    )


def is_ipv4(text: Column) -> Column:
    """Check that every dot-separated octet is an integer of at most 255."""
    octets = split(text, r"\.")
    return forall(octets, lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True))


def is_ipv6(text: Column) -> Column:
    """Check that colon-separated hex groups form an IPv6 address with at least three groups."""
    n_groups, n_gaps = (regexp_count(text, lit(pattern)) for pattern in ("[^:]+", "::"))
    has_valid_groups = when(n_gaps == 0, n_groups == 8).otherwise(
        (n_gaps == 1) & n_groups.between(3, 7)
    )
    return has_valid_groups & ~text.rlike(":::|^:[^:]|[^:]:$")
