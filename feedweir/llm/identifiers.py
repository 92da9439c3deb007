"""Locate PII in text: email addresses, IP addresses, card numbers and phone numbers.

The patterns use possessive quantifiers and match only from the start of a character run. They match
the same text as their backtracking equivalents, but run in linear time and constant stack space,
even on a million consecutive digits or letters.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedweir.functions.binding import let
from feedweir.llm.expressions import prefix_scan


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    def is_valid_octet(octet: Column) -> Column:
        return octet.rlike(r"^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$")

    return F.forall(F.split(match, r"\."), is_valid_octet)


def _is_card_number(match: Column) -> Column:
    def luhn_term(digit: Column, index_from_end: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (index_from_end % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(F.split(F.reverse(_extract_digits(match)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
    return F.length(_extract_digits(match)).between(16, 19) & (checksum % 10 == 0)


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(8, 15)


@dataclass(frozen=True)
class EntityKind:
    """A PII entity type, defined by a Java regex and a validation check for its matches.

    `hint` is a cheaper prefilter regex that must match every text that `pattern` finds an entity in.
    """

    name: str
    pattern: str
    hint: str = ""
    check: Callable[[Column], Column] = F.isnotnull


_LOCAL_PART = "[A-Za-z0-9._%+-]"
IDENTIFIERS = (
    EntityKind(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    EntityKind(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"\.[0-9]", _is_ipv4_address
    ),
    EntityKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        r"[0-9](?:[\x20-]?[0-9]){15}",
        _is_card_number,
    ),
    EntityKind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", _is_phone_number),
)


def find_matches(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as structs of `start, end, value, before, after`.

    Offsets are zero-based, end-exclusive and measured in code points. `before` and `after` hold the
    text up to the adjacent matches.
    """

    def locate_matches(parts: Column) -> Column:
        def build_match(end: Column, index: Column) -> Column:
            value = parts.found[index]
            return F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
                parts.gaps[index].alias("before"),
                parts.gaps[index + 1].alias("after"),
            )

        segment_lengths = F.transform(
            parts.found,
            lambda value, index: F.length(parts.gaps[index]) + F.length(value),
        )
        return F.transform(
            prefix_scan(segment_lengths, lambda left, right: left + right), build_match
        )

    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    return let(
        F.struct(matches.alias("found"), F.split(text, pattern).alias("gaps")),
        locate_matches,
    )


def find_mentions(text: Column, kind: EntityKind) -> Column:
    """Return the `find_matches` results that pass `kind.check`, with an added `kind` field.

    Null input returns an empty array.
    """
    valid_matches = F.filter(
        find_matches(text, kind.pattern), lambda match: kind.check(match.value)
    )
    mentions = F.transform(
        valid_matches, lambda match: match.withField("kind", F.lit(kind.name))
    )
    return F.when(text.rlike(kind.hint), mentions).otherwise(F.array())
