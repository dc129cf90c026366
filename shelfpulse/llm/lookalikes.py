"""Column expressions that generate surrogates preserving an entity's kind, script and format."""

import hmac
import string
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    floor,
    format_string,
    get,
    greatest,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    repeat,
    reverse,
    sha2,
    split,
    str_to_map,
    substr,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from shelfpulse.llm.entities import (
    GIVEN_NAMES,
    STREET_SUFFIXES,
    MatchMode,
    has_match_mode,
)

# After this many collisions a format is considered exhausted, and each retry adds one character.
FORMAT_PRESERVING_ATTEMPTS = 8

# Maps character patterns to replacement alphabets; the first match applies. Vowels map to vowels
# to keep names pronounceable.
_ALPHABETS = {
    r"\p{N}": string.digits,
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"[\p{IsLatin}&&\p{Ll}]": "bcdfghjklmnprstvz",
    r"[\p{IsLatin}&&\p{Lu}]": string.ascii_uppercase,
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстф",
    "[αεηιουωάέήίόύώ]": "αεηιο",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": "بتجحدرزسعفقكلمن",
    r"\p{IsHebrew}": "בגדהזחטלסעקרשת",
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴徐孙马朱胡林",
    r"\p{IsHiragana}": "あかきさしたちなにはまみやらわ",
    r"\p{IsKatakana}": "アカキサシタチナニハマミヤラワ",
    r"\p{IsHangul}": "김이박최정강조윤장임한오서신권",
    r"\p{L}": string.ascii_lowercase,
}
# Suffixes that indicate gender in surnames and in given names missing from GIVEN_NAMES.
_GENDERED_SUFFIXES = (
    "ova eva ová ov ev skaya ska sky ski dóttir sson elle ette a o"
    " ова ева ина ская ов ев ин ский ий а я"
    " ος ου ης η ας α"
).split()
# Prefixes and suffixes that indicate an entity's type without identifying its owner.
_PRESERVED_PREFIXES = {
    "card": r"^\d",
    "iban": r"^[A-Z]{2}",
    "name": r"^(?:\p{L}['’]|mc)(?=..)",
}
_PRESERVED_SUFFIXES = {
    "email": r"\.\p{L}+$",
    "street": f" (?:{'|'.join(STREET_SUFFIXES).lower()})$",
    "name": f"(?<=...)(?:{'|'.join(_GENDERED_SUFFIXES)})$",
}


def build_given_name_map(key: str) -> Column:
    """Build a lowercase map from each known given name to another of the same script and gender.

    Each list is sorted by HMAC and rotated by one, so surrogates are unique and no name maps to
    itself.
    """
    name_map = {}
    for names in GIVEN_NAMES.values():
        ordered = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        name_map |= {
            old.lower(): new.lower()
            for old, new in zip(ordered, ordered[1:] + ordered[:1])
        }
    return str_to_map(lit(",".join(f"{old}:{new}" for old, new in name_map.items())))


def keyed_seed(key: str, kind: Column, entity: Column, attempt: Column) -> Column:
    """Derive a nested SHA-256 seed per entity and attempt that requires the key to reproduce."""
    inner, outer = (
        lit(hmac.digest(key.encode(), tag, "sha256").hex()) for tag in (b"i", b"o")
    )
    return sha2(
        concat(outer, sha2(concat_ws(":", inner, kind, attempt, entity), 256)), 256
    )


def generate_surrogate(
    kind: Column, entity: Column, seed: Column, attempt: Column
) -> Column:
    """Generate a surrogate for an entity's canonical form, without computing check digits."""
    prefix = _extract_preserved_part(_PRESERVED_PREFIXES, kind, entity)
    suffix = _extract_preserved_part(_PRESERVED_SUFFIXES, kind, entity)
    body = entity.substr(
        length(prefix) + 1, length(entity) - length(concat(prefix, suffix))
    )
    extra_length = greatest(attempt - FORMAT_PRESERVING_ATTEMPTS + 1, lit(0))
    # Pad symbol-only values with digits; otherwise the surrogate could never differ from the input.
    pad_char = regexp_extract(concat(body, lit("0")), r"[\p{L}\p{N}]", 0)
    padding = repeat(pad_char, extra_length)
    is_hex = kind.isin("secret", "ipv6") & entity.rlike("^[0-9a-fA-F:-]+$")
    scrambled = concat(prefix, _scramble(concat(padding, body), seed, is_hex), suffix)
    return when(
        kind == "ipv4", _generate_ip_address(entity, seed, extra_length)
    ).otherwise(scrambled)


def with_check_digits(kind: Column, value: Column) -> Column:
    """Recompute check digits: Luhn for card numbers and mod-97 for IBANs."""
    payload = left(value, length(value) - 1)
    luhn_terms = transform(
        split(reverse(payload), ""),
        lambda digit, index: when(index % 2 == 1, digit).otherwise(
            translate(digit, string.digits, "0246813579")
        ),
    )
    luhn_sum = aggregate(luhn_terms, lit(0), lambda acc, term: acc + term.cast("int"))
    country = left(value, lit(2))
    account = substr(value, lit(5))
    remainder = aggregate(
        split(concat(account, country, lit("00")), ""),
        lit(0),
        lambda acc, char: concat(acc, conv(char, 36, 10)).cast("int") % 97,
    )
    return (
        when(kind == "card", concat(payload, pmod(-luhn_sum, 10)))
        .when(
            kind == "iban",
            concat(country, format_string("%02d", 98 - remainder), account),
        )
        .otherwise(value)
    )


def apply_mention_format(kind: Column, value: Column, surrogate: Column) -> Column:
    """Apply a mention's capitalization or separators to its canonical surrogate."""
    is_all_upper = value == upper(value)

    def match_case(char: Column, index: Column) -> Column:
        is_upper = is_all_upper | value.substr(index + 1, lit(1)).rlike(r"\p{Lu}")
        return when(is_upper, upper(char)).otherwise(char)

    separators = split(value, r"\w")

    def prepend_separator(char: Column, index: Column) -> Column:
        return concat_ws("", get(separators, index), char)

    return (
        when(
            has_match_mode(kind, MatchMode.ANY_CASE),
            _map_characters(surrogate, match_case),
        )
        .when(
            has_match_mode(kind, MatchMode.ANY_SEPARATORS),
            _map_characters(surrogate, prepend_separator),
        )
        .otherwise(surrogate)
    )


def _map_characters(text: Column, transform_fn) -> Column:
    return array_join(transform(split(text, ""), transform_fn), "")


def _extract_preserved_part(
    patterns: dict[str, str], kind: Column, entity: Column
) -> Column:
    parts = [
        when(kind == name, regexp_extract(entity, p, 0)) for name, p in patterns.items()
    ]
    return coalesce(*parts, lit(""))


def _scramble(text: Column, seed: Column, is_hex: Column) -> Column:
    def replace_char(char: Column, index: Column) -> Column:
        def sample_char(alphabet: str) -> Column:
            return lit(alphabet).substr(
                pmod(F.hash(seed, index), len(alphabet)) + 1, lit(1)
            )

        hex_replacement = when(
            is_hex & char.between("a", "f"), sample_char("abcdef")
        ).when(is_hex & char.between("A", "F"), sample_char("ABCDEF"))
        return reduce(
            lambda acc, rule: acc.when(char.rlike(rule[0]), sample_char(rule[1])),
            _ALPHABETS.items(),
            hex_replacement,
        ).otherwise(char)

    return _map_characters(text, replace_char)


def _generate_ip_address(entity: Column, seed: Column, extra_length: Column) -> Column:
    """Generate a surrogate IPv4 address, preserving the number of digits in each octet.

    Later attempts allow any octet value, then values above 255 if those are also exhausted.
    """

    def generate_octet(original: Column, index: Column) -> Column:
        low, high = (
            get(lit(bounds), length(original) - 1)
            for bounds in ([1, 10, 100], [9, 99, 254])
        )
        octet_hash = xxhash64(seed, index)
        fallback_range = 256 * (1 + floor(extra_length / FORMAT_PRESERVING_ATTEMPTS))
        same_length = low + pmod(octet_hash, high - low + 1)
        return when(extra_length == 0, same_length).otherwise(
            pmod(octet_hash, fallback_range)
        )

    return array_join(
        transform(split(entity, r"\."), generate_octet).cast("array<string>"), "."
    )
