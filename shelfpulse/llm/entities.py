"""Detect PII and secrets in text using only Spark's built-in regular expressions."""

from dataclasses import dataclass
from enum import Enum, auto
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    concat_ws,
    flatten,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

# Common given names by script and gender. Names that are also everyday words are excluded.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amanda Ana Anna Barbara Beatriz Camille Carmen Claire Claudia Elena Elizabeth Emily"
        " Emma Fatima Gabriela Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda"
        " Lisa Lucia Margaret Maria Marie Mary Monika Nancy Olivia Patricia Priya Sarah Sofia Susan"
    ).split(),
    ("latin", "male"): (
        "Ahmed Andrew Anthony Antonio Bob Brian Carlos Charles Daniel David Diego Edward Francisco"
        " George Hans Henry Jacques James Javier John Jorge Joseph Juan Kevin Klaus Lucas Luis"
        " Matthew Michael Miguel Paul Pedro Peter Pierre Rahul Richard Robert Stefan Thomas William"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
# Honorifics that precede a name.
TITLES = "Dr Dra Frau Herr Miss Mlle Mme Mr Mrs Ms Prof Sr Sra".split()
# Street types that follow or precede the street name.
STREET_SUFFIXES = "Avenue Ave Boulevard Blvd Drive Lane Road Rd Street St".split()
STREET_PREFIXES = "Alameda Avenida Calle Rua Travessa".split()

_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"
_NUMBER_START = r"(?<!\d[.,])"
_NUMBER_END = r"(?!\.\d)"
_NOT_A_YEAR = r"(?!(?<=\b[Ii]n )(?:19|20)\d\d )"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_CAPITALISED_WORD = r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}\p{Ll}{1,40}(?:-\p{Lu}\p{Ll}{1,40})?"
_GIVEN_NAME = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_SECRET_NAME = "(?i:password|passwd|secret|token|api[_-]?key|access[_-]?key)"
# Reject values that are just a word with trailing punctuation, or a plain function call.
_NOT_PROSE_OR_CODE = (
    r"(?=\p{L}{0,512}+(?![.!?])[^\p{L}\p{N}=\s\x22',;]{0,64}+[\p{L}\p{N}=])"
    r"(?![\p{L}_.]{1,128}+\(\))"
)


class MatchMode(Enum):
    """How two mentions are compared to decide whether they refer to the same entity."""

    EXACT = auto()
    ANY_CASE = auto()
    ANY_SEPARATORS = auto()


@dataclass(frozen=True)
class Detector:
    """Regex for a mention: a ``lead`` prefix that is preserved, then the sensitive ``value``.

    Only the ``guard`` assertion between them may look past the end of the value. It is applied only
    during the search, so an extracted mention can always be re-parsed without its context.
    """

    kind: str
    value: str
    lead: str = ""
    guard: str = ""


MATCH_MODE_BY_KIND = {
    "email": MatchMode.ANY_CASE,
    "secret": MatchMode.EXACT,
    "iban": MatchMode.ANY_SEPARATORS,
    "card": MatchMode.ANY_SEPARATORS,
    "national_id": MatchMode.ANY_SEPARATORS,
    "ipv4": MatchMode.EXACT,
    "ipv6": MatchMode.ANY_CASE,
    "phone": MatchMode.ANY_SEPARATORS,
    "street": MatchMode.ANY_CASE,
    "name": MatchMode.ANY_CASE,
}

# In priority order: if several detectors match at the same position, the first is used.
DETECTORS = [
    Detector(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    ),
    Detector(
        "secret",
        r"[^\s\x22',;]{7,4096}[\p{L}\p{N}=]",
        lead=rf"{_SECRET_NAME}[\x22']? ?[=:] ?[\x22']?",
        guard=_NOT_PROSE_OR_CODE,
    ),
    Detector(
        "secret", r"\p{L}{8,512}", lead=rf"{_SECRET_NAME}(?:=|[\x22']? ?[=:] ?[\x22'])"
    ),
    Detector("secret", "[A-Z0-9]{16}", lead="AKIA"),
    Detector("secret", "[A-Za-z0-9]{20,255}", lead="gh[opsu]_|[ps]k_live_|sk-"),
    Detector("secret", r"[\w-]{20,255}", lead="AIza|github_pat_|glpat-|xox[abprs]-"),
    Detector("secret", r"[\w-]{8,4096}+\.[\w-]{8,4096}+\.[\w-]{8,4096}", lead="eyJ"),
    Detector("secret", r"[\w.~+/-]{19,4096}[\w=]", lead="Bearer (?:eyJ)?"),
    Detector(
        "secret",
        r"[A-Za-z0-9+/=\\\s]{31,16384}[A-Za-z0-9+/=]",
        lead=r"BEGIN (?:[A-Z]{2,10} )?PRIVATE KEY-----\s{0,16}",
        guard=r"(?=[A-Za-z0-9+/\\]{16})",
    ),
    Detector("iban", r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?"),
    Detector("card", rf"{_NUMBER_START}\d{{4}}(?:[ -]?\d{{4}}){{3}}{_NUMBER_END}"),
    Detector("card", rf"{_NUMBER_START}3[47]\d\d[ -]?\d{{6}}[ -]?\d{{5}}{_NUMBER_END}"),
    Detector("national_id", r"\d{3}-\d\d-\d{4}|\d{3}\.\d{3}\.\d{3}-\d\d"),
    Detector("ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}{_NUMBER_END}"),
    Detector(
        "ipv6",
        rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
    ),
    Detector(
        "phone", r"(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}", lead=r"\+1[ .-]?"
    ),
    Detector("phone", r"(?:\(\d{2,3}\) ?\d{3,5}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"),
    Detector("phone", r"\(?\d(?:\)?[ .-]?\d){6,11}", lead=r"\+\d{1,3}[ .-]|\+\d\d"),
    Detector(
        "street",
        rf"{_NUMBER_START}\d{{1,5}} (?:{_CAPITALISED_WORD} ){{1,3}}(?:{'|'.join(STREET_SUFFIXES)})",
        guard=_NOT_A_YEAR,
    ),
    Detector(
        "street",
        rf"{_CAPITALISED_WORD}(?: (?:d[aeo]s? )?{_CAPITALISED_WORD}){{0,3}},? \d{{1,5}}",
        lead=rf"(?:{'|'.join(STREET_PREFIXES)}) (?:d[aeo][ls]? )?",
    ),
    Detector(
        "name",
        rf"{_CAPITALISED_WORD}(?: {_CAPITALISED_WORD}){{0,2}}",
        lead=rf"(?:{'|'.join(TITLES)})\.? ",
    ),
    Detector(
        "name",
        rf"(?=\p{{Lu}}\p{{Ll}}++ \p{{Lu}})(?:{_GIVEN_NAME})(?: {_CAPITALISED_WORD}){{1,2}}",
    ),
]

# No mention starts with an ordinary lower-case word, so skip those without trying every detector.
_ORDINARY_WORD = r"\p{Ll}*+[.,]?\s(?![=:])"
_DETECTOR_ALTERNATION = "|".join(
    f"(?:{det.lead}){det.guard}(?:{det.value})" for det in DETECTORS
)
_ANY_DETECTOR = f"(?!{_ORDINARY_WORD})(?:{_DETECTOR_ALTERNATION})"
MENTION_PATTERN = f"{_WORD_START}(?:{_ANY_DETECTOR}){_WORD_END}"


def mention_pattern(text: Column) -> Column:
    """Build a per-row regex matching any mention, or any part of a full name found in ``text``."""
    mentions = transform(
        regexp_extract_all(text, lit(MENTION_PATTERN), 0), parsed_mention
    )
    names = F.filter(mentions, lambda mention: mention["kind"] == "name")
    # Sort descending so that a hyphenated name is tried before its first half.
    name_parts = sort_array(array_distinct(flatten(names["values"])), asc=False)
    # There may be thousands of name parts or none; try them only at an upper-case letter.
    pattern_prefix = rf"{_WORD_START}(?:{_ANY_DETECTOR}|(?=\p{{Lu}})(?:(?!)"
    return concat(
        concat_ws("|", lit(pattern_prefix), name_parts), lit(f")){_WORD_END}")
    )


def parsed_mention(mention: Column) -> Column:
    """Parse a mention into a struct of ``kind``, ``lead`` and ``values``.

    ``values`` has one element per word for a name, and a single element otherwise.
    """

    def build_struct(kind: str, lead: Column, value: Column) -> Column:
        values = split(value, " ") if kind == "name" else array(value)
        return struct(
            lit(kind).alias("kind"), lead.alias("lead"), values.alias("values")
        )

    def add_branch(acc: Column, detector: Detector) -> Column:
        pattern = f"^({detector.lead})({detector.value})$"
        groups = [regexp_extract(mention, pattern, group) for group in (1, 2)]
        return when(
            mention.rlike(pattern), build_struct(detector.kind, *groups)
        ).otherwise(acc)

    return reduce(
        add_branch, reversed(DETECTORS), build_struct("name", lit(""), mention)
    )


def has_match_mode(kind: Column, match_mode: MatchMode) -> Column:
    return kind.isin(
        [name for name, mode in MATCH_MODE_BY_KIND.items() if mode is match_mode]
    )


def canonicalize(kind: Column, value: Column) -> Column:
    """Normalise ``value`` to the canonical form shared by all mentions of the same entity."""
    return (
        when(has_match_mode(kind, MatchMode.ANY_CASE), lower(value))
        .when(
            has_match_mode(kind, MatchMode.ANY_SEPARATORS),
            regexp_replace(value, r"\W", ""),
        )
        .otherwise(value)
    )
