"""PII detection in text using Spark regular expressions.

A *mention* is a matched span of text. It may start with a non-sensitive *prefix*, such as a country code or
`password=`. The remainder gives its *value*. Mentions with the same kind and value refer to the same entity.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    flatten,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from pedalcast.functions.labels import any_of

# Common given names by script and gender, used both to detect person names and as replacement values.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Alice Anna Barbara Carmen Claire Elena Elizabeth Emily Emma Fatima Hannah Isabel Jane "
    "Jennifer Julia Laura Linda Lucía Maria Marie Mary María Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan",
    (
        "Latin",
        "male",
    ): "Ahmed Andreas Antonio Carlos Daniel David François George Hans Jacques James Javier John "
    "Joseph José Juan Klaus Luis Manuel Michael Miguel Mohammed Paul Peter Pierre Richard Robert Stefan Thomas William",
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    (
        "Greek",
        "female",
    ): "Αγγελική Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    (
        "Greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}

# Honorifics that precede a name. Abbreviated ones may end with a full stop.
TITLES = "Miss Sir Herr Frau Madame Monsieur Señor Señora г-н г-жа"
ABBREVIATED_TITLES = "Mr Mrs Ms Dr Prof Mme Mlle Sr Sra Srta"

# Caseless scripts have no spaces or capitals to delimit a mention, so their letters count as word boundaries.
_ALPHANUMERIC = r"\p{Ll}\p{Lu}\d"
_START = rf"(?<![{_ALPHANUMERIC}])"
_END = rf"(?![{_ALPHANUMERIC}])"
_DOMAIN = rf"(?:[{_ALPHANUMERIC}-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"[0-9A-Fa-f]{1,4}"
_SECRET_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api[_-]?key)["']?(?: ?= ?|: ?(?=["']|\S{0,64}\d))["']?"""
_KEY_PREFIXES = ("AKIA", "ghp_", "sk-")
_KEY_PREFIX = f"(?:{'|'.join(_KEY_PREFIXES)})"

# Regex for each kind of PII that has a recognisable format. If several match, the first takes precedence.
PII_PATTERNS = {
    "email": rf"[{_ALPHANUMERIC}][{_ALPHANUMERIC}._%+-]{{0,63}}+@{_DOMAIN}",
    "secret": rf"""{_SECRET_ASSIGNMENT}[A-Za-z\d][^\s"']{{4,}}[A-Za-z\d]|{_KEY_PREFIX}[A-Za-z\d]{{16,}}""",
    "ipv4": rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"[0-9A-Fa-f]{{4}}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}})",
    "card": r"\d{4}(?<!\d\.\d{4})(?:\d{11,12}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{5})",
    "iban": r"[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4})(?: \d[A-Z\d]{3}){2,6}(?: \d{1,3})?)",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}"
    r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,12}(?!\.\d)",
}
PREFIX_PATTERNS = {
    "secret": rf"{_SECRET_ASSIGNMENT}|{_KEY_PREFIX}",
    "phone": r"\+(?:[17]|\d{2,3}(?=[ .(-])|\d\d)",
}

# Kinds whose values are normalised by stripping separators and by lowercasing, respectively.
KINDS_WITH_SEPARATORS = ("card", "iban", "ssn", "phone")
CASE_INSENSITIVE_KINDS = ("email", "ipv6")

_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++){0,2}"
_TITLE = rf"(?:(?:{'|'.join(TITLES.split())})|(?:{'|'.join(ABBREVIATED_TITLES.split())})\.?) "
_GIVEN_NAME = "|".join(name for names in GIVEN_NAMES.values() for name in names.split())
_PERSON = rf"(?=[\p{{Lu}}г])(?:(?:{_TITLE}){{1,3}}|(?=(?:{_GIVEN_NAME}) {_NAME}))({_NAME}(?: {_NAME}){{0,2}})"
_ANY_PII_PATTERN = "|".join(PII_PATTERNS.values())


def contains_pii(text: Column) -> Column:
    """Return whether `text` contains any PII.

    Only addresses and secrets can start like a lowercase word, so such words are skipped unless the text contains one
    of their markers (`@`, `:`, `=` or a key prefix).
    """
    pattern = rf"{_START}(?:{_ANY_PII_PATTERN}|{_PERSON}){_END}"
    has_marker = any_of(map(text.contains, ("@", ":", "=", *_KEY_PREFIXES)))
    return when(has_marker, text.rlike(pattern)).otherwise(
        text.rlike(rf"(?=[^a-z ]){pattern}")
    )


def build_mention_pattern(text: Column) -> Column:
    """Build a per-row regex that matches the PII mentions in `text`.

    A person name is detected by a title, or by a known given name followed by another name. Each part of that name is
    then matched throughout the text, so a surname that later appears on its own is also found.
    """
    person_names = regexp_extract_all(text, lit(rf"{_START}{_PERSON}{_END}"), 1)
    name_parts = array_distinct(
        flatten(transform(person_names, lambda name: split(name, "[ -]")))
    )
    return concat(
        lit(f"{_START}(?:"),
        concat_ws("|", lit(_ANY_PII_PATTERN), name_parts),
        lit(f"){_END}"),
    )


def classify_mention(mention: Column) -> Column:
    """Return the mention's kind: the first matching key of `PII_PATTERNS`, or `name` if none matches."""
    return coalesce(
        *[
            when(mention.rlike(rf"^(?:{pattern})\z"), kind)
            for kind, pattern in PII_PATTERNS.items()
        ],
        lit("name"),
    )


def extract_prefix(kind: Column, mention: Column) -> Column:
    """Extract the mention's non-sensitive prefix, which is left unmasked."""
    return extract_by_kind(
        kind,
        mention,
        {name: f"^(?:{pattern})" for name, pattern in PREFIX_PATTERNS.items()},
    )


def normalise_entity_value(kind: Column, raw_value: Column) -> Column:
    """Normalise a mention's value (excluding its prefix) so that different formats of one entity compare equal."""
    stripped = when(
        kind.isin(*KINDS_WITH_SEPARATORS), regexp_replace(raw_value, r"[^A-Z\d]", "")
    )
    return stripped.when(
        kind.isin(*CASE_INSENSITIVE_KINDS), lower(raw_value)
    ).otherwise(raw_value)


def extract_by_kind(kind: Column, text: Column, patterns: Mapping[str, str]) -> Column:
    """Extract the first match of the pattern for `kind`, or an empty string if there is no pattern or no match."""
    matches = [
        when(kind == name, regexp_extract(text, pattern, 0))
        for name, pattern in patterns.items()
    ]
    return coalesce(*matches, lit(""))
