"""Column expressions that generate keyed surrogates, preserving each value's script, gender and format."""

from __future__ import annotations

import hmac
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    repeat,
    reverse,
    right,
    sha2,
    split,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from pedalcast.llm.entities import (
    CASE_INSENSITIVE_KINDS,
    GIVEN_NAMES,
    KINDS_WITH_SEPARATORS,
    extract_by_kind,
)

# The (consonants, vowels) used to generate surrogates in each script.
ALPHABETS = {
    "Latin": ("bcdfghjklmnprstvwz", "aeiou"),
    "Cyrillic": ("бвгджзклмнпрстфхчш", "аеиоуя"),
    "Greek": ("βγδζθκλμνξπρστφχ", "αεηιουω"),
    "Armenian": ("բգդզթլկհմնշպսվտր", "աեիո"),
}
HEX_LETTERS = "abcdef"

# Surname suffixes that indicate gender, in Latin, Cyrillic and Greek script.
GENDERED_ENDINGS = "ová ova eva ov ev ska ski dóttir son ова ева ина ская ов ев ин ский ου ού ος ός ης ής ας άς η ή"

# Surrogates preserve the card network digit, IBAN country code, top-level domain and gendered surname suffix.
_PRESERVED_PREFIXES = {"card": r"^\d", "iban": r"^[A-Z]{2}"}
_PRESERVED_SUFFIXES = {
    "email": r"\.[a-z]+\z",
    "name": rf"(?<=..)(?:{'|'.join(GENDERED_ENDINGS.split())})\z",
}

# A format can run out of unused values, so it is widened after this many attempts to guarantee termination.
ATTEMPTS_PER_WIDTH = 6


def build_given_name_mapping(key: str) -> dict[str, str]:
    """Build a keyed cyclic permutation of the given names in each script and gender. No name maps to itself."""
    mapping = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names.split(),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        mapping.update(zip(cycle, [*cycle[1:], cycle[0]], strict=True))
    return mapping


def with_surrogate_candidates(entities: DataFrame, key: str, attempt: int) -> DataFrame:
    """Add a `surrogate` column that depends only on the key, the attempt, and the entity's `kind` and `value`."""
    kind = col("kind")
    value = col("value")
    seed = col("seed")
    candidate = col("drawn")
    extra_width = attempt // ATTEMPTS_PER_WIDTH
    attempt_key = lit(hmac.digest(key.encode(), str(attempt).encode(), "sha256").hex())
    body = substring(
        value, length("head") + 1, length(value) - length("head") - length("tail")
    )
    padded_body = concat(body, repeat(right(body, lit(1)), extra_width))
    surrogate = (
        when(kind == "ipv4", _generate_ipv4(value, seed, any_width=extra_width > 0))
        .when(kind == "card", _with_luhn_digit(candidate))
        .when(kind == "iban", _with_iban_check_digits(candidate))
        .otherwise(candidate)
    )
    helper_columns = {
        "seed": sha2(concat(attempt_key, sha2(concat_ws(":", kind, value), 256)), 256),
        "head": extract_by_kind(kind, value, _PRESERVED_PREFIXES),
        "tail": extract_by_kind(kind, value, _PRESERVED_SUFFIXES),
        "is_hex": kind.isin("ipv6", "secret") & value.rlike(r"^[0-9A-Fa-f:-]+\z"),
    }
    randomised = concat(
        "head", _randomise_characters(padded_body, seed, col("is_hex")), "tail"
    )
    candidates_df = entities.withColumns(helper_columns).withColumn("drawn", randomised)
    return candidates_df.select(*entities.columns, surrogate.alias("surrogate"))


def match_mention_format(kind: Column, mention: Column, surrogate: Column) -> Column:
    """Apply a mention's separators or letter case to its surrogate."""
    with_separators = zip_with(
        split(mention, r"[A-Z\d]"),
        _split_characters(surrogate),
        lambda a, b: concat_ws("", a, b),
    )
    case_matched = zip_with(
        _split_characters(mention), _split_characters(surrogate), _match_case
    )
    return (
        when(kind.isin(*KINDS_WITH_SEPARATORS), array_join(with_separators, ""))
        .when(kind.isin(*CASE_INSENSITIVE_KINDS), array_join(case_matched, ""))
        .otherwise(surrogate)
    )


def _randomise_characters(text: Column, seed: Column, is_hex: Column) -> Column:
    """Randomise each digit and letter, alternating consonants and vowels. Unsupported scripts fall back to Latin."""

    def get_charset(character: Column, position: Column) -> Column:
        letters_by_script = {
            script: lit(list(alphabet))[position % 2]
            for script, alphabet in ALPHABETS.items()
        }
        charset = when(character.rlike(r"\p{N}"), string.digits).when(
            ~character.rlike(r"\p{L}"), character
        )
        charset = charset.when(is_hex, HEX_LETTERS)
        for script, letters in letters_by_script.items():
            charset = charset.when(character.rlike(rf"\p{{Is{script}}}"), letters)
        return charset.otherwise(letters_by_script["Latin"])

    def sample_character(charset: Column, position: Column) -> Column:
        return substring(charset, _below(length(charset), seed, position) + 1, lit(1))

    sampled = transform(
        transform(_split_characters(text), get_charset), sample_character
    )
    return array_join(zip_with(_split_characters(text), sampled, _match_case), "")


def _generate_ipv4(address: Column, seed: Column, any_width: bool) -> Column:
    """Generate an IPv4 address, preserving the digit count of each octet in `address` unless `any_width` is set."""

    def sample_octet(octet: Column, position: Column) -> Column:
        if any_width:
            return _below(lit(256), seed, position)
        low, high = (
            element_at(lit(bounds), length(octet))
            for bounds in ([1, 10, 100], [10, 100, 255])
        )
        return low + _below(high - low, seed, position)

    return array_join(
        transform(split(address, r"\."), sample_octet).cast("array<string>"), "."
    )


def _with_luhn_digit(number: Column) -> Column:
    """Replace the last digit with the Luhn check digit of the preceding digits."""

    def weight_digit(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (2 - position % 2)
        return when(product > 9, product - 9).otherwise(product)

    payload = left(number, length(number) - 1)
    total = aggregate(
        transform(_split_characters(reverse(payload)), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _with_iban_check_digits(iban: Column) -> Column:
    """Recompute the two ISO 7064 check digits that follow the IBAN's country code."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    country = left(iban, lit(2))
    account = substr(iban, lit(5))
    remainder = aggregate(
        _split_characters(concat(account, country, lit("00"))), lit(0), update_remainder
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _below(limit: Column, seed: Column, position: Column) -> Column:
    return pmod(xxhash64(seed, position), limit).cast("int")


def _match_case(model: Column, character: Column) -> Column:
    return when(model != lower(model), upper(character)).otherwise(character)


def _split_characters(text: Column) -> Column:
    return split(text, "")
