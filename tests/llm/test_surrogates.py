"""Tests for PII replacement. All names, numbers, addresses and credentials here are synthetic."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pedalcast.llm import queries
from pedalcast.llm.entities import GIVEN_NAMES
from pedalcast.llm.surrogates import assign_surrogates, replace_personal_data
from pedalcast.workspace import get_checkpoint_dir
from tests.builders import make_df
from tests.compare import rows_of
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, make_dirty_documents

KEY = "a key for the tests"

PII_MENTIONS = [
    ("email", "Jo.Doe7@mail.example.org"),
    ("email", "jo.doe7@MAIL.example.org"),
    ("phone", "+1 (212) 555-0142"),
    ("phone", "212.555.0142"),
    ("card", "4111 1111 1111 1111"),
    ("card", "4111111111111111"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("ipv4", "192.0.2.44"),
    ("ipv6", "2001:db8::ff00:42"),
    ("ssn", "078-05-1120"),
    ("secret", 'token = "0123abcd0123abcd'),
]
TEXT_WITH_NAMES = (
    "Dr. Anna Keller met John Smith. Keller wrote to Ольга Иванова and Νίκος Παππάς."
)
NON_PII_TEXTS = [
    *EDGE_CASE_TEXTS,
    "Version 1.2.3 of 2024-05-06 costs 3.141592653589793 at 12:30, says The Daily Wheel @home.",
]


def shape(text):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


def extract_digits(text):
    return [int(digit) for digit in re.findall(r"\d", text)]


def run_pii_replacement(spark, texts, key=KEY):
    return [
        row[1:]
        for row in rows_of(
            replace_personal_data(corpus(spark, texts), key), "doc_id", "text", "spans"
        )
    ]


@pytest.fixture(scope="module")
def results(spark):
    return run_pii_replacement(
        spark,
        [
            *(f"é🚲 {mention}, bye." for _, mention in PII_MENTIONS),
            TEXT_WITH_NAMES,
            "Ms Keller",
            *NON_PII_TEXTS,
        ],
    )


@pytest.fixture(scope="module")
def surrogates(results):
    return [text[3:-6] for text, _ in results[: len(PII_MENTIONS)]]


def test_replacement_preserves_format_and_non_pii_text(results, surrogates):
    for (kind, mention), surrogate, (text, spans) in zip(
        PII_MENTIONS, surrogates, results, strict=False
    ):
        assert text == f"é🚲 {surrogate}, bye." and spans == [(kind, 3, len(mention))]
        assert surrogate != mention and shape(surrogate) == shape(mention)
    assert results[-len(NON_PII_TEXTS) :] == [(text, []) for text in NON_PII_TEXTS]


def test_entity_gets_same_surrogate_across_formats(surrogates):
    assert surrogates[0].lower() == surrogates[1].lower() and surrogates[0].endswith(
        ".org"
    )
    assert extract_digits(surrogates[2]) == [
        1,
        *extract_digits(surrogates[3]),
    ] and extract_digits(surrogates[4]) == extract_digits(surrogates[5])


def test_surrogates_pass_checksum_and_format_validation(surrogates):
    card_digits = extract_digits(surrogates[5])[::-1]
    iban = surrogates[6].replace(" ", "")
    ip_address = surrogates[7]
    assert (
        sum(card_digits[::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in card_digits[1::2])
    ) % 10 == 0
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    assert all(int(octet) < 256 for octet in ip_address.split(".")) and re.fullmatch(
        r'token = "[\da-f]+', surrogates[10]
    )


def test_names_preserve_script_and_gender_and_surnames_map_consistently(results):
    (names_text, _), (surname_text, _) = results[
        len(PII_MENTIONS) : len(PII_MENTIONS) + 2
    ]
    pattern = r"Dr\. (\w+) (\w+) met (\w+) \w+\. \2 wrote to (\w+) [А-ЯЁ][а-яё]+ова and (\w+) [Ά-ώ]+άς\."
    match = re.fullmatch(pattern, names_text)
    kinds = [
        ("Latin", "female"),
        ("Latin", "male"),
        ("Cyrillic", "female"),
        ("Greek", "male"),
    ]
    assert all(
        name in GIVEN_NAMES[kind].split()
        for name, kind in zip(match.group(1, 3, 4, 5), kinds, strict=True)
    )
    assert surname_text == f"Ms {match[2]}"
    assert set(re.findall(r"\w+", names_text)) & set(
        re.findall(r"\w+", TEXT_WITH_NAMES)
    ) == {"Dr", "met", "wrote", "to", "and"}


def test_surrogates_depend_on_key_but_not_on_other_documents(spark, surrogates):
    texts = [PII_MENTIONS[0][1]]
    assert (
        run_pii_replacement(spark, texts)[0][0]
        == surrogates[0]
        != run_pii_replacement(spark, texts, "another key")[0][0]
    )


def test_surrogates_are_unique_and_disjoint_from_originals_when_format_is_exhausted(
    spark,
):
    values = [consonant + vowel for consonant in "BCDFGHJKLMNP" for vowel in "aeiou"]
    assigned_df = assign_surrogates(
        make_df(
            spark, "kind string, value string", [("name", value) for value in values]
        ),
        KEY,
    )
    surrogate_by_value = dict(rows_of(assigned_df, "value", "surrogate"))
    assert (
        assigned_df.count()
        == len(set(surrogate_by_value.values()) - set(values))
        == len(surrogate_by_value)
        == 60
    )


def test_replaces_all_mentions_in_long_text_and_preserves_other_columns(spark):
    text = "Some words without anything personal, then 203.0.113.9. " * 20_000
    documents = make_dirty_documents(corpus(spark, [text, None]))
    actual = rows_of(
        replace_personal_data(documents, KEY), "doc_id", "text", "n_entities", "other"
    )
    surrogate = actual[0][1].split()[-1][:-1]
    assert actual == [
        (0, text.replace("203.0.113.9", surrogate), 20_000, "extra"),
        (1, None, 0, "extra"),
    ]
    assert surrogate != "203.0.113.9"


def test_checkpoint_dir_retains_no_original_pii(spark):
    def list_checkpoint_files():
        return set(
            Path(get_checkpoint_dir(spark).removeprefix("file:")).rglob("*.parquet")
        )

    existing_files = list_checkpoint_files()
    ((surrogate, _),) = run_pii_replacement(spark, ["078-05-1120"])
    checkpoint_contents = str(
        [
            pq.read_table(file).to_pylist()
            for file in list_checkpoint_files() - existing_files
        ]
    )
    assert surrogate in checkpoint_contents and not re.search(
        "078-?05-?1120", checkpoint_contents
    )


def test_empty_input_returns_no_rows(spark):
    assert run_pii_replacement(spark, []) == []


def test_query_replaces_all_pii_and_leaves_other_text_unchanged(spark, corpus_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d+(?:\.\d+){3}|\(\d{3}\) \d{3}-\d{4}|\b[\da-f]{40}\b|\b\d{16}\b"
    )
    before = dict(
        rows_of(queries.read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    )
    after = dict(
        rows_of(queries.personal_data_surrogates(spark, corpus_dir), "doc_id", "text")
    )
    pairs = {
        pair
        for doc_id in before
        for pair in zip(
            pii_pattern.findall(before[doc_id]),
            pii_pattern.findall(after[doc_id]),
            strict=True,
        )
    }
    originals, replacements = map(set, zip(*pairs, strict=True))
    assert (
        len(pairs) == len(originals) == len(replacements) > 50
        and not originals & replacements
    )
    assert all(
        pii_pattern.sub("", before[doc_id]) == pii_pattern.sub("", after[doc_id])
        for doc_id in before
    )
