"""All names, numbers and credentials in this module are synthetic test data."""

import re
from itertools import product
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from farelake.llm import queries
from farelake.llm.entities import GIVEN_NAMES, TITLES, extract_mentions
from farelake.llm.pii import replace_entities
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_from_texts,
    documents_from_rows,
    get_executed_plan,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

KEY = "a key for the tests"
REPLACEMENT_PATTERNS = {
    "Ann.Lee7@mail.example.org": r"[A-Z][a-z]{2}\.[A-Z][a-z]{2}\d@[a-z]{4}\.[a-z]{7}\.org",
    "иван@почта.рф": r"[а-я]{4}@[а-я]{5}\.рф",
    "+1 (017) 555-7713": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "+49 30 1234567": r"\+4\d \d\d \d{7}",
    "212.555.0100": r"2\d\d\.\d{3}\.\d{4}",
    "4111 1111 1111 1111": r"4\d{3}( \d{4}){3}",
    "DE89 3704 0044 0532 0130 00": r"DE\d\d( \d{4}){4} \d\d",
    "078-05-1120": r"[0-6]\d\d-\d\d-\d{4}",
    "203.0.113.25": r"[12]\d\d\.\d\.[12]\d\d\.\d\d",
    "2001:db8::8a2e:370": r"\d{4}:[a-f]{2}\d::\d[a-f]\d[a-f]:\d{3}",
    "00:1A:2B:3C:4D:5E": r"\d\d(:\d[A-F]){5}",
    'TOKEN = "04DBEB9A91"': r'TOKEN = "\d\d[A-F]{4}\d[A-F]\d\d"',
    "passwd=abc12345xyz": r"passwd=[a-z]{3}\d{5}[a-z]{3}",
    "Password: xyz54321abc": r"Password: [a-z]{3}\d{5}[a-z]{3}",
    "ghp_madeUpForThisTest12": r"ghp_[a-z]{4}[A-Z][A-Za-z]{12}\d\d",
    "Emma Okafor-McKay": r"\w+ [AEIOU][a-z]{5}-[A-Z][a-z][A-Z][a-z]{2}",
    "Dr. Hans Quirl": r"Dr\. \w+ [A-Z][a-z]{4}",
    "Ольга Смирнова": r"[А-Я][а-я]+ [А-Я][а-я]{4}ова",
}
TEXTS_WITHOUT_PII = [
    *EDGE_CASE_TEXTS,
    "Version 1.2.3.4.5 of 2025-01-31 10:30:00 costs 1,234.50 @ the Old Mill",
]
PII_VARIANTS = [
    "ANN.LEE7@MAIL.EXAMPLE.ORG",
    "(212) 555-0100",
    "Quirl wrote. Herr Quirl, Quirls and Hans Quirl",
    "4111111111111111 +1 (017) 555-7713 203.0.113.25",
    "word " * 300_000 + "a" * 300_000 + " 078-05-1120",
]


@pytest.fixture(scope="module")
def rewritten(spark) -> dict:
    texts = [*REPLACEMENT_PATTERNS, *TEXTS_WITHOUT_PII, *PII_VARIANTS]
    rows = collect_sorted_rows(
        replace_entities(documents_from_texts(spark, texts), KEY), "doc_id", "text"
    )
    return {texts[doc_id]: text for doc_id, text in rows}


@pytest.mark.parametrize("mention", REPLACEMENT_PATTERNS)
def test_surrogate_preserves_format_and_script(rewritten, mention):
    assert rewritten[mention] != mention
    assert re.fullmatch(REPLACEMENT_PATTERNS[mention], rewritten[mention])


def test_texts_without_pii_are_unchanged(rewritten):
    assert [rewritten[text] for text in TEXTS_WITHOUT_PII] == TEXTS_WITHOUT_PII


def test_surrogate_names_preserve_gender(rewritten):
    assert rewritten["Emma Okafor-McKay"].split()[0] in GIVEN_NAMES["latin", "female"]
    assert rewritten["Dr. Hans Quirl"].split()[1] in GIVEN_NAMES["latin", "male"]
    assert rewritten["Ольга Смирнова"].split()[0] in GIVEN_NAMES["cyrillic", "female"]


def test_card_and_iban_surrogates_have_valid_checksums(rewritten):
    digits = [
        int(digit)
        for digit in reversed(rewritten["4111 1111 1111 1111"].replace(" ", ""))
    ]
    assert (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0
    iban = rewritten["DE89 3704 0044 0532 0130 00"].replace(" ", "")
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def test_surrogates_are_consistent_across_formats_and_documents(rewritten):
    uppercase_email, phone, name_mentions, adjacent, long_text = (
        rewritten[text] for text in PII_VARIANTS
    )
    _, given_name, surname = rewritten["Dr. Hans Quirl"].split()
    assert uppercase_email == rewritten["Ann.Lee7@mail.example.org"].upper()
    assert phone == "({}) {}-{}".format(*rewritten["212.555.0100"].split("."))
    assert (
        name_mentions
        == f"{surname} wrote. Herr {surname}, Quirls and {given_name} {surname}"
    )
    card = rewritten["4111 1111 1111 1111"].replace(" ", "")
    assert (
        adjacent
        == f"{card} {rewritten['+1 (017) 555-7713']} {rewritten['203.0.113.25']}"
    )
    assert long_text == PII_VARIANTS[-1].replace(
        "078-05-1120", rewritten["078-05-1120"]
    )


def test_extracts_titled_and_standalone_mentions_from_long_name_list(spark):
    spellings = (
        letters
        for length in (2, 3)
        for letters in product(ascii_lowercase, repeat=length)
    )
    names = [
        name
        for letters in spellings
        if (name := "".join(letters).title()) not in TITLES
    ]
    text = " ".join(f"Ms {name}, Office; {name}'s desk." for name in names)
    mentions = (
        documents_from_texts(spark, [text])
        .select(extract_mentions(F.col("text")))
        .first()[0]
    )
    assert mentions == [name for name in names for _ in range(2)]


def test_surrogates_stay_unique_when_format_space_is_exhausted(spark):
    addresses = [f"{number}@x.org" for number in range(10)]
    surnames = [
        f"Ms {consonant}{vowel}"
        for consonant in "BCDFGHJKLMNPRSTVWZ"
        for vowel in "aeiou"
    ]
    result_df = replace_entities(documents_from_texts(spark, addresses + surnames), KEY)
    surrogates = {text for (text,) in collect_sorted_rows(result_df, "text")}
    assert len(surrogates) == 100
    assert not surrogates & {*addresses, *surnames}


def test_surrogates_depend_on_key_and_edge_case_rows_are_preserved(spark, rewritten):
    rows = [(None, "078-05-1120", None)] * 2
    documents_df = with_conflicting_columns(documents_from_rows(spark, rows))
    same_key_df, other_key_df = (
        replace_entities(documents_df, key) for key in (KEY, "another key")
    )
    assert same_key_df.columns == [*documents_df.columns, "n_entities"]
    assert (
        collect_sorted_rows(same_key_df, "text", "n_entities")
        == [(rewritten["078-05-1120"], 1)] * 2
    )
    assert collect_sorted_rows(other_key_df, "text") != collect_sorted_rows(
        same_key_df, "text"
    )
    assert "Python" not in get_executed_plan(same_key_df)
    assert replace_entities(documents_df.limit(0), KEY).collect() == []


def test_replaces_all_addresses_numbers_and_tokens_in_sample(spark, sample_export):
    pii_pattern = re.compile(
        r"\S+@\S+|\d{16}|\(\d{3}\) 555-\d{4}|(?:\d+\.){3}\d+|[0-9a-fA-F]{40}"
    )
    result = dict(
        collect_sorted_rows(
            queries.surrogate_texts(spark, sample_export), "doc_id", "text"
        )
    )
    for row in read_sample_rows(sample_export, "documents"):
        matches, text = pii_pattern.findall(row["text"]), result[row["doc_id"]]
        assert not any(value in text for value in matches)
        assert matches or text == row["text"]
