"""Tests that pseudonymization is format-preserving, consistent and reversible. All keys and PII are synthetic."""

import re
from datetime import date, datetime, timedelta
from hashlib import sha256
from ipaddress import IPv4Address

import pytest

from meterlake.llm import queries
from meterlake.llm.pseudonyms import Cipher, pseudonymize, pseudonymize_text
from tests.llm.corpus import (
    assert_input_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    stored_rows,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, collect_rows

KEY = b"a key that is made up for the tests"
PII_SAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "078-05-1120": "ssn",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ipv4",
    "Jane.Doe42@example.com": "email",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "29/02/2024": "date",
}


def pseudonymize_with_key(text: str, key: bytes = KEY, step: int = 1) -> str:
    return pseudonymize_text(text, Cipher(key, step))[0]


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def passes_luhn(number: str) -> bool:
    weighted_digits = "".join(
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(reversed(number))
    )
    return sum(map(int, weighted_digits)) % 10 == 0


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_cipher_is_a_permutation_without_fixed_points(size):
    ciphertexts = [
        Cipher(KEY).permute(plaintext, size, "test") for plaintext in range(size)
    ]
    assert sorted(ciphertexts) == list(range(size)) and all(
        ciphertext != plaintext for plaintext, ciphertext in enumerate(ciphertexts)
    )
    assert [
        Cipher(KEY, -1).permute(ciphertext, size, "test") for ciphertext in ciphertexts
    ] == list(range(size))


@pytest.mark.parametrize("value, kind", PII_SAMPLES.items())
def test_pseudonymization_preserves_format_and_is_reversible(value, kind):
    text, replacement_counts = pseudonymize_text(
        f"See ({value}), or {value}.", Cipher(KEY)
    )
    assert replacement_counts == {kind: 2} and text == "See ({0}), or {0}.".format(
        pseudonymize_with_key(value)
    )
    assert shape(pseudonymize_with_key(value)) == shape(value)
    assert (
        len(
            {
                value,
                pseudonymize_with_key(value),
                pseudonymize_with_key(value, KEY + b"!"),
            }
        )
        == 3
    )
    assert pseudonymize_with_key(pseudonymize_with_key(value), step=-1) == value


@pytest.mark.parametrize(
    "iban",
    [
        "BE68 5390 0754 7034",
        "AT611904300234573201",
        "MT84 MALT 0110 0001 2345 MTLC AST0 01S",
    ],
)
@pytest.mark.parametrize(
    "after", ["100 EUR", "BANK", "2024-02-29", "4111 1111 1111 1111"]
)
def test_iban_match_excludes_trailing_text(iban, after):
    assert pseudonymize_with_key(iban) != iban
    assert (
        pseudonymize_with_key(f"{iban} {after}")
        == f"{pseudonymize_with_key(iban)} {pseudonymize_with_key(after)}"
    )


def test_pseudonyms_are_valid_values():
    assert passes_luhn(pseudonymize_with_key("4111111111111111"))
    iban = pseudonymize_with_key("GB82WEST12345698765432")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert all(
        IPv4Address(pseudonymize_with_key(f"192.0.2.{host}")) for host in range(256)
    )


def test_pseudonyms_are_consistent_across_formats():
    assert extract_digits(
        pseudonymize_with_key("4111 1111 1111 1111")
    ) == pseudonymize_with_key("4111111111111111")
    assert extract_digits(
        pseudonymize_with_key("+1 (202) 555-0143")
    ) == "1" + extract_digits(pseudonymize_with_key("202-555-0143"))
    expected_date = date.fromisoformat(pseudonymize_with_key("2024-02-29"))
    date_formats = {"29.02.2024": "%d.%m.%Y", "2/29/2024": "%m/%d/%Y"}
    date_formats |= {"February 29, 2024": "%B %d, %Y", "29 February 2024": "%d %B %Y"}
    assert {
        datetime.strptime(pseudonymize_with_key(text), fmt).date()
        for text, fmt in date_formats.items()
    } == {expected_date}
    assert pseudonymize_with_key("2024-02-29T10:30:00") == f"{expected_date}T10:30:00"


def test_date_pseudonyms_are_unique_and_consistent_across_formats():
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(366)]
    pseudonyms = {
        day: date.fromisoformat(pseudonymize_with_key(str(day))) for day in days
    }
    assert len(set(pseudonyms.values())) == len(days)
    for day, pseudonym in pseudonyms.items():
        for fmt in ["%d.%m.%Y", "%m/%d/%Y", *(["%d/%m/%Y"] if day.day > 12 else [])]:
            assert (
                pseudonymize_with_key(day.strftime(fmt))
                == pseudonym.strftime(fmt)
                != day.strftime(fmt)
            )
            assert pseudonymize_with_key(
                pseudonym.strftime(fmt), step=-1
            ) == day.strftime(fmt)


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112",
        "DE88370400440532013000",
        "666-05-1120",
        "192.0.2.256 1.2.3.4.5 01.2.3.4",
        "2023-02-29 1850-01-01 0000-00-00 45/45/2020",
        "version 2.0 of 1999, pi is 3.141592653589793, id a4111111111111111f",
    ],
)
def test_pii_lookalikes_are_unchanged(text):
    assert pseudonymize_with_key(text) == text


def test_edge_case_rows_round_trip_through_spark(spark, shuffled):
    rows = [
        *edge_case_rows(),
        (1, " and ".join(PII_SAMPLES)),
        (2, generate_text(2, 40_000) + " 192.0.2.17"),
    ]
    pseudonymized_df = pseudonymize(with_clashing_columns(documents(spark, rows)), KEY)
    actual = pseudonymized_df.toArrow()
    assert_input_columns_preserved(actual)
    derived_key = sha256(KEY).digest()
    replacement_counts = {1: len(PII_SAMPLES), 2: 1}
    expected = [
        (
            doc_id,
            text and pseudonymize_with_key(text, derived_key),
            replacement_counts.get(doc_id, 0),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(collect_rows(actual, "doc_id", "text", "n_replaced"), expected)
    assert_same_rows(
        pseudonymize(pseudonymized_df, KEY, undo=True).select("doc_id", "text"), rows
    )
    assert pseudonymize(documents(spark, []), KEY).isEmpty()
    with pytest.raises(ValueError, match="at least"):
        pseudonymize(pseudonymized_df, b"short")


def test_query_replaces_all_pii_and_preserves_other_text(
    spark, scalable_plans, medium_data
):
    pseudonymized_texts = dict(
        collect_rows(queries.pseudonymized_texts(spark, medium_data), "doc_id", "text")
    )
    pii_pattern = (
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+|\b\d{16}\b"
    )
    match_count = 0
    for doc_id, text in stored_rows(medium_data, "documents", "doc_id", "text"):
        assert re.sub(pii_pattern, "", pseudonymized_texts[doc_id]) == re.sub(
            pii_pattern, "", text
        )
        for value in re.findall(pii_pattern, text):
            match_count += 1
            assert (value in pseudonymized_texts[doc_id]) == (
                value.isdigit() and not passes_luhn(value)
            )
    assert match_count > 50
