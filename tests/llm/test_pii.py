"""Tests for PII pseudonymisation. All personal data here is synthetic."""

import ipaddress
import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import array, col, size

from presslake.llm import jobs
from presslake.llm.feistel import FeistelCipher, field
from presslake.llm.pii import pseudonymise
from tests.llm.support import (
    assert_no_python_udf_or_shuffle,
    collect_multiset,
    make_df,
    make_edge_case_documents,
)

PII_SAMPLES = {
    "Jo.Doe7@mail.example.com": "email",
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "8171999927660000": "card",
    "BE68 5390 0754 7034": "iban",
    "GB82WEST12345698765432": "iban",
    "DE89 3704 0044 0532 0130 00": "iban",
    "+1 (212) 555-0142": "phone",
    "212-555-0142": "phone",
    "+12125550142": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.33": "ip_address",
    "2001:db8::8a2e:370:7334": "ipv6_address",
    "2001:0DB8:0000:0000:0000:8A2E:0370:7334": "ipv6_address",
    "123-45-6789": "ssn",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
}
NON_PII_SAMPLES = (
    "4111111111111112 666-12-3456 2023-02-30 300.1.2.3 1.2.3.4.5 GB83WEST12345698765432 "
    "Version 2.0. in 1984, a4111111111111111f @home rows[2000::2] feed::face:cafe 10:30:59"
)


def is_luhn_valid(number):
    digits = [int(digit) for digit in reversed(re.findall(r"\d", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


@pytest.fixture(scope="module")
def pseudonyms(spark):
    docs_df = make_df(
        spark, [(doc_id, f"😀 {value}.") for doc_id, value in enumerate(PII_SAMPLES)]
    )
    rows = pseudonymise(docs_df, "key").orderBy("doc_id").collect()
    assert [row.pii_kinds for row in rows] == [[kind] for kind in PII_SAMPLES.values()]
    return {value: row.text[2:-1] for value, row in zip(PII_SAMPLES, rows)}


def test_pseudonyms_differ_but_preserve_format_and_validity(pseudonyms):
    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value and shape(pseudonym) == shape(value)
        if PII_SAMPLES[value] == "card":
            assert is_luhn_valid(pseudonym) and pseudonym[0] == value[0]
        if PII_SAMPLES[value] == "iban":
            rearranged = (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
            assert int("".join(str(int(char, 36)) for char in rearranged)) % 97 == 1
    ipaddress.ip_address(pseudonyms["192.0.2.33"])


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    digits = {
        value: re.sub(r"\D", "", pseudonym) for value, pseudonym in pseudonyms.items()
    }
    assert digits["4111111111111111"] == digits["4111 1111 1111 1111"]
    assert (
        digits["+1 (212) 555-0142"]
        == digits["+12125550142"]
        == "1" + digits["212-555-0142"]
    )
    date_formats = {
        "1984-02-29": "%Y-%m-%d",
        "29.02.1984": "%d.%m.%Y",
        "02/29/1984": "%m/%d/%Y",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonyms[date], fmt)
                for date, fmt in date_formats.items()
            }
        )
        == 1
    )


def test_compressed_and_expanded_ipv6_map_to_same_address(pseudonyms):
    addresses = [
        pseudonym
        for value, pseudonym in pseudonyms.items()
        if PII_SAMPLES[value] == "ipv6_address"
    ]
    compressed, expanded = map(ipaddress.IPv6Address, addresses)
    assert compressed == expanded


def test_detects_pii_next_to_tokens_resembling_card_or_iban_groups(spark, pseudonyms):
    template = "In 2024 {0}, {1} BANK, {1} 1999"
    values = ["4111 1111 1111 1111", "BE68 5390 0754 7034"]
    pseudonymised = pseudonymise(
        make_df(spark, [(1, template.format(*values))]), "key"
    ).first()
    assert pseudonymised.text == template.format(*map(pseudonyms.get, values))


def test_pseudonymises_date_part_of_timestamp(spark, pseudonyms):
    pseudonymised = pseudonymise(
        make_df(spark, [(1, "1984-02-29T10:30")]), "key"
    ).first()
    assert pseudonymised.text == pseudonyms["1984-02-29"] + "T10:30"


def test_inverse_restores_text_only_with_same_secret(spark):
    text = " ".join([*PII_SAMPLES, NON_PII_SAMPLES] * 200)
    pseudonymised = pseudonymise(make_df(spark, [(1, text)]), "key").first()
    assert (
        pseudonymised.text.count(NON_PII_SAMPLES) == 200
        and pseudonymised.pii_kinds == [*PII_SAMPLES.values()] * 200
    )
    pseudonymised_df = make_df(spark, [(1, pseudonymised.text)])
    assert pseudonymise(pseudonymised_df, "key", inverse=True).first().text == text
    assert pseudonymise(pseudonymised_df, "other", inverse=True).first().text != text


def test_feistel_cipher_permutes_entire_domain(spark):
    id_col = col("id")
    fields = array(
        field(id_col % 7 + 3, 3, 7),
        field(id_col % 10, 0, 10),
        field(id_col % 13 + 1, 1, 13),
    )
    rows = (
        spark.range(910)
        .select(fields["value"], FeistelCipher("key").permuted(fields, "t"))
        .collect()
    )
    assert sorted(original for original, _ in rows) == sorted(
        permuted for _, permuted in rows
    )
    assert sum(original == permuted for original, permuted in rows) < 10


def test_replaces_only_pii_in_sample(spark, corpus, corpus_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+|\+1 \(\d+\) \d+-\d+|\b\d+\.\d+\.\d+\.\d+|\b\d{16}\b"
    )
    result_df = jobs.pseudonymised_documents(spark, corpus_dir)
    assert_no_python_udf_or_shuffle(result_df)
    num_replaced = 0
    for (_, original_text), row in zip(corpus, result_df.collect(), strict=True):
        assert pii_pattern.split(original_text or "") == pii_pattern.split(
            row.text or ""
        )
        for old, new in zip(
            pii_pattern.findall(original_text or ""),
            pii_pattern.findall(row.text or ""),
        ):
            assert (old == new) == (old.isdigit() and not is_luhn_valid(old))
            num_replaced += old != new
    assert num_replaced > 20


def test_handles_edge_case_rows_and_clashing_columns(spark):
    docs_df = make_df(spark, make_edge_case_documents()).withColumnRenamed(
        "spans", "pii_kinds"
    )
    result_df = pseudonymise(docs_df, "key")
    assert sorted(result_df.columns) == sorted(docs_df.columns)
    actual = collect_multiset(result_df, "doc_id", "text", "found", size("pii_kinds"))
    assert actual == Counter((*row, "found", 0) for row in make_edge_case_documents())
    assert pseudonymise(make_df(spark, []), "key").collect() == []
