"""All names, addresses, numbers and credentials in this file are synthetic test data."""

import ipaddress
import random
import re
from string import ascii_lowercase

import pyarrow.parquet as pq
import pytest

from fieldtoll.llm import queries
from fieldtoll.llm.person_names import GIVEN_NAMES, build_given_name_mapping
from fieldtoll.llm.surrogates import replace_personal_data
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    make_corpus,
    prose,
    table,
    with_conflicting_columns,
)

TEXTS = {
    "email": "Write to Jo.Doe7@Mail.example.org, or jo.doe7@mail.example.org.",
    "phone": "Call +1 (415) 555-0134 or 415-555-0134, not +49 30 5550 1234.",
    "card": "Pay with 4111 1111 1111 1111 (4111111111111111).",
    "bank_account": "IBAN DE89 3704 0044 0532 0130 00 only",
    "social_security": "SSN 000-12-3456",
    "ip_address": "From 192.0.2.44 and 198.51.100.7.",
    "secret": 'db_password=hunter2hunter2, token = "0123456789abcdef0123"',
    "access_key": "AKIA" + "MADEUP0123456789 and " + "AKIA" + "MADEUPOFLETTERSX",
    "latin": "Maria Okafor met Dr. John Lindqvist. Ms. Okafor thanked John. Lindqvist left.",
    "elsewhere": "Ask Maria Okafor.",
    "cyrillic": "Иван Петров и Анна Петрова: почта@пример.рф",
    "clean": "Okafor and Maria. Version 2.0.1 of 2024-01-15, 1.2.3.4.5, a token: anything @ 1,250."
    " Years 2019 2020 2021 2022 in New York, x[1::2], face::bead.",
    "titled": "Mrs. Ingeborg Wilson and Mr. Tadeusz Brown",
}
# Maps each input text to its expected output, with surrogates masked as "_".
EXPECTED_MASKED_TEXTS = {
    "Maria Garcia Lopez and Dr. Juan de la Cruz": "_ _ _ and Dr. _ de la _",
    "Kevin Brown met Maria van der Berg-Smit.": "_ _ met _ van der _-_.",
    "JOHN SMITH WENT HOME. Smith stayed.": "_ _ WENT HOME. _ stayed.",
    "John Will left. Will you come? Ask Will.": "_ _ left. Will you come? Ask _.",
    "Why Nancy J. O'Neil And The Others Left": "Why _ J. _ And The Others Left",
    "Call 415 555 0199 or 电话415-555-0188请": "Call _ or 电话_请",
    "From 2001:db8::8a2e:370:7334, card: 1234 5678 9012 3456": "From _, _",
}
TEXTS |= {text: text for text in EXPECTED_MASKED_TEXTS}


@pytest.fixture(scope="module")
def results(spark):
    replaced_df = replace_personal_data(make_corpus(spark, list(TEXTS.values())), "key")
    return dict(zip(TEXTS, replaced_df.orderBy("doc_id").collect()))


def shape(text):
    return "".join(
        "9" if c.isdigit() else "Aa"[c.islower()] if c.isalpha() else c for c in text
    )


def get_surrogates(row):
    return [entity.surrogate for entity in row.entities]


@pytest.mark.parametrize("kind", list(TEXTS)[:8])
def test_replacement_preserves_format_for_each_entity_kind(results, kind):
    row = results[kind]
    assert {entity.kind for entity in row.entities} == {kind}
    assert shape(row.text) == shape(TEXTS[kind])
    assert all(
        surrogate in row.text and surrogate not in TEXTS[kind]
        for surrogate in get_surrogates(row)
    )


def test_surrogate_is_consistent_across_entity_formats(results):
    first, second = get_surrogates(results["email"])
    assert first.lower() == second and second.endswith(".org")
    with_code, without_code, foreign = (
        re.sub(r"\D", "", phone) for phone in get_surrogates(results["phone"])
    )
    assert with_code == "1" + without_code and foreign.startswith("49")
    spaced, compact = get_surrogates(results["card"])
    assert spaced.replace(" ", "") == compact


def test_surrogates_are_valid_values(results):
    card = [int(digit) for digit in get_surrogates(results["card"])[1]]
    assert (
        sum(card[1::2]) + sum(sum(divmod(2 * digit, 10)) for digit in card[::2])
    ) % 10 == 0
    account = get_surrogates(results["bank_account"])[0].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
    assert (
        len({ipaddress.ip_address(ip) for ip in get_surrogates(results["ip_address"])})
        == 2
    )
    assert re.fullmatch(
        r'db_password=\w{14}, token = "[0-9a-f]{20}"', results["secret"].text
    )


def test_name_surrogates_preserve_gender_script_and_coreference(results):
    female_first, female_last, male_first, male_last = get_surrogates(results["latin"])[
        :4
    ]
    expected = f"{female_first} {female_last} met Dr. {male_first} {male_last}. Ms. {female_last} thanked {male_first}. {male_last} left."
    assert results["latin"].text == expected
    assert results["elsewhere"].text == f"Ask {female_first} {female_last}."
    assert (
        female_first in GIVEN_NAMES[0].split() and male_first in GIVEN_NAMES[1].split()
    )
    assert (
        len(
            {
                female_first,
                female_last,
                male_first,
                male_last,
                "Maria",
                "Okafor",
                "John",
                "Lindqvist",
            }
        )
        == 8
    )
    male_first, male_last, female_first, female_last, _ = get_surrogates(
        results["cyrillic"]
    )
    assert (
        female_first in GIVEN_NAMES[2].split() and male_first in GIVEN_NAMES[3].split()
    )
    assert (
        female_last == male_last + "а"
        and male_last != "Петров"
        and male_last.endswith("ов")
    )
    assert not re.search("[A-Za-z]|почта", results["cyrillic"].text)


@pytest.mark.parametrize("text", EXPECTED_MASKED_TEXTS)
def test_replaces_whole_entities_and_preserves_surrounding_text(results, text):
    masked = results[text].text
    for surrogate in get_surrogates(results[text]):
        masked = masked.replace(surrogate, "_", 1)
    assert masked == EXPECTED_MASKED_TEXTS[text] and results[text].text != text


def test_infers_gender_from_title_for_unknown_names(results):
    assert re.fullmatch(
        r"Mrs\. [A-Z]\w+a \w+son and Mr\. [A-Z]\w+o \w+", results["titled"].text
    )
    assert not re.search("Ingeborg|Wilson|Tadeusz|Brown", results["titled"].text)


def test_replaces_thousands_of_names_in_one_document(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices(ascii_lowercase, k=9)).title() for _ in range(32_000)]
    names = list(zip(words[::2], words[1::2]))
    known_names_df = table(
        spark, [(given, "f") for given, _ in names[::2]], "name string, gender string"
    )
    text = ", ".join("Dr. " * (n % 2) + " ".join(name) for n, name in enumerate(names))
    (row,) = replace_personal_data(
        make_corpus(spark, [text]), "key", more_names=known_names_df
    ).collect()
    replaced = re.findall(r"\w{3,}", row.text)
    assert len(set(replaced)) == len(words) and not set(replaced) & set(words)


def test_text_without_pii_is_unchanged(results):
    assert (results["clean"].text, results["clean"].entities) == (TEXTS["clean"], [])


def test_given_name_mapping_is_keyed_permutation_without_fixed_points():
    mapping = build_given_name_mapping("key", GIVEN_NAMES)
    assert sorted(mapping) == sorted(mapping.values()) and all(
        a != b for a, b in mapping.items()
    )
    assert mapping != build_given_name_mapping("other", GIVEN_NAMES)


def test_surrogates_avoid_collisions_in_small_value_space(spark):
    email_prefixes = [
        f"{user}@{domain}" for user in ascii_lowercase for domain in ascii_lowercase
    ]
    addresses = [".".join(f"{n:04d}") for n in range(0, 10_000, 5)]
    addresses += [f"{prefix}.co" for prefix in email_prefixes[:300]] + [
        f"{prefix}.io" for prefix in email_prefixes[:500]
    ]
    rows = (
        replace_personal_data(make_corpus(spark, addresses * 2), "key")
        .orderBy("doc_id")
        .collect()
    )
    texts = [row.text for row in rows]
    assert texts[:2800] == texts[2800:]
    assert len(set(texts)) == 2800 and not set(texts) & set(addresses)
    assert list(map(shape, texts[:2300])) == list(map(shape, addresses[:2300]))
    assert all(re.fullmatch(r"[a-z]{1,2}@[a-z]\.io", text) for text in texts[2300:2800])


def test_null_empty_duplicate_and_long_rows_with_different_key(spark, results):
    filler = f"{prose(1, 100_000)} {'x' * 200_000} {'1.' * 50_000} "
    rows = [
        (None, TEXTS["email"]),
        (1, None),
        (2, ""),
        (3, TEXTS["email"]),
        (3, TEXTS["email"]),
    ]
    documents_df = make_corpus(
        spark, [*rows, (4, filler + " ".join([TEXTS["email"]] * 500))]
    )
    result_df = replace_personal_data(
        with_conflicting_columns(documents_df, "entities", "names"), "other"
    )
    assert_conflicting_columns_preserved(result_df)
    replaced_text, *other_texts = [
        row.text for row in result_df.orderBy("doc_id").collect()
    ]
    assert other_texts == [
        None,
        "",
        replaced_text,
        replaced_text,
        filler + " ".join([replaced_text] * 500),
    ]
    assert replaced_text not in (TEXTS["email"], results["email"].text)


def test_empty_input_returns_no_rows(spark):
    assert (
        replace_personal_data(make_corpus(spark, []), "key", given_names=[]).collect()
        == []
    )


def test_query_replaces_all_pii_and_preserves_other_text(spark, data_dir):
    pii_pattern = re.compile(
        r"\S+@\S+\w|\(\d+\) \d+-\d+|\d+(?:\.\d+){3}|AKIA\w+|\b(?=\w*\d)\w{16,}"
    )
    result_df = queries.personal_data_surrogates(spark, data_dir)
    assert_no_python_udfs(result_df)
    replaced_by_id = {row.doc_id: row for row in result_df.collect()}
    for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        actual, matches = replaced_by_id[row["doc_id"]], pii_pattern.findall(
            row["text"]
        )
        assert actual.n_entities == len(matches) and not any(
            value in actual.text for value in matches
        )
        assert pii_pattern.sub("", actual.text) == pii_pattern.sub("", row["text"])
    assert sum(row.n_entities for row in replaced_by_id.values()) > 50
