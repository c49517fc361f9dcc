"""All names, addresses and numbers in this module are synthetic test data."""

import re
from collections import Counter
from ipaddress import ip_address

import pytest

from driftload.control import create_local_df
from driftload.llm.entities import GIVEN_NAMES
from driftload.llm.surrogates import assign_surrogates, replace_personal_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

# Case name -> (input text, regex the pseudonymized text must match).
CASES = {
    "email": (
        "Mail Jo.Doe7@mail.example.com.",
        r"Mail (\w\w\.\w{3}\d@\w{4}\.\w{7}\.com)\.",
    ),
    "same email": ("jo.doe7@mail.example.com", r"([a-z0-9.@]+)"),
    "unspaced": (
        "連絡先はkai@example.orgです",
        r"連絡先は([a-z]{3}@[a-z]{7}\.org)です",
    ),
    "phone": (
        "+1 (212) 555-0134, 212.555.0134",
        r"\+1 \((\d{3})\) (\d{3})-(\d{4}), \1\.\2\.\3",
    ),
    "abroad": ("+49 30 5550 1234, 030 5550 1234", r"\+49 (\d\d \d{4} \d{4}), 0\1"),
    "card": (
        "4000 1234 5678 9010 4000123456789010",
        r"(4\d{3}) (\d{4}) (\d{4}) (\d{4}) \1\2\3\4",
    ),
    "iban": ("IBAN DE00 1234 5678 9012 3456 78", r"IBAN (DE\d\d(?: \d{4}){4} \d\d)"),
    "ssn": ("(900-12-3456)", r"\((\d{3}-\d\d-\d{4})\)"),
    "ip": (
        "192.0.2.44:80 and 2001:db8::ff00:42",
        r"(\d{3}\.\d\.\d\.\d\d):80 and ([0-9a-f:]{17})",
    ),
    "woman": (
        "Anna Weber left, so Anna rang Dr. Weber.",
        r"(\w+) (\w+) left, so \1 rang Dr. \2.",
    ),
    "shouted": ("Bob Lang, BOB LANG", r"(\w+ [A-Z][a-z]+), (?=[^a-z]+$)(?i:\1)"),
    "man": (
        "said Иван Петров, и Петров ушёл",
        r"said (\w+) ([А-Я][а-я]{3}ов), и \2 ушёл",
    ),
    "greek": ("Ελένη Παππάδου", r"(\w+) ([Α-Ω][α-ω]{5}ου)"),
}
TEXTS_WITHOUT_PII = [
    *EDGE_CASE_TEXTS,
    generate_text(0, 500),
    "Dr. A" + "a" * 100_000,
    "Version 2.0. of 2024-01-15, pi is 3.1415926535897932, build 1.2.3.4.5 at 12:30:45, 1,000.50",
    "The General Public License. Weber grills. Anna alone. std::vector and user@host",
]


@pytest.fixture(scope="module")
def replaced(spark):
    texts = [*(text for text, _ in CASES.values()), *TEXTS_WITHOUT_PII]
    docs = add_conflicting_columns(
        documents(spark, texts), "row", "digest", "mentions", "names", "count"
    )
    result = replace_personal_data(docs, "first key")
    assert result.dtypes == docs.dtypes
    return {texts[row.doc_id]: row.text for row in result.collect()}


@pytest.fixture
def parts(replaced):
    return lambda case: re.fullmatch(CASES[case][1], replaced[CASES[case][0]]).groups()


@pytest.mark.parametrize("case", CASES)
def test_replaces_pii_with_consistent_format_preserving_surrogates(replaced, case):
    text, pattern = CASES[case]
    assert (match := re.fullmatch(pattern, replaced[text])), replaced[text]
    assert not any(part in text for part in match.groups())


def test_texts_without_pii_are_unchanged(replaced):
    assert [replaced[text] for text in TEXTS_WITHOUT_PII] == TEXTS_WITHOUT_PII


def test_surrogates_are_consistent_across_documents(parts):
    (capitalised,), (lowercase,) = parts("email"), parts("same email")
    assert capitalised[0].isupper() and capitalised.lower() == lowercase


def test_given_name_surrogates_preserve_script_and_gender(parts):
    assert parts("woman")[0] in GIVEN_NAMES["Latin", "female"]
    assert parts("man")[0] in GIVEN_NAMES["Cyrillic", "male"]
    assert parts("greek")[0] in GIVEN_NAMES["Greek", "female"]


def test_card_iban_and_ip_surrogates_are_valid(parts):
    digits = [int(digit) for digit in reversed("".join(parts("card")))]
    assert (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0
    iban = parts("iban")[0].replace(" ", "")
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    assert [ip_address(address).version for address in parts("ip")] == [4, 6]


def test_retries_collisions_until_surrogates_are_unique(spark):
    # Only 729 addresses have this format, so many surrogates collide on the first attempt.
    values = [
        f"{a}.{b}.{c}" for a in range(1, 5) for b in range(1, 6) for c in range(1, 4)
    ]
    rows = [("ipv4", value) for value in values]
    entities = create_local_df(spark, rows, "kind string, value string")
    assignments = (
        assign_surrogates(entities, "first key").where("kind = 'ipv4'").collect()
    )
    assert sorted(row.value for row in assignments) == values
    assert len({row.surrogate for row in assignments} - set(values)) == len(values)


def test_surrogates_depend_on_key_and_rows_with_duplicate_or_null_ids_are_preserved(
    spark, replaced
):
    text = CASES["same email"][0]
    many_emails = " ".join(f"user{n}@example.org" for n in range(2000))
    docs = documents(
        spark, [text, text, text, "clean", many_emails], [1, 1, None, 1, 2]
    )
    rows = replace_personal_data(docs, "second key", count_as="n").collect()
    assert Counter((row.doc_id, row.n) for row in rows) == {
        (1, 1): 2,
        (None, 1): 1,
        (1, 0): 1,
        (2, 2000): 1,
    }
    assert len({row.text for row in rows if row.n == 1} - {text, replaced[text]}) == 1
    assert [
        len({*row.text.split()} - {*many_emails.split()}) for row in rows if row.n > 1
    ] == [2000]


def test_empty_input_returns_no_rows(spark):
    assert replace_personal_data(documents(spark, []), "first key").collect() == []
