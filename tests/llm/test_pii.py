"""Tests for PII pseudonymization. All names, addresses, numbers and credentials are synthetic."""

import ipaddress
import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from flagfall.llm import queries
from flagfall.llm.entities import (
    digits_of,
    find_mentions,
    iban_remainder,
    luhn_remainder,
)
from flagfall.llm.person_names import (
    FEMALE,
    GENDER_BY_NAME,
    MALE,
    SCRIPTS,
    detect_script,
)
from flagfall.llm.pii import replace_personal_data
from flagfall.llm.surrogates import match_original_format, generate_surrogate
from flagfall.storage.scratch import create_scratch_path
from tests.llm.corpus import as_multiset, make_edge_case_rows, generate_text, table

KEY = b"test key"
EXAMPLES = [
    ("email", "Jo.Doe+7@mail.example.com"),
    ("email", "ольга@почта.example"),
    ("phone", "+1 (212) 555-0101"),
    ("phone", "212.555.0101"),
    ("phone", "+49 30 5550 1234"),
    ("card", "4111 1111 1111 1111"),
    ("card", "1234567812345678"),
    ("card", "378282246310005"),
    ("ssn", "900-12-3456"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("ipv4", "192.0.2.44"),
    ("ipv6", "2001:db8::8a2e:370"),
    ("secret", "ghp_madeUpForTheTest0123456789"),
]


def char_pattern(text):
    return re.sub(r"[^\W\d]", "a", re.sub(r"\d", "9", text))


def collect_surrogates(spark, texts, key=KEY, partitions=2):
    """Pseudonymize the texts and return the list of surrogates in each one."""
    docs_df = table(spark, list(enumerate(texts)), partitions=partitions)
    rows = sorted(replace_personal_data(docs_df, key).collect())
    return [
        [row.text[entity.start : entity.end] for entity in row.entities] for row in rows
    ]


@pytest.mark.parametrize(("kind", "original"), EXAMPLES)
def test_surrogate_preserves_entity_type_and_format(kind, original):
    (mention,) = find_mentions(f"see {original}, then go")
    assert (mention.kind, mention.start, mention.end) == (kind, 4, 4 + len(original))
    surrogate = match_original_format(
        kind, generate_surrogate(KEY, kind, mention.value, mention.gender, 0), original
    )
    assert surrogate != original and [
        match.kind for match in find_mentions(surrogate)
    ] == [kind]
    assert kind == "ipv6" or char_pattern(surrogate) == char_pattern(original)
    assert kind != "card" or luhn_remainder(digits_of(surrogate)) == 0
    assert kind != "iban" or iban_remainder(surrogate.replace(" ", "")) == 1
    assert kind != "email" or detect_script(surrogate[0]) == detect_script(original[0])


@pytest.mark.parametrize(
    "text",
    [
        "Released under the General Public License, version 3.0.1, on 2024-01-15 at 12:30:45.",
        "Pi, 3.1415926535897932 and 999.1.2.3 and 1.2.3.4.5 and std::vector are no addresses.",
        "A token: something. Maria is a name, and a password = required.",
    ],
)
def test_finds_no_mentions_in_text_without_pii(text):
    assert find_mentions(text) == []


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    english, same_surname, russian, greek = collect_surrogates(
        spark,
        [
            "Anna Quill met Mr. Brandt. Later Ms Quill said that Anna had left.",
            "Peter J. Quill wrote.",
            "Вчера Ольга Выдумкина и Иван Небылов",
            "Η Ελένη Φανταστική",
        ],
    )
    anna, quill, brandt, *later_mentions = english
    assert later_mentions == [quill, anna] and same_surname[1] == quill != brandt
    given_names = [anna, same_surname[0], russian[0], russian[2]]
    assert [GENDER_BY_NAME[name.lower()] for name in given_names] == [FEMALE, MALE] * 2
    assert russian[1].lower() in SCRIPTS["CYRILLIC"].family[FEMALE]
    assert {detect_script(name[0]).vowels for name in greek} == {
        SCRIPTS["GREEK"].vowels
    }


def test_uppercase_name_maps_to_same_surrogate(spark):
    text = "ANNA QUILL RESIGNS\nAnna Quill and Mr McAdoo left. Signed, MCADOO"
    ((*heading, anna, quill, mcadoo, signature),) = collect_surrogates(spark, [text])
    assert [*heading, signature] == [anna.upper(), quill.upper(), mcadoo.upper()]


@pytest.mark.parametrize("after", [" EUR", " 2024", " 2024 PAID 12"])
def test_iban_checksum_determines_end_of_match(after):
    iban = "ES91 2100 0418 4502 0005 1332"
    assert [mention[:3] for mention in find_mentions(iban + after)] == [
        (0, len(iban), "iban")
    ]


def test_detects_adjacent_ibans():
    mentions = find_mentions("BE68 5390 0754 7034 GB82 WEST 1234 5698 7654 32")
    assert [mention.value for mention in mentions] == [
        "BE68539007547034",
        "GB82WEST12345698765432",
    ]


def test_surrogates_are_consistent_across_formats_and_deterministic_per_key(spark):
    texts = [
        "jo@example.com +1 (212) 555-0101",
        "JO@EXAMPLE.COM 212-555-0101 al@example.com",
    ]
    first, second = surrogates_by_doc = collect_surrogates(spark, texts)
    assert first[0].upper() == second[0] and digits_of(first[1])[1:] == digits_of(
        second[1]
    )
    assert first[0] != second[2] and first[0].split("@")[1] == second[2].split("@")[1]
    assert collect_surrogates(spark, texts, partitions=1) == surrogates_by_doc
    assert collect_surrogates(spark, texts, key=b"another key") != surrogates_by_doc


def test_surrogates_do_not_collide_in_small_value_space(spark):
    addresses = [
        f"1.{a}.{b}.{c}"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    names = [f"Q{a}{b}x" for a in "abcdefghij" for b in "abcdefghij"]
    surrogates_by_doc = collect_surrogates(
        spark, [" ".join(addresses), " ".join(f"Mrs {name}," for name in names)]
    )
    for originals, surrogates in zip([addresses, names], surrogates_by_doc):
        assert len({*surrogates}) == len(originals) and not {*surrogates} & {*originals}
    assert all(ipaddress.ip_address(address) for address in surrogates_by_doc[0])


def test_handles_edge_case_rows_and_leaves_no_pii_in_scratch(spark):
    secret = 'token = "0123456789abcdef0123456789abcdef"'
    pii_rows = [
        (4, secret),
        (None, secret),
        (None, secret),
        (9, f"{generate_text(1, 40_000)} 🚕 {secret}"),
    ]
    clean_rows = make_edge_case_rows()
    docs_df = table(spark, clean_rows + pii_rows).withColumns(
        {"entities": F.lit(1), "key": F.lit(2)}
    )
    rows = replace_personal_data(docs_df, KEY).collect()
    assert as_multiset(
        (row.doc_id, row.text) for row in rows if not row.entities
    ) == as_multiset(clean_rows)
    (replacement,) = {row.text[-len(secret) :] for row in rows if row.entities}
    assert replacement != secret and re.fullmatch('token = "[0-9a-f]{32}"', replacement)
    assert len(rows) == len(clean_rows) + 4 and {row.key for row in rows} == {2}
    scratch_dir = Path(urlparse(create_scratch_path(spark, "any")).path).parent
    assert not [
        path
        for name in ("mentions", "entities")
        for path in scratch_dir.glob(f"{name}-*")
    ]


def test_handles_empty_input(spark):
    assert replace_personal_data(table(spark, []), KEY).collect() == []


def test_query_replaces_all_pii_and_preserves_other_text(spark, small_dir):
    pattern = re.compile(
        r"\S+@\S+\w|\d{16}|\d+(?:\.\d+){3}|\(\d{3}\) \d+-\d+|[0-9a-fA-F]{40}"
    )
    texts = dict(
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    originals = {value for text in texts.values() for value in pattern.findall(text)}
    assert originals
    for row in queries.pseudonymized_texts(spark, small_dir).collect():
        assert originals.isdisjoint(pattern.findall(row.text))
        assert pattern.sub("", row.text) == pattern.sub("", texts[row.doc_id])
