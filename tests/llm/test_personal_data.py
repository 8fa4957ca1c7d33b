"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

import pyarrow.compute as pc

from tests.llm.corpora import make_edge_case_documents, table
from vitalgrid.llm.personal_data import NORMALIZERS, find_personal_data

OBFUSCATED_PII = [
    ("email", "jo [at] example [dot] org"),
    ("email", "jo dot doe at example dot co dot uk"),
    ("email", "jo AT example.org"),
    ("email", "jo_at_example_dot_org"),
    ("email", "jo  { at }  example.org"),
    ("email", "JO(AT)EXAMPLE.ORG"),
    ("email", "jо@еxаmple.оrg"),
    ("email", "jo＠exam​ple．org"),
    ("ip", "192 dot 0 dot two dot 17"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot one seven"),
    ("card", "four" + " one" * 15),
    ("card", "４111 1111 ١111 1­111"),
    ("card", "4111 1111 1111 111 оne"),
    ("phone", "plus one, two zero two, five five five, zero one four three"),
    ("phone", "+1 202 five-five-five 0143"),
    ("phone", "two zero two, five five five, zero one four three"),
    ("phone", "+1 2O2 555 Ol43"),
    ("ip", "l92.O.2.17"),
    ("card", "4lll 1111 11I1 111l"),
    ("email", "&#106;o&#64;example&#x2E;or&#103;"),
    ("email", "jo&commat;example&period;org"),
    ("email", "jo%40example%2eorg"),
    ("email", "jo arroba example punto org"),
    ("email", "jo (arobase) example (point) org"),
    ("ip", "eins neun zwei Punkt null Punkt zwei Punkt FÜNF"),
    ("phone", "zéro un, neuf neuf, zéro zéro, un deux, trois quatre"),
    ("phone", "más uno, dos cero dos, cinco cinco cinco, cero uno cuatro tres"),
    ("phone", "two zero two, triple five, zero one double four"),
]
NON_PII_TEXTS = [
    "Look at example.org at one or two, plus one more.",
    "The dot com years: one two three four.",
    "Привет, это просто текст. Καλημέρα.",
    "four" + " one" * 14 + " two",
    "Nine, eight, seven, six, five, four, three, two, one, zero: lift-off.",
    "See part 3.I.2, and add 10l of H2O or O2.",
    "Look at this point here: fish &amp; chips, &nosuch; &#1; and a double six.",
    "Un, deux, trois: un livre neuf. Dos más dos son cuatro. Gib acht, Punkt eins.",
    "un " * 12 + "et " + "dos, " * 17,
]


def is_card_number(digits):
    doubled = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        12 <= len(digits) <= 19 and sum(map(int, "".join(map(str, doubled)))) % 10 == 0
    )


def reference_pii_spans(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
        "card": (r"[0-9]([ -]?[0-9])+", lambda s: is_card_number(extract_digits(s))),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda s: 9 <= len(extract_digits(s)) <= 15,
        ),
    }
    spans = [
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def test_unobfuscated_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"0112.....- @+(_é😀a",
        "255",
        "256",
        "0007",
        "1.2.",
        "a@b.c",
        "4111 1111",
        "+1 202 555",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    rows = find_personal_data(table(spark, enumerate(texts))).collect()
    for row in rows:
        assert [
            span[:3] for span in row.spans if not span.disguised
        ] == reference_pii_spans(row.text)
    assert {span.kind for row in rows for span in row.spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_obfuscated_spans_map_to_original_offsets(spark):
    prefix = "😀 ﬁne​ [dot] two three: "
    texts = [f"{prefix}{pii}; end" for _, pii in OBFUSCATED_PII] + NON_PII_TEXTS
    rows = (
        find_personal_data(table(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    detected = [
        [(s.kind, r.text[s.start : s.end]) for s in r.spans if s.disguised]
        for r in rows
    ]
    assert detected == [[case] for case in OBFUSCATED_PII] + [[]] * len(NON_PII_TEXTS)
    expected_redacted = [
        f"{prefix}[{kind.upper()}]; end" for kind, _ in OBFUSCATED_PII
    ] + NON_PII_TEXTS
    assert [row.redacted for row in rows] == expected_redacted


def test_word_after_phone_number_is_not_parsed_as_digit(spark):
    suffixes = [" Un livre", " uno de ellos", " unième", " septéne"]
    texts = [f"+1 202 555 0143{suffix}" for suffix in suffixes]
    rows = (
        find_personal_data(table(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.redacted for row in rows] == [f"[PHONE]{suffix}" for suffix in suffixes]


def test_normalizer_only_changes_text_matching_its_prefilter():
    rng = random.Random(1)
    words = (
        "one UN fünf ZÉRO dos double plus más at dot punto (at) &#64; %40 l O".split()
    )
    fragments = [*words, *"        ..,-+17aéо"]
    texts = ["".join(rng.choices(fragments, k=6)) for _ in range(20_000)]
    for normalizer in NORMALIZERS:
        changed = [text for text in texts if normalizer.apply(text)[0] != text]
        assert changed
        assert all(pc.match_substring_regex(changed, normalizer.cue).to_pylist())


def test_handles_edge_cases_and_backtracking_prone_input(spark):
    long_runs = [
        "a" * 300_000 + " @",
        "1" * 300_000 + ".1.1.1",
        "one " * 50_000,
        "a at b " * 9000,
    ]
    documents = make_edge_case_documents() + list(
        enumerate(text + "; x at y dot z" for text in long_runs)
    )
    rows = find_personal_data(table(spark, documents)).collect()
    assert len(rows) == len(documents)
    for row in rows:
        assert row.redacted == (row.text or "").replace("x at y dot z", "[EMAIL]")


def test_empty_input(spark):
    assert find_personal_data(table(spark, [])).collect() == []
