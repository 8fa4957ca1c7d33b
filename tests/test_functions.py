"""Check column expressions against plain Python, using exhaustive or generated inputs."""

import csv
import io
from fractions import Fraction
from itertools import product

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import line
from vitalgrid.functions import recodes
from vitalgrid.functions.causes import Codebook, CodeList, cause_profile, contains_any
from vitalgrid.functions.cells import split_csv_line
from vitalgrid.functions.fields import LAYOUT, Field
from vitalgrid.functions.rates import fraction_exceeds, fraction_sort_key
from vitalgrid.operators.records import decode_records
from vitalgrid.sources.standards import ICD10_LISTS, US_STATES

fast_hypothesis_settings = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def evaluate(spark, expression, **columns) -> list:
    return [row[0] for row in table(spark, **columns).select(expression).collect()]


def test_recodes_all_race_origin_and_sex_combinations(spark):
    cases = list(product(range(10), range(10), ["M", "F", "m", "U", " ", ""]))
    race, hispanic, sex = map(F.col, ("race", "hispanic", "sex"))
    labels = F.struct(
        recodes.recode_hispanic(hispanic),
        recodes.recode_race(race),
        recodes.recode_race_exclusive(race, hispanic),
        recodes.recode_race_group(race, hispanic),
        recodes.recode_sex(sex),
        recodes.recode_race_sex(race, hispanic, sex),
        recodes.recode_race_sex_exclusive(race, hispanic, sex),
    )
    columns = dict(
        zip(("race", "hispanic", "sex"), zip(*cases, strict=True), strict=True)
    )
    for (race_code, origin_code, sex_code), actual in zip(
        cases, evaluate(spark, labels, **columns), strict=True
    ):
        race_label = {1: "white", 2: "black", 4: "asian"}.get(race_code)
        sex_label = {"M": "male", "F": "female"}.get(sex_code)
        if origin_code <= 5:
            combined = sex_label and f"hisp_{sex_label}"
            assert actual == (
                "hispanic",
                race_label,
                None,
                "hispanic",
                sex_label or "na",
                combined,
                combined,
            )
        else:
            group = race_label or "other"
            combined = sex_label and f"{group}_{sex_label}"
            assert actual == (
                None,
                race_label,
                group,
                group,
                sex_label or "na",
                race_label and combined,
                combined,
            )


def test_recodes_all_education_code_pairs(spark):
    levels = ["edu_8th", "edu_high", "edu_college", "edu_grad", "edu_unk", None]
    edu89_levels = {
        f"{years:02d}": (years > 8) + (years > 12) + (years > 16) for years in range(18)
    } | {"99": 4}
    edu03_levels = dict(zip("123456789", [0, 1, 1, 2, 2, 2, 3, 3, 4], strict=True))
    edu89, edu03 = zip(
        *product([f"{n:02d}" for n in range(100)] + [" 8", ""], " 0123456789"),
        strict=True,
    )
    label = recodes.recode_education(F.col("edu89"), F.col("edu03"))
    expected = [
        levels[min(edu89_levels.get(a, 5), edu03_levels.get(b, 5))]
        for a, b in zip(edu89, edu03, strict=True)
    ]
    assert evaluate(spark, label, edu89=edu89, edu03=edu03) == expected


def test_month_and_age_recodes_are_null_outside_1_to_12(spark):
    code = F.col("code")
    month_and_age = F.struct(
        recodes.recode_month_name(code), recodes.recode_age(code, "unstated")
    )
    labels = evaluate(spark, month_and_age, code=list(range(100)))
    assert (labels[1], labels[12]) == (
        ("january", "age_under1"),
        ("december", "unstated"),
    )
    assert len(set(labels[1:13])) == 12
    assert {labels[0], *labels[13:]} == {(None, None)}


def test_recode_uses_first_matching_rule_and_treats_null_as_no_match(spark):
    rules = [("n > 5", "high"), (F.col("n") > 1, "middle")]
    values = [9, 3, 0, None]
    assert evaluate(spark, recodes.recode(rules), n=values) == [
        "high",
        "middle",
        None,
        None,
    ]
    assert evaluate(spark, recodes.recode(rules, "rest"), n=values)[2:] == [
        "rest",
        "rest",
    ]
    assert evaluate(spark, recodes.recode([], "rest"), n=[1]) == ["rest"]


@fast_hypothesis_settings
@given(
    codes=st.lists(st.text("AB1.\\|( #é", min_size=1, max_size=4), max_size=6),
    texts=st.lists(st.text("AB1.\\|( #éab\n", max_size=12), min_size=30, max_size=40),
)
def test_contains_any_matches_literal_substrings(spark, codes, texts):
    texts = [*texts, *(f"x{code}y" for code in codes), *(code[:-1] for code in codes)]
    expected = [any(code in text for code in codes) for text in texts]
    assert evaluate(spark, contains_any(F.col("text"), codes), text=texts) == expected


@fast_hypothesis_settings
@given(
    st.lists(
        st.tuples(
            st.sampled_from([0, 32, 35, 64, 79, 200, 449, 487, 489]),
            st.text("07 +-é😀٥\t\n", max_size=2),
            st.sampled_from([0, 33, 65, 147, 487, 488, 490, 490, 490]),
        ),
        min_size=30,
        max_size=40,
    )
)
def test_fixed_width_fields_use_character_offsets(spark, edits):
    texts = [
        (line()[:offset] + text + line()[offset + 1 :])[:length]
        for offset, text, length in edits
    ]
    for text, row in zip(
        texts, decode_records(table(spark, line=texts)).collect(), strict=True
    ):
        for name, start, length, numeric in LAYOUT:
            raw_value = text[start - 1 : start - 1 + length]
            is_number = (
                len(raw_value) == length and raw_value.isascii() and raw_value.isdigit()
            )
            assert row[name] == (
                raw_value if not numeric else int(raw_value) if is_number else None
            )


def test_decodes_custom_layout(spark):
    layout = [Field("a name", 1, 2), Field("size", 3, 2, numeric=True)]
    decoded_df = decode_records(table(spark, line=["ñu07", None]), layout)
    assert decoded_df.collect() == [("ñu07", "ñu", 7), (None, "", None)]


def test_cause_profile_deduplicates_and_sorts_codes(spark):
    blocks = ["12B45A1234 b45 B45 A12 C1", "   "]
    assert evaluate(spark, cause_profile(F.col("block")), block=blocks) == [
        "A12 A123 B45",
        "",
    ]


@fast_hypothesis_settings
@given(
    st.lists(
        st.lists(st.text('a,"\\ é', max_size=5), min_size=2), min_size=20, max_size=30
    )
)
def test_split_csv_line_round_trips_csv_writer_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert (
        evaluate(
            spark, split_csv_line(F.col("line")), line=buffer.getvalue().splitlines()
        )
        == rows
    )


def test_split_csv_line_returns_null_for_malformed_quotes_and_handles_long_lines(spark):
    lines = ['a"b,c', '"a"b,c', '"a,b', ' "a"', '"' + '""x' * 50_000, '"a",' * 50_000]
    sizes = evaluate(spark, F.array_size(split_csv_line(F.col("line"))), line=lines)
    assert sizes == [None] * 5 + [50_001]


def test_fraction_ordering_is_exact_beyond_double_precision(spark):
    max_long = 2**63 - 1
    pairs = [
        (max_long - 1, max_long),
        (max_long - 2, max_long - 1),
        (1, 3),
        (10**18, 3 * 10**18 + 1),
        (7, 2),
        (0, 5),
    ]
    fractions_df = table(spark, a=[a for a, _ in pairs], b=[b for _, b in pairs])
    expected = sorted(pairs, key=lambda pair: Fraction(*pair))
    assert fractions_df.orderBy(fraction_sort_key("a", "b")).collect() == expected
    exceeds = fraction_exceeds(("a", "b"), ("c", "a"))
    assert evaluate(
        spark, exceeds, a=[max_long - 1, 2], b=[max_long, 4], c=[max_long - 2, 1]
    ) == [True, False]


def test_codebook_ignores_empty_codes_and_unknown_fields():
    entries = [
        ("b", "contributing", "T1"),
        ("b", "underlying", "X1"),
        ("b", "contributing", "T1"),
    ]
    entries += [
        ("a", "underlying", "X2"),
        ("c", "contributing", ""),
        ("d", "other", "T2"),
    ]
    codebook = Codebook.from_entries(entries)
    assert [code_list.name for code_list in codebook] == ["a", "b"]
    assert codebook.drug_classes == [CodeList("b", ("X1",), ("T1",))]


def test_standard_lookup_tables_are_complete():
    codebook = Codebook(ICD10_LISTS)
    assert len(codebook["overdose"].codes) == 16
    assert len(codebook["opioid"].codes) == 6 and "T405" not in codebook["opioid"].codes
    assert [len(set(column)) for column in zip(*US_STATES, strict=True)] == [51, 51, 51]
