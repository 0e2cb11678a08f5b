from datetime import date
from itertools import product

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthroll.functions.parsing import (
    text_or_null,
    to_bigint,
    to_double,
    to_id,
    to_int,
)
from hearthroll.operators.cleaning import clean
from hearthroll.operators.deduplication import deduplicate_houses
from hearthroll.schema import RAW_TYPES, REGISTER_TYPES, VALUE_COLUMNS, to_ddl
from hearthroll.settings import REPORTING_YEAR_SETTING
from hearthroll.sources.tables import read_cleaned_table
from tests import by_hand
from tests.support import assert_same_rows, configured, raw_row, to_tuples

# Each case is an input string followed by its expected double, int, bigint and ID values.
NUMBER_FORMAT_CASES = [
    ("2 661.10", 2661.1, 2661, 2661, 2661),
    ("2\N{NO-BREAK SPACE}661,10", 2661.1, 2661, 2661, 2661),
    ("1,234", 1.234, 1, 1, 1),
    ("-12.9", -12.9, -12, -12, -12),
    ("\t+7 ", 7.0, 7, 7, 7),
    ("7.", 7.0, 7, 7, 7),
    (".5", 0.5, 0, 0, None),
    ("1e3", 1000.0, 1000, 1000, None),
    ("-2147483648.9", -2147483648.9, -(2**31), -(2**31), -(2**31)),
    ("3000000000", 3e9, None, 3_000_000_000, 3_000_000_000),
    ("9007199254740993", 2.0**53, None, 2**53, 2**53 + 1),
    ("9223372036854775807", 2.0**63, None, None, 2**63 - 1),
    ("-9223372036854775808", -(2.0**63), None, -(2**63), -(2**63)),
    ("0" * 30 + "7", 7.0, 7, 7, 7),
    *(
        (invalid_text, None, None, None, None)
        for invalid_text in [
            None,
            "",
            "  ",
            "—",
            "NaN",
            "Infinity",
            "1e999",
            "9" * 400,
            "1.5d",
            "0x10",
            "1_000",
            "1,234.5",
            "+",
            ".",
            "٣",
            "2\N{NARROW NO-BREAK SPACE}661",
            "7\x00",
            "7\x85",
        ]
    ),
]


def test_number_spellings(spark):
    input_df = spark.createDataFrame(
        [case[:1] for case in NUMBER_FORMAT_CASES], "text string"
    )
    text_col = F.col("text")
    parsed_df = input_df.select(
        text_col,
        to_double(text_col),
        to_int(text_col),
        to_bigint(text_col),
        to_id(text_col),
    )
    assert to_tuples(parsed_df) == NUMBER_FORMAT_CASES


def test_number_parsing_is_independent_of_ansi_mode(spark):
    with configured(spark, {"spark.sql.ansi.enabled": "false"}):
        test_number_spellings(spark)


def test_text_or_null_trims_only_ascii_spaces(spark):
    cases = [
        (" a b ", "a b"),
        ("  ", None),
        ("", None),
        (None, None),
        (" a\t", "a\t"),
        ("\xa0", "\xa0"),
    ]
    input_df = spark.createDataFrame([case[:1] for case in cases], "text string")
    assert to_tuples(input_df.select("text", text_or_null(F.col("text")))) == cases


def test_reporting_year_is_upper_bound_for_maintenance_year(spark):
    current_year = date.today().year
    years = [1799, 1800, 2000, current_year, current_year + 1]
    raw_df = spark.createDataFrame(
        [raw_row(1, maintenance_year=year) for year in years], to_ddl(RAW_TYPES)
    )
    for reporting_year, expected in (
        ("1999", [None, 1800, None, None, None]),
        ("current", [None, 1800, 2000, current_year, None]),
    ):
        with configured(spark, {REPORTING_YEAR_SETTING: reporting_year}):
            assert [row.maintenance_year for row in clean(raw_df).collect()] == expected


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("0123456789 ,.+-eE\t\xa0d", max_size=7),
        min_size=100,
        max_size=200,
    )
)
def test_clean_preserves_all_rows_and_matches_reference(spark, cells):
    rows = [[cell] * len(RAW_TYPES) for cell in cells]
    cleaned_df = clean(spark.createDataFrame(rows, to_ddl(RAW_TYPES)))
    assert dict(cleaned_df.dtypes) == REGISTER_TYPES
    assert to_tuples(cleaned_df) == [
        tuple(by_hand.clean_record(row).values()) for row in rows
    ]


def test_parsing_matches_reference_for_all_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in product("1 ,.-e", repeat=length)
    ]
    text = F.col("text")
    parsed_df = spark.createDataFrame(pa.table({"text": texts})).select(
        to_double(text), to_id(text)
    )
    assert to_tuples(parsed_df) == [
        (by_hand.number(text), by_hand.identifier(text)) for text in texts
    ]


def test_deduplication_keeps_same_row_regardless_of_selected_columns(
    spark, awkward_dir
):
    cleaned_df = read_cleaned_table(spark, awkward_dir)
    full_table = deduplicate_houses(cleaned_df).toArrow()
    for column in VALUE_COLUMNS[::3]:
        assert_same_rows(
            deduplicate_houses(cleaned_df.repartition(5), [column]),
            full_table.select(["house_id", column]),
        )
