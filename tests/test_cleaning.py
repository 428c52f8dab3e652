"""Tests for data cleaning. All raw values, including the invalid ones, are synthetic."""

import zipfile

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from staylens.functions import parsing
from staylens.functions.sql import double, quoted, text
from staylens.ml.cleaner import TableCleaner
from staylens.operators import columns
from staylens.operators.cleaning import ParsedLines, detect_flags
from staylens.operators.counts import approx_distinct_counts, distinct_counts
from staylens.plans.cleaning import clean_export, clean_raw_files, upsert_customers
from staylens.queries.cleaning import approx_export_distincts
from staylens.schema import CUSTOMER_COLUMNS
from staylens.sources.tables import (
    load,
    read_table,
    create_small_table,
    table_path,
    write_table,
)
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, connect_duckdb, collect_tuples


@pytest.mark.parametrize(
    ("parser", "cases"),
    [
        (
            parsing.category,
            {
                "No phone service": "No",
                "No": "No",
                "No ": "No ",
                "None": "None",
                "no phone": "no phone",
            },
        ),
        (
            parsing.yes_no,
            {
                "Yes": True,
                "No": False,
                "No  ": False,
                "No ": None,
                "yes": None,
                "Yes ": None,
                "": None,
            },
        ),
        (parsing.one_zero, {"1": True, "0": False, "01": None, "9": None}),
        (
            parsing.integer,
            {
                "-12": -12,
                "007": 7,
                "1.0": None,
                " 1": None,
                "1\n": None,
                "9" * 30: None,
            },
        ),
        (
            parsing.amount,
            {
                " ": 0.0,
                "12.5": 12.5,
                "-3": -3.0,
                "  ": None,
                "1,204.50": None,
                "1e3": None,
                "NaN": None,
            },
        ),
    ],
)
def test_parsers(spark, parser, cases):
    raw_df = create_small_table(
        spark, [(value,) for value in [*cases, None]], "`raw value` string"
    )
    is_valid, value = parser("raw value")
    assert dict(
        collect_tuples(raw_df.selectExpr("*", f"IF({is_valid}, {value}, NULL)"))
    ) == cases | {None: None}


def test_sql_literals_and_quoted_identifiers_round_trip(spark):
    literals = [*map(text, EDGE_CASE_TEXTS), double(-1e-300), double(0.1 + 0.2)]
    assert spark.range(1).selectExpr(*literals).first() == (
        *EDGE_CASE_TEXTS,
        -1e-300,
        0.1 + 0.2,
    )
    assert spark.range(1).selectExpr(f"1 AS {quoted('a.b`c')}").columns == ["a.b`c"]


def test_roles_are_inferred_from_types_and_selection_preserves_schema_order(spark):
    df = create_small_table(
        spark,
        [],
        "id string, price decimal(9, 2), day date, active boolean, plan string, age int",
    )
    assert columns.select_by_role(df, columns.NUMERIC, "id").columns == [
        "id",
        "price",
        "age",
    ]
    assert columns.columns_with_role(
        df, columns.BINARY, columns.CATEGORICAL, exclude=["id"]
    ) == ["active", "plan"]
    assert columns.select_columns(df, ["age", "unknown", "id"]).columns == ["id", "age"]


@pytest.fixture
def raw(spark):
    rows = [
        ("Yes", "No 1", 1, "Male", "red", " "),
        ("No TV service", "b", 0, "Female", "blue", "2.5"),
        (None, "c", None, None, None, None),
    ]
    schema = "tv string, customer_id string, senior int, gender string, colour string, total_charges string"
    return create_small_table(spark, rows, schema)


def test_detect_flags_finds_binary_columns_ignoring_placeholders(raw):
    flags_df = detect_flags(raw, ["tv", "senior", "gender"], never=["gender"])
    assert_same_rows(
        flags_df, [("tv", 1, 2, True), ("senior", 0, 2, True), ("gender", 0, 2, False)]
    )


def test_fitted_cleaner_converts_only_known_boolean_pairs_and_moves_flags_last(raw):
    cleaned_df = TableCleaner().fit(raw).transform(raw)
    assert cleaned_df.columns == [
        "customer_id",
        "gender",
        "colour",
        "total_charges",
        "tv",
        "senior",
    ]
    expected = [
        ("No 1", "Male", "red", 0.0, True, True),
        ("b", "Female", "blue", 2.5, False, False),
        ("c", None, None, None, None, None),
    ]
    assert_same_rows(cleaned_df, expected)


def test_fitted_cleaner_has_stable_schema_and_raises_on_invalid_values(raw):
    cleaner = TableCleaner().fit(raw)
    assert (
        cleaner.transform(raw.filter("tv = 'Yes'")).dtypes
        == cleaner.transform(raw).dtypes
    )
    with pytest.raises(SparkRuntimeException, match="Invalid total_charges: abc"):
        cleaner.transform(raw.replace("2.5", "abc")).collect()


def test_distinct_counts_handle_empty_strings_signed_zeros_and_nulls(spark):
    df = create_small_table(
        spark,
        [("", 0.0, None), (" ", -0.0, None), (None, 1.0, None)],
        "a string, b double, c int",
    )
    assert_same_rows(
        distinct_counts(df, df.columns),
        [("a", 3, 1, 2), ("b", 3, 0, 2), ("c", 3, 3, 0)],
    )
    assert_same_rows(
        approx_distinct_counts(df, df.columns), [("a", 2, 2), ("b", 3, 2), ("c", 0, 0)]
    )
    assert collect_tuples(distinct_counts(df.limit(0), ["a"])) == [("a", 0, 0, 0)]


def test_approx_distinct_counts_are_within_tolerance(spark, data):
    estimates = collect_tuples(approx_export_distincts(spark, data))
    connection = connect_duckdb(data)
    assert [name for name, *_ in estimates] == list(CUSTOMER_COLUMNS)
    for name, non_null_count, estimate in estimates:
        exact_counts = connection.sql(
            f"SELECT count({name}), count(DISTINCT {name}) FROM subscriber_exports"
        )
        ((expected_count, expected_distinct),) = exact_counts.fetchall()
        assert (non_null_count, estimate) == (
            expected_count,
            pytest.approx(expected_distinct, rel=0.03),
        )


def test_missing_column_error_includes_column_name(spark, small_data):
    with pytest.raises(ValueError, match="partner"):
        ParsedLines(load(spark, small_data, "subscriber_exports").drop("partner"))


def test_upsert_is_idempotent(spark, awkward_data, tmp_path):
    write_table(load(spark, awkward_data, "subscribers"), f"{tmp_path}/base")
    export_path = table_path(awkward_data, "subscriber_exports")
    first_df, second_df = (
        upsert_customers(spark, export_path, f"{tmp_path}/base", f"{tmp_path}/bad")
        for _ in range(2)
    )
    assert_same_rows(second_df.drop("action"), first_df.drop("action"))
    assert second_df.filter("action = 'inserted'").isEmpty()


@pytest.fixture
def raw_files(tmp_path) -> str:
    folder = tmp_path / "raw files"
    folder.mkdir()
    lines = [
        "Id,line_id,Total,Pet,Note",
        "A,1,1.5,Yes,old",
        'B,2, ,Yes,"é, ""x""\r\ny "',
        "C,3,abc,?,",
        "short,4",
        "",
    ]
    (folder / "a.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    (folder / "b [2].csv").write_text('Total,line_id,Id,Note\n2,9,A,older\n3,10,A,""\n')
    with zipfile.ZipFile(folder / "c.zip", "w") as archive:
        archive.writestr("any.csv", "Pet,Id,line_id\nNo pets allowed,D,5\nNo,,6\n")
    (folder / "d.zip").write_bytes(b"not an archive")
    return str(folder)


def test_clean_raw_files_uses_per_file_headers_and_deduplicates_customers(
    spark, raw_files, tmp_path
):
    customers_df = clean_raw_files(
        spark, raw_files, "Id", str(tmp_path), {"Total": "total_charges"}
    )
    assert customers_df.columns == [
        "customer_id",
        "total_charges",
        "line_id",
        "Note",
        "Pet",
    ]
    expected = [
        ("A", 3.0, 10, None, None),
        ("B", 0.0, 2, 'é, "x"\r\ny ', True),
        ("D", None, 5, None, False),
    ]
    assert_same_rows(customers_df, expected)
    reasons = {
        "rejected_lines": [("invalid total_charges",), ("invalid customer_id",)],
        "unreadable": [("wrong field count",), ("unreadable",)],
    }
    for table, expected in reasons.items():
        assert_same_rows(
            read_table(spark, f"{tmp_path}/quarantine/{table}").select("reason"),
            expected,
        )


def test_clean_raw_files_raises_on_missing_path_or_key_column(
    spark, raw_files, tmp_path
):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        clean_raw_files(spark, f"{raw_files}/absent", "Id", str(tmp_path))
    with pytest.raises(ValueError, match="Account"):
        clean_raw_files(spark, f"{raw_files}/a.csv", "Account", str(tmp_path))
