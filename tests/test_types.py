from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from terrace.functions.cells import parse_count, infer_type
from terrace.functions.money import line_total, sum_revenue
from terrace.functions.text import normalize_text
from terrace.functions.types import (
    SchemaMismatch,
    parse_ddl_schema,
    enforce_schema,
    with_inferred_types,
)
from terrace.plans.queries import publish_inferred_types
from tests.support import read_input_rows, reference_normalize_text

NOON = datetime(2024, 5, 1, 12, 30, 0, 7)


def test_inference_maps_columns_to_six_supported_types(frame):
    df = frame(
        "a tinyint, b float, c decimal(10,2), d boolean, e timestamp_ntz, f date, "
        "`g.h` array<int>, "
        "i binary",
        (1, float("nan"), Decimal("0.10"), True, NOON, NOON.date(), [1, None], b"\xff"),
        (None,) * 8,
    )
    typed_df = with_inferred_types(df.withColumn("j", F.lit(None)))
    assert [dtype for _, dtype in typed_df.dtypes] == (
        "bigint double double boolean timestamp_ntz date string string string".split()
    )
    assert list(map(tuple, typed_df.collect())) == [
        (1, None, 0.1, True, NOON, NOON.date(), "[1,null]", "FF", None),
        (None,) * 9,
    ]


def test_timezone_aware_timestamp_is_stored_as_utc(frame, setting):
    setting("spark.sql.session.timeZone", "Asia/Tokyo")
    tz_aware_df = frame("at timestamp", (NOON.replace(tzinfo=UTC),))
    assert with_inferred_types(tz_aware_df).first().at == NOON


def test_published_shipments_preserve_nulls_and_convert_nan_to_null(spark, any_dir):
    published = publish_inferred_types(spark, any_dir).toArrow()
    input_rows = read_input_rows(any_dir, "shipment_export")
    assert published.num_rows == len(input_rows)
    assert published.column_names == list(input_rows[0])
    for name in published.column_names:
        expected_nulls = sum(
            row[name] is None or row[name] != row[name] for row in input_rows
        )
        assert published[name].null_count == expected_nulls


def test_parse_ddl_schema_accepts_standard_sql_type_names():
    schema = parse_ddl_schema(
        "text TEXT, timestamp timestamp(3), n NUMERIC(10, 2), d DOUBLE PRECISION, v varchar"
    )
    assert schema.simpleString() == (
        "struct<text:string,timestamp:timestamp_ntz,n:decimal(10,2),d:double,v:string>"
    )


def test_declared_columns_are_matched_by_name(frame):
    df = frame(
        "other int, SHIP_DATE timestamp_ntz, n string, x double", (0, NOON, "12", 1.25)
    )
    result = enforce_schema(df, "n INTEGER, ship_date DATE, x DECIMAL(4,2)")
    assert result.first().asDict() == {
        "n": 12,
        "ship_date": date(2024, 5, 1),
        "x": Decimal("1.25"),
    }


@pytest.mark.parametrize(
    "kind, value, declared",
    [
        ("bigint", 2**31, "INTEGER"),
        ("double", 1.5, "BIGINT"),
        ("double", 1.005, "DECIMAL(10,2)"),
        ("string", "7 un", "BIGINT"),
        ("string", "long", "VARCHAR(3)"),
        ("timestamp_ntz", NOON, "DATE"),
        ("int", None, "INTEGER NOT NULL"),
    ],
)
def test_invalid_value_raises_even_with_ansi_disabled(
    frame, setting, kind, value, declared
):
    setting("spark.sql.ansi.enabled", "false")
    with pytest.raises(PySparkException, match="column x is declared"):
        enforce_schema(frame(f"x {kind}", (value,)), f"x {declared}").collect()


@pytest.mark.parametrize("declaration", ["y BIGINT", "x DATE"])
def test_missing_or_incompatible_column_fails_fast(frame, declaration):
    with pytest.raises(SchemaMismatch):
        enforce_schema(frame("x array<int>"), declaration)


def test_parse_count_returns_integer_or_null(frame):
    expected = {" +7 ": 7, "-007": -7, "9" * 18: 10**18 - 1}
    expected |= dict.fromkeys(["9" * 19, "7.0", "7\n", "\t7", "٧", "+", "", None])
    df = frame("cell string", *((cell,) for cell in expected))
    assert dict(df.select("cell", parse_count(F.col("cell"))).collect()) == expected


def test_infer_type_returns_first_type_matching_all_values(frame):
    cases = {
        ("1", " -2 ", None): "BIGINT",
        ("1", "2.", ".5", "1E-3", "9" * 19): "DOUBLE",
        ("TRUE", "false"): "BOOLEAN",
        ("true", "1"): "VARCHAR",
        ("2024-01-01",): "VARCHAR",
        ("inf",): "VARCHAR",
        (".",): "VARCHAR",
        (None,): "VARCHAR",
    }
    df = frame(
        "k int, v string", *((k, v) for k, case in enumerate(cases) for v in case)
    )
    inferred_types = df.groupBy("k").agg(infer_type(F.col("v"))).orderBy("k").collect()
    assert [dtype for _, dtype in inferred_types] == list(cases.values())


def test_revenue_avoids_double_rounding_errors_and_long_overflow(frame):
    items = (
        [(2**31 - 1, "99999999.99")] * 50 + [(3, "0.10")] * 7 + [(-(2**31), "-1000.01")]
    )
    df = frame(
        "quantity int, unit_price double",
        *((qty, float(price)) for qty, price in items),
    )
    assert df.agg(sum_revenue()).first()[0] == sum(
        qty * Decimal(price) for qty, price in items
    )
    assert (
        df.where("quantity = 3").select(line_total("quantity", "unit_price")).first()[0]
        == 0.3
    )


def test_normalize_text_matches_reference_implementation(frame):
    texts = [
        "  Pão\tde\n AÇÚCAR ",
        "Peteca\xa0Azul",
        "ﬁ ½ İ",
        "ℌ",
        "한글",
        "a b",
        "Ł\x0bø",
        "",
    ]
    normalized_df = frame("text string", *((text,) for text in texts)).select(
        "text", normalize_text("text")
    )
    assert dict(normalized_df.collect()) == {
        text: reference_normalize_text(text) for text in texts
    }
