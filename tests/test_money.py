import random
from decimal import ROUND_HALF_UP, Decimal
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from tallyard.functions import money, names
from tallyard.operators.normalize import normalize_columns
from tallyard.plans.values.amounts import parse_adjustment_amounts
from tallyard.sources.inline import create_local_df
from tests.builders import adjustment, write_warehouse
from tests.support import evaluate_column_function

MAX_AMOUNT = "999999999999999.99"


def to_decimals(texts):
    return [text and Decimal(text) for text in texts]


@pytest.mark.parametrize(
    ("data_type", "number_format", "cases"),
    [
        (
            "double",
            money.MONEY,
            {
                2.675: "2.68",
                -0.125: "-0.13",
                -0.0: "0",
                1e15: MAX_AMOUNT,
                -inf: f"-{MAX_AMOUNT}",
                nan: None,
            },
        ),
        (
            "double",
            money.RATE,
            {1e10: "9999.9999", 9999.99995: "9999.9999", 5e-5: "0.0001"},
        ),
        (
            "decimal(21,0)",
            money.MONEY,
            {Decimal("123456789012345678901"): MAX_AMOUNT, None: None},
        ),
        (
            "decimal(38,19)",
            money.MONEY,
            {
                Decimal("0.1234567890123456789"): "0.12",
                Decimal(f"{MAX_AMOUNT}5"): MAX_AMOUNT,
            },
        ),
        (
            "bigint",
            money.MONEY,
            {-(2**63): f"-{MAX_AMOUNT}", 10**15 - 1: "999999999999999"},
        ),
    ],
)
def test_numbers_are_rounded_and_capped(spark, data_type, number_format, cases):
    narrowed = evaluate_column_function(
        spark, lambda value: money.narrow(value, number_format), data_type, cases
    )
    assert narrowed == to_decimals(cases.values())


def test_doubles_are_rounded_from_shortest_repr(spark):
    rng = random.Random(1)
    values = [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 14), 3) for _ in range(5000)
    ]
    expected = [
        Decimal(repr(value)).quantize(money.CENT, ROUND_HALF_UP) for value in values
    ]
    assert evaluate_column_function(spark, money.narrow, "double", values) == expected


def test_boundary_value_is_oversized_but_not_reported_as_capped(spark):
    def make_overflow_checks(number_format):
        return lambda value: F.array(
            money.is_oversized(value, number_format),
            money.is_capped(value, number_format),
        )

    expected = [[False, False], [True, False], [True, True], [False, False]]
    assert (
        evaluate_column_function(
            spark, make_overflow_checks(money.MONEY), "double", [1e3, -1e15, inf, nan]
        )
        == expected
    )
    assert (
        evaluate_column_function(
            spark,
            make_overflow_checks(money.RATE),
            "double",
            [9999.9999, 1e4, 1e5, nan],
        )
        == expected
    )


def test_amount_that_rounds_to_1e15_becomes_null(spark):
    values = to_decimals([f"{MAX_AMOUNT}4", f"{MAX_AMOUNT}5"])
    rounded = evaluate_column_function(
        spark, lambda _: money.round_to_cents("value"), "decimal(38,10)", values
    )
    assert rounded == to_decimals([MAX_AMOUNT, None])


def test_parses_free_text_amounts(spark, tmp_path):
    cases = {
        " 12 ": ("12", "ok"),
        "+.5": ("0.5", "ok"),
        "19.": ("19", "ok"),
        "1.E2": ("100", "ok"),
        "-2.675": ("-2.68", "ok"),
        ".004999999999999999999999": ("0", "ok"),
        "1e-999999999999": ("0", "ok"),
        "0e999999999999": ("0", "ok"),
        "0.00000000000000000001e21": ("10", "ok"),
        MAX_AMOUNT: (MAX_AMOUNT, "ok"),
        f"{MAX_AMOUNT}0001": (MAX_AMOUNT, "capped"),
        "-1e999999999999": (f"-{MAX_AMOUNT}", "capped"),
        " -Infinity": (f"-{MAX_AMOUNT}", "capped"),
        "+INF": (MAX_AMOUNT, "capped"),
        "nAn ": (None, "missing"),
        None: (None, "missing"),
        **dict.fromkeys(
            [
                "",
                ".",
                "1_000",
                "1d",
                "$1,200.00",
                "-nan",
                "12\n",
                "\t12",
                "١٢",
                "1" * 26,
                "0x1p3",
            ],
            (None, "invalid"),
        ),
    }
    rows = [adjustment(1, net_billed=text) for text in cases]
    parsed_df = parse_adjustment_amounts(
        spark, write_warehouse(tmp_path, commission_adjustments=rows)
    )
    actual = parsed_df.filter("field = 'net_billed'").collect()
    assert {row.raw_text: (row.amount, row.outcome) for row in actual} == {
        text: (amount and Decimal(amount), outcome)
        for text, (amount, outcome) in cases.items()
    }


def test_infers_kind_and_format_from_column_name(spark):
    kinds = {
        "Commission_Rate__c": "money",
        "CreatedDate": "date",
        "split": "rate",
        "Id": "other",
    }
    assert [names.infer_column_kind(name) for name in kinds] == list(kinds.values())
    assert evaluate_column_function(spark, names.field_kind, "string", kinds) == list(
        kinds.values()
    )
    assert names.infer_number_format("Commission_Rate__c") == money.RATE


def test_undeclared_columns_are_normalized_by_type_and_name(spark):
    schema = (
        "commission_id bigint, amount double, rate double, created string, title string"
    )
    df = create_local_df(
        spark, [(12345, 1250.755, 1e10, "2023-05-01T10:30:00Z", "Two")], schema
    )
    expected = (
        12345,
        Decimal("1250.76"),
        Decimal("9999.9999"),
        "2023-05-01 10:30:00",
        "Two",
        1,
    )
    assert tuple(normalize_columns(df).first()) == expected
