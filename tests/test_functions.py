"""Tests for parsing, money and text expressions. The corrupted values are synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import date
from fractions import Fraction
from itertools import permutations

import pytest
from pyspark.sql.functions import col, when

from pitlake.functions import money, parsing
from pitlake.functions.text import folded
from tests.support import collect_tuples


def apply_to_texts(spark, column_fn, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(collect_tuples(df.select("text", column_fn(col("text")))))


def round_half_away_from_zero(value: Fraction, places: int = 2) -> float:
    return (
        math.copysign(math.floor(abs(value) * 10**places + Fraction(1, 2)), value)
        / 10**places
    )


@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            parsing.number,
            {
                "12": 12,
                "-12.5": -12.5,
                "1.25E+02": 125,
                " \t7\r\n": 7,
                ".5": 0.5,
                "+5.": 5,
            },
            [
                "12,50",
                "R$ 1",
                "NaN",
                "Infinity",
                "1e999",
                "12d",
                "0x1p3",
                "1 2",
                ".",
                "",
                None,
            ],
        ),
        (
            parsing.whole,
            {"2010.7": 2010, "-3.9": -3, "1e3": 1000, "2147483647.9": 2**31 - 1},
            ["2147483648", "-2147483649", "3 un", "2014/2015", "\N{NO-BREAK SPACE}1"],
        ),
        (
            parsing.date,
            {
                "2024": date(2024, 1, 1),
                "2024-3": date(2024, 3, 1),
                " 2024-3-7\t": date(2024, 3, 7),
                "2024-02-29T23:59": date(2024, 2, 29),
                "2024-03-07 later": date(2024, 3, 7),
            },
            [
                "07/03/2024",
                "2023-02-29",
                "24-03-07",
                "20240-01-01",
                "0000-01-01",
                "2024-03-07x",
            ],
        ),
    ],
)
def test_parsers_convert_valid_input_and_return_null_otherwise(
    spark, parse, readable, unreadable
):
    expected = readable | dict.fromkeys(unreadable)
    assert apply_to_texts(spark, parse, expected) == expected


def test_row_level_rounding_matches_exact_arithmetic(spark):
    rng = random.Random(1)
    pairs = [
        ("1.005", "0"),
        ("2.675", "0"),
        ("0.001", "-0.006"),
        ("8", "8.0004"),
        ("1.6", "1.61"),
    ]
    pairs += [
        (f"{rng.randrange(1, 4000) / 200}", f"{rng.randrange(9000) / 200}")
        for _ in range(3000)
    ]
    df = spark.createDataFrame(
        [tuple(map(float, pair)) for pair in pairs], "a double, b double"
    )
    margin = when(df.b >= df.a, money.margin_percent(df.a, df.b))
    exact_pairs = [tuple(map(Fraction, pair)) for pair in pairs]
    assert collect_tuples(df.select(money.rounded_sum(df.a, df.b), margin)) == [
        (
            round_half_away_from_zero(a + b),
            round_half_away_from_zero(100 * (b - a) / a) if b >= a else None,
        )
        for a, b in exact_pairs
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_totals_and_means_are_exact_regardless_of_partitioning(spark, partitions):
    rng = random.Random(2)
    groups = [[100, 101], [-100, -101]]
    sizes = (rng.choice([2, 4, 9]) for _ in range(500))
    groups += [[rng.randrange(-(10**4), 10**9) for _ in range(size)] for size in sizes]
    amounts = [
        (key, n / 100, n / 1000) for key, group in enumerate(groups) for n in group
    ]
    df = spark.createDataFrame(amounts, "key int, rounded double, fine double")
    aggregates = [
        money.total("rounded"),
        money.mean("rounded"),
        money.rounded_total(df.fine),
    ]
    assert sorted(
        collect_tuples(df.repartition(partitions).groupBy("key").agg(*aggregates))
    ) == [
        (
            key,
            sum(g) / 100,
            round_half_away_from_zero(Fraction(sum(g), 100 * len(g))),
            round_half_away_from_zero(Fraction(sum(g), 1000)),
        )
        for key, g in enumerate(groups)
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_large_offsetting_amounts_preserve_precision_in_any_order(spark, partitions):
    orderings = enumerate(permutations([1e15, 100.01, -1e15, 3e22, -3e22]))
    amounts = [(key, amount) for key, ordering in orderings for amount in ordering]
    df = spark.createDataFrame(amounts, "key int, amount double").coalesce(1)
    aggregates = [
        money.total("amount"),
        money.rounded_total(df.amount),
        money.mean("amount"),
    ]
    totals_df = df.repartition(partitions).groupBy("key").agg(*aggregates).drop("key")
    assert set(collect_tuples(totals_df)) == {(100.01, 100.01, 20.0)}


def test_extreme_amounts_lose_precision_instead_of_failing(spark):
    df = spark.createDataFrame(
        [(1e40, 0.001), (1.0, 1e-30)], "big double, small double"
    )
    assert collect_tuples(df.agg(money.total("big"), money.rounded_total(df.big))) == [
        (1e40, 1e40)
    ]
    row_exprs = [
        money.rounded_sum(df.big, df.small),
        money.margin_percent(df.small, df.big),
    ]
    assert collect_tuples(df.select(*row_exprs)) == [
        pytest.approx((1e40, 1e45)),
        pytest.approx((1, 1e32)),
    ]


def test_text_folding_normalizes_case_accents_and_punctuation(spark):
    expected = {" São  d'Água ": "SAO D AGUA", "Sa\N{COMBINING TILDE}o": "SAO"}
    expected |= {" - ": None, None: None}
    assert apply_to_texts(spark, folded, expected) == expected
