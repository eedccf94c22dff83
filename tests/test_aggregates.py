"""Whole-input means and screens against them."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from recordflow.operators import aggregates
from recordflow.plans import price_screen


@pytest.mark.parametrize("partitions", [1, 2, 7])
def test_true_mean_at_any_partitioning(spark, partitions):
    df = spark.createDataFrame([(100.0,), (200.0,), (250.0,), (260.0,)], "price double").repartition(partitions)
    row = aggregates.global_mean(df).first()
    assert row["mean_price"] == 202.5 and row["price_rows"] == 4


def test_empty_input_gives_null_mean_and_no_rows(spark):
    df = spark.createDataFrame([], "price double")
    assert aggregates.global_mean(df).first()["mean_price"] is None
    assert aggregates.at_or_above(df, "price", aggregates.mean_value(df)).count() == 0


def test_screen_keeps_prices_equal_to_the_mean(spark):
    df = spark.createDataFrame([(100.0,), (200.0,), (300.0,)], "price double")
    kept = sorted(r[0] for r in aggregates.at_or_above(df, "price", aggregates.mean_value(df)).collect())
    assert kept == [200.0, 300.0]


def test_nan_never_passes_the_screen(spark):
    df = spark.createDataFrame([(100.0,), (float("nan"),)], "price double")
    assert aggregates.at_or_above(df, "price", aggregates.mean_value(df)).count() == 0


def test_price_screen_of_sample(spark, sample_dir):
    got = {r["report"] for r in price_screen.price_screen_job(spark, sample_dir).collect()}
    assert got == {"product info: 3, fish tank (small), 3, 250", "product info: 4, Microwave, 5, 260"}


def test_group_mean_screen(spark):
    df = spark.createDataFrame([(1, 10), (1, 20), (2, 5), (None, 3), (None, 9)], "g int, v int")
    got = {(r["g"], r["v"], r["m"]) for r in aggregates.at_or_above_group_mean(df, "g", "v", "m").collect()}
    assert got == {(None, 9, 6.0), (1, 20, 15.0), (2, 5, 5.0)}


@pytest.mark.parametrize("price", [0.1, 0.07, 19.99, 1e-9, 123456.789, -0.3, 0.0, 1 / 3])
def test_equal_prices_are_their_own_mean_at_any_partitioning(spark, price):
    df = spark.createDataFrame([(price,)] * 1003, "price double")
    for parts in (1, 7):
        spread = df.repartition(parts)
        assert aggregates.global_mean(spread).first()["mean_price"] == price
        assert aggregates.at_or_above(spread, "price", aggregates.mean_value(spread)).count() == 1003


def test_mean_is_exact_and_free_of_row_order(spark):
    draw = random.Random(1)
    prices = [draw.choice([-1, 1]) * draw.random() * 10 ** draw.randrange(-9, 12) for _ in range(5000)] + [1e18, -1e18, 0.1]
    wanted = float(sum(map(Fraction, prices)) / len(prices))
    means = set()
    for seed in range(4):
        random.Random(seed).shuffle(prices)
        means.add(aggregates.global_mean(spark.createDataFrame([(p,) for p in prices], "price double")).first()["mean_price"])
    assert len(means) == 1 and abs(means.pop() - wanted) <= 1e-15 * abs(wanted)


def test_mean_of_sizes_beyond_the_exact_parts(spark):
    for prices in ([1e300, 3e300], [1e-30, 3e-30], [float("inf"), 1.0], [1e19, None, 0.0]):
        present = [p for p in prices if p is not None]
        row = aggregates.global_mean(spark.createDataFrame([(p,) for p in prices], "price double")).first()
        assert row["mean_price"] == pytest.approx(sum(present) / len(present)) and row["price_rows"] == len(present)
