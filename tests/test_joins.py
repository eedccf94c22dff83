"""Dimension joins: sample outputs, join laws, and both plans giving the same rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from recordflow.operators import joins
from recordflow.plans import catalog

# Expected lines per join kind for the sample delivery, types on the left.
EXPECTED = {
    "inner": ["1,chair,100,furniture", "2,table,200,furniture", "4,Microwave,260,electric"],
    "left": ["1,chair,100,furniture", "2,table,200,furniture", "4,Microwave,260,electric", "null,null,null,fish tank"],
    "right": ["1,chair,100,furniture", "2,table,200,furniture", "4,Microwave,260,electric", "3,fish tank (small),250,null"],
    "full": ["1,chair,100,furniture", "2,table,200,furniture", "4,Microwave,260,electric",
             "3,fish tank (small),250,null", "null,null,null,fish tank"],
}


def texts(df):
    return sorted(r["text"] for r in catalog.flatten(df).collect())


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
@pytest.mark.parametrize("limit", [joins.DEFAULT_BROADCAST_LIMIT_BYTES, 0])
def test_sample_joins_both_plans(spark, sample_dir, how, limit):
    types, products = catalog.sides(spark, sample_dir)
    joined = catalog.join_types_products(types, products, how, broadcast_limit_bytes=limit, hot_key_share=0.2)
    assert texts(joined) == sorted(EXPECTED[how])


def test_join_inner_on_differently_named_keys(spark, sample_dir):
    assert texts(catalog.join_inner(spark, sample_dir)) == ["1,chair,100,furniture", "2,table,200,fish tank"]


def dims_and_facts(spark):
    dim = spark.createDataFrame(
        [(1, 7, "a"), (2, 7, "b"), (3, 8, "c"), (4, None, "n"), (5, 9, "u")], "type_line_id long, type_id int, type_name string"
    )
    facts = [(10 + i, i, "p", 7 if i % 3 else 8, i) for i in range(60)] + [(100, 1, "q", None, 1), (101, 2, "r", 42, 2)]
    fact = spark.createDataFrame(
        facts, "product_line_id long, product_id int, product_name string, product_type_id int, price int"
    )
    return dim, fact


def bag(df):
    return Counter(tuple(r) for r in df.select(*catalog.JOINED_COLUMNS).collect())


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_salted_plan_equals_plain_join(spark, how):
    dim, fact = dims_and_facts(spark)
    expected = dim.join(fact, dim["type_id"] == fact["product_type_id"], how)
    salted = joins.dimension_join(dim, fact, "type_id", "product_type_id", how, broadcast_limit_bytes=0,
                                  salt_buckets=8, hot_key_share=0.1)
    broadcast = joins.dimension_join(dim, fact, "type_id", "product_type_id", how)
    assert bag(salted) == bag(expected)
    assert bag(broadcast) == bag(expected)


def test_many_to_many_and_null_keys(spark):
    dim, fact = dims_and_facts(spark)
    inner = joins.dimension_join(dim, fact, "type_id", "product_type_id", "inner")
    # key 7 has two type rows, so each of its 40 products appears twice
    assert inner.where(F.col("type_id") == 7).count() == 80
    assert inner.where(F.col("type_id").isNull()).count() == 0


def test_cardinalities_match_the_joins(spark):
    dim, fact = dims_and_facts(spark)
    got = joins.join_cardinalities(dim, fact, "type_id", "product_type_id").first().asDict()
    counts = {how: dim.join(fact, dim["type_id"] == fact["product_type_id"], how).count()
              for how in ("inner", "left", "right", "full")}
    assert got["inner_rows"] == counts["inner"]
    assert got["left_rows"] == counts["left"]
    assert got["right_rows"] == counts["right"]
    assert got["full_rows"] == counts["full"] == counts["left"] + counts["right"] - counts["inner"]
    assert got["left_only_rows"] == counts["left"] - counts["inner"]
    assert got["right_only_rows"] == counts["right"] - counts["inner"]


def test_anti_joins_are_the_unmatched_rows(spark):
    dim, fact = dims_and_facts(spark)
    full = joins.dimension_join(dim, fact, "type_id", "product_type_id", "full")
    orphans = joins.fact_rows_without_match(fact, dim, "product_type_id", "type_id")
    unused = joins.dim_rows_without_match(dim, fact, "type_id", "product_type_id")
    assert sorted(r[0] for r in orphans.select("product_line_id").collect()) == sorted(
        r[0] for r in full.where(F.col("type_line_id").isNull()).select("product_line_id").collect()
    )
    assert sorted(r[0] for r in unused.select("type_line_id").collect()) == sorted(
        r[0] for r in full.where(F.col("product_line_id").isNull()).select("type_line_id").collect()
    )


def test_overlapping_columns_rejected(spark):
    dim, fact = dims_and_facts(spark)
    with pytest.raises(ValueError):
        joins.dimension_join(dim, dim, "type_id", "type_id")
