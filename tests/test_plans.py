"""Physical plans: no Python in the hot path, no shuffle of the product table in the
catalog join, one shuffle for counted co-groups, and filters pushed to the scan."""

from __future__ import annotations

import os

import pytest

from recordflow.plans import catalog, ingest, price_screen, votes
from recordflow.session import session_settings
from recordflow.sources.text import read_numbered_lines

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

LAZY_QUERIES = [
    ingest.header_filter, ingest.typed_ingest, ingest.type_ingest, ingest.key_by_field, ingest.extract_numeric,
    ingest.report_lines, ingest.product_line_quarantine, ingest.type_line_quarantine, ingest.load_audit,
    ingest.duplicate_product_lines, ingest.conflicting_product_ids,
    catalog.join_right_outer, catalog.join_full_outer, catalog.join_left_outer, catalog.join_inner, catalog.join_using,
    catalog.join_flatten, catalog.orphan_products, catalog.unused_types, catalog.join_match_summary,
    catalog.join_key_skew, catalog.approx_join_output_size,
    
    
    price_screen.global_mean, price_screen.scalar_broadcast, price_screen.threshold_filter,
    price_screen.price_screen_per_type, ingest.product_price_history,
    votes.record_conform, votes.vote_timestamp_parse, votes.vote_typed_conform, votes.vote_record_quarantine,
    votes.vote_dedup, votes.vote_export_lateness, votes.vote_post_skew, votes.vote_corrections,
    catalog.catalog_type_summary, catalog.type_id_conflicts, catalog.type_name_collisions,
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("fn", LAZY_QUERIES, ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, folder, fn):
    text = plan(fn(spark, folder))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("fn", [catalog.join_right_outer, catalog.join_using, catalog.join_inner])
def test_catalog_join_broadcasts_types(spark, folder, fn):
    text = plan(fn(spark, folder))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text and "Exchange hashpartitioning" not in text


def test_full_join_shuffles_only_distinct_keys(spark, folder):
    text = plan(catalog.join_full_outer(spark, folder))
    assert "SortMergeJoin" not in text
    assert text.count("Exchange hashpartitioning") == 1


def test_reads_only_needed_columns(spark, folder):
    text = plan(price_screen.global_mean(spark, folder))
    assert "ReadSchema: struct<line:string>" in text
    assert "PushedFilters: [IsNotNull(line), Not(EqualTo(line,))" in text


def test_group_means_are_broadcast(spark, folder):
    text = plan(price_screen.price_screen_per_type(spark, folder))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_numbering_lines_moves_none_of_them(spark, workdir):
    with open(f"{workdir}/a.csv", "w") as file:
        file.write("x\ny\n")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):  # as for large files
        text = plan(read_numbered_lines(spark, workdir))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


@pytest.mark.parametrize("fn", [catalog.join_key_skew, votes.vote_post_skew])
def test_shares_of_top_keys_reuse_the_counts(spark, folder, fn):
    df = fn(spark, folder)
    df._jdf.queryExecution().executedPlan().execute().count()
    final = plan(df).split("Initial Plan")[0]
    assert "ReusedExchange" in plan(df), final


def test_each_field_is_trimmed_and_converted_once(spark, folder):
    for fn, texts, numbers in ((ingest.typed_ingest, 4, 3), (ingest.key_by_field, 1, 1), (ingest.valid_prices, 1, 1)):
        text = plan(fn(spark, folder))
        assert text.count("trim(") - text.count("rtrim(") == texts, text
        assert text.count("cast(") == numbers, text
