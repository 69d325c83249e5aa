"""Physical plans: scans read only what a job uses, and hot keys are aggregated before joins."""

from __future__ import annotations

import re

import pytest

from shelfwise.plans import catalog, genres, sales


def executed_plan(df) -> str:
    """The physical plan as text, without expression ids (``StockCode#12`` reads ``StockCode``)."""
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


def read_schemas(df) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*)", executed_plan(df))


def test_platform_counts_reads_only_the_flags(spark, small_dir):
    assert read_schemas(catalog.platform_counts(spark, small_dir)) == [
        "struct<data:struct<platforms:struct<linux:boolean,mac:boolean,windows:boolean>>>"
    ]


def test_top_publishers_reads_only_the_publisher(spark, small_dir):
    assert read_schemas(catalog.top_publishers(spark, small_dir)) == ["struct<data:struct<publisher:string>>"]


def test_sales_join_reads_three_invoice_columns(spark, small_dir):
    schemas = read_schemas(sales.genre_sales_revenue(spark, small_dir))
    assert "struct<StockCode:string,Quantity:bigint,UnitPrice:double>" in schemas
    assert "struct<id:string,data:struct<genre:string>>" in schemas


def test_sales_aggregate_before_the_catalog_join(spark, small_dir):
    plan = executed_plan(sales.genre_sales_revenue(spark, small_dir))
    join_at = plan.index("Join")
    # The per-stock-code aggregate sits below the join, on the invoice side.
    assert "HashAggregate(keys=[StockCode]" in plan[join_at:]


@pytest.mark.parametrize(
    "job",
    [genres.genre_report, genres.count_by_genre_exact, genres.publisher_favorite_genre, sales.monthly_genre_sales],
)
def test_no_python_evaluation(spark, small_dir, job):
    plan = executed_plan(job(spark, small_dir))
    assert "Python" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize(
    "job,pushed",
    [
        (catalog.titles_on_platform, "EqualTo(data.platforms.linux,true)"),
        (catalog.genre_titles_on_platform, "EqualTo(data.platforms.mac,true)"),
        (catalog.adult_titles_by_label, "Not(In(data.required_age"),
        (sales.positive_invoice_lines, "GreaterThan(Quantity,0)"),
    ],
)
def test_filters_reach_the_scan(spark, small_dir, job, pushed):
    # Plan text cuts long filter lists short unless the metadata limit is raised.
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = executed_plan(job(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any(pushed in line[line.index("PushedFilters"):] for line in scans)
