"""Jobs without reference SQL: estimates against exact counts, feed merging
against brute force in plain Python, streams stopped and resumed, and models
against held-out data."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfwise.plans import ingest, streams
from shelfwise.plans.sales import INVOICE_CLEANING_SQL
from shelfwise.plans.streams import INVOICE_DEDUP_STREAM_SQL, INVOICE_REVENUE_STREAM_SQL
from shelfwise.sources.feed import feed_records
from shelfwise.sources.tables import read_feed
from shelfwise.streaming import jobs
from tests.compare import assert_same, duck_rows
from tests.conftest import odd_dir

# --- estimates -------------------------------------------------------------------------


def analytics_prices_sql() -> str:
    from shelfwise.plans.duckdb_sql import num, tokens

    return (
        f"SELECT genre, p FROM (SELECT unnest({tokens('data.genre')}) AS genre, {num('data.price')} AS p "
        "FROM game_catalog WHERE data.genre IS NOT NULL) WHERE p IS NOT NULL"
    )


# --- feed ------------------------------------------------------------------------------------


def _feed_rows(data_dir):
    table = pq.read_table(os.path.join(data_dir, "catalog_feed.parquet")).to_pylist()
    out = []
    for row in table:
        try:
            rec = json.loads(row["payload"])
        except (ValueError, TypeError):
            rec = None
        out.append((row, rec if isinstance(rec, dict) else None))
    return out


def _text(v):
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        return None
    if isinstance(v, (int, float)):
        return str(v)
    return v


def _long(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def test_scan_feed_matches_python_json(spark, feed_dir):
    small_dir = feed_dir
    got = {r.feed_offset: r for r in ingest.scan_feed_with_schema(spark, small_dir).collect()}
    for row, rec in _feed_rows(small_dir):
        g = got[row["feed_offset"]]
        assert g.parsed == (rec is not None)
        if rec is None:
            continue
        data = rec.get("data") if isinstance(rec.get("data"), dict) else {}
        assert g.id == _text(rec.get("id"))
        assert g.price == _text(data.get("price"))
        assert g.positive == _long(data.get("positive"))
        assert g.app_id == _long(data.get("appid"))


def _parse_time(text):
    try:
        value = dt.datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    if value.tzinfo is None:
        return None
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _feed_versions(data_dir):
    versions = []
    for row, rec in _feed_rows(data_dir):
        if rec is None or not isinstance(rec.get("data"), dict):
            continue
        rid = _text(rec.get("id"))
        if not rid:
            continue
        data = rec["data"]
        versions.append(
            {
                "id": rid,
                "fetched_at": _parse_time(rec.get("fetched_at")) if isinstance(rec.get("fetched_at"), str) else None,
                "feed_offset": row["feed_offset"],
                "price": _text(data.get("price")),
                "positive": _long(data.get("positive")),
                "negative": _long(data.get("negative")),
            }
        )
    return versions


@pytest.fixture(params=["small", "odd"])
def feed_dir(request, small_dir):
    if request.param == "small":
        return small_dir
    folder = odd_dir()
    if folder is None:
        pytest.skip("no odd tables next to the test data")
    return folder


def test_upsert_keeps_latest_fetch_and_is_idempotent(spark, feed_dir, tmp_out):
    small_dir = feed_dir
    merged = {r.id: r for r in ingest.catalog_feed_upsert(spark, small_dir, tmp_out).collect()}
    _, base_rows = duck_rows(small_dir, "SELECT DISTINCT id, data.price, data.positive, data.negative FROM game_catalog")
    best: dict[str, tuple] = {}

    def rank(v):
        return (
            v["fetched_at"] is not None,
            v["fetched_at"] or dt.datetime.min,
            v["feed_offset"] is not None,
            v["feed_offset"] if v["feed_offset"] is not None else -1,
            v["positive"] is not None,
            v["positive"] or 0,
            v["negative"] is not None,
            v["negative"] or 0,
        )

    candidates = [
        {"id": i, "fetched_at": None, "feed_offset": None, "price": p, "positive": pos, "negative": neg}
        for i, p, pos, neg in base_rows
    ] + _feed_versions(small_dir)
    for v in candidates:
        if v["id"] not in best or rank(v) > rank(best[v["id"]]):
            best[v["id"]] = v
    assert set(merged) == set(best)
    for i, v in best.items():
        assert merged[i].fetched_at == v["fetched_at"]
        if v["fetched_at"] is not None:
            assert merged[i].price == v["price"]
    again = {r.id: tuple(r) for r in ingest.catalog_feed_upsert(spark, small_dir, tmp_out).collect()}
    assert again == {i: tuple(r) for i, r in merged.items()}


def test_price_change_log_matches_brute_force(spark, feed_dir):
    small_dir = feed_dir
    got = sorted(
        (r.id, r.changed_at, r.old_price, r.new_price) for r in ingest.feed_price_change_log(spark, small_dir).collect()
    )
    _, base = duck_rows(small_dir, "SELECT DISTINCT id, data.price FROM game_catalog")
    _, variants = duck_rows(small_dir, "SELECT id, count(*) FROM (SELECT DISTINCT * FROM game_catalog) GROUP BY id")
    single = {i for i, n in variants if n == 1}
    timeline: dict[str, list] = {}
    for i, price in base:
        if i in single:
            timeline.setdefault(i, []).append((0, dt.datetime.min, -1, price))
    for v in _feed_versions(small_dir):
        if v["fetched_at"] is not None:
            timeline.setdefault(v["id"], []).append((1, v["fetched_at"], v["feed_offset"], v["price"]))
    want = []
    for i, versions in timeline.items():
        versions.sort(key=lambda t: (t[0], t[1], t[2]))
        for prev, cur in zip(versions, versions[1:]):
            if prev[3] != cur[3]:
                want.append((i, cur[1], prev[3], cur[3]))
    assert got == sorted(want)


# --- streams ------------------------------------------------------------------------


def _split(src: str, dest_dir: str, parts: int, name: str) -> list[str]:
    table = pq.read_table(src)
    size = math.ceil(table.num_rows / parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest_dir, f"part{i}-{name}")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _staged(tmp_path, data_dir, name, parts=3):
    staging = tmp_path / "staging"
    staging.mkdir()
    paths = _split(os.path.join(data_dir, f"{name}.parquet"), str(staging), parts, f"{name}.parquet")
    source = tmp_path / "source"
    source.mkdir()
    return paths, source


def _run_available(query):
    query.awaitTermination()
    assert query.exception() is None


def test_invoice_streams_resume_without_loss_or_duplicates(spark, small_dir, tmp_path):
    paths, source = _staged(tmp_path, small_dir, "invoice_lines")
    # Replay the first part at the end so copies arrive in a later batch.
    late_copy = str(source / "part9-invoice_lines.parquet")
    out_dedup, out_rev = str(tmp_path / "dedup"), str(tmp_path / "revenue")
    for step, path in enumerate(paths + [paths[0]]):
        target = late_copy if step == len(paths) else str(source / os.path.basename(path))
        os.link(path, target) if step < len(paths) else pq.write_table(pq.read_table(path), target)
        _run_available(jobs.start_invoice_dedup(spark, str(source), out_dedup, max_files=1))
        _run_available(jobs.start_invoice_revenue(spark, str(source), out_rev, max_files=1))
    assert_same(jobs.read_dedup_lines(spark, out_dedup), small_dir, INVOICE_DEDUP_STREAM_SQL)
    # The replayed part counts twice in revenue: compare with SQL over the union.
    doubled = tmp_path / "doubled"
    doubled.mkdir()
    pq.write_table(
        pa.concat_tables([pq.read_table(os.path.join(small_dir, "invoice_lines.parquet")), pq.read_table(paths[0])]),
        str(doubled / "invoice_lines.parquet"),
    )
    assert_same(jobs.read_invoice_revenue(spark, out_rev), str(doubled), INVOICE_REVENUE_STREAM_SQL)


def test_feed_stream_resumes_and_matches_batch_parse(spark, small_dir, tmp_path):
    paths, source = _staged(tmp_path, small_dir, "catalog_feed", parts=2)
    out = str(tmp_path / "feed")
    for path in paths:
        os.link(path, str(source / os.path.basename(path)))
        _run_available(jobs.start_feed_ingest(spark, str(source), out, max_files=1))
    got = sorted(tuple(r) for r in jobs.read_feed_records(spark, out).collect())
    batch = feed_records(read_feed(spark, small_dir)).where("ok").select(*jobs.FEED_RECORD_COLUMNS)
    assert got == sorted(tuple(r) for r in batch.collect())
    quarantined = jobs.read_feed_quarantine(spark, out).count()
    assert quarantined + len(got) == pq.read_table(os.path.join(small_dir, "catalog_feed.parquet")).num_rows


def test_stream_job_runs_on_data_folder(spark, small_dir, tmp_out):
    df = streams.invoice_dedup_stream(spark, small_dir, tmp_out)
    assert_same(df, small_dir, INVOICE_DEDUP_STREAM_SQL)


def test_invoice_cleaning_writes_profiles(spark, small_dir, tmp_out):
    from shelfwise.plans import sales

    df = sales.invoice_cleaning(spark, small_dir, tmp_out)
    assert_same(df, small_dir, INVOICE_CLEANING_SQL)
    before = spark.read.parquet(os.path.join(tmp_out, "profile_before")).collect()
    after = {r.column_name: r for r in spark.read.parquet(os.path.join(tmp_out, "profile_after")).collect()}
    assert len(before) == 8 and after["Quantity"].n == df.count()
    assert float(after["Quantity"].min) > 0


# --- models ----------------------------------------------------------------------------


@pytest.mark.parametrize("min_support", [0.01, 0.05])
def test_frequent_sets_match_brute_force(spark, small_dir, min_support):
    from shelfwise.operators import baskets
    from shelfwise.sources.tables import read_catalog
    from itertools import combinations

    from shelfwise.plans.duckdb_sql import tokens

    sets = baskets.genre_frequent_sets(read_catalog(spark, small_dir), min_support).collect()
    got = {tuple(r.tokens): r.n for r in sets}
    _, rows = duck_rows(
        small_dir, f"SELECT {tokens('data.genre')} FROM game_catalog WHERE data.genre IS NOT NULL"
    )
    baskets_ = [set(r[0]) for r in rows if r[0]]
    total = len(baskets_)
    counts: dict[tuple, int] = {}
    for b in baskets_:
        items = sorted(b)
        for k in range(1, len(items) + 1):
            for combo in combinations(items, k):
                counts[combo] = counts.get(combo, 0) + 1
    want = {c: n for c, n in counts.items() if n >= min_support * total}
    assert got == want


def test_previous_in_order_splits_a_hot_key(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from shelfwise.operators.sequences import previous_in_order

    # Made-up sequence: key 'hot' holds most rows, so with 4 range partitions it spans several.
    rows = [("hot", i % 7, i, f"v{i % 3}") for i in range(400)] + [(f"k{j}", 0, j, "x") for j in range(50)]
    df = spark.createDataFrame(rows, "k string, a int, b int, v string")
    got = previous_in_order(df, "k", ["a", "b"], ["v"], partitions=4)
    w = Window.partitionBy("k").orderBy("a", "b")
    want = df.select(
        "*",
        F.lag("k").over(w).isNotNull().alias("has_prev"),
        F.lag("v").over(w).alias("prev_v"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    parts = df.repartitionByRange(4, "k", "a", "b").where("k = 'hot'").select(F.spark_partition_id()).distinct().count()
    assert parts > 1


def test_running_total_splits_a_hot_key(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from shelfwise.operators.sequences import running_total

    # Made-up weights: key 'hot' holds most rows, so with 4 range partitions it spans several.
    rows = [("hot", float(i), i % 5 + 1) for i in range(300)] + [(f"k{j}", float(j), 2) for j in range(40)]
    df = spark.createDataFrame(rows, "k string, p double, n int")
    got = running_total(df, "k", ["p"], "n", partitions=4)
    w = Window.partitionBy("k").orderBy("p").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("*", F.sum("n").over(w).alias("running"), F.sum("n").over(Window.partitionBy("k")).alias("key_total"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def _planted_catalog(spark, small_dir):
    """The small catalog with reviews, prices and platforms rewritten into two clear niches.

    Made up for the tests: titles whose genre has 'Indie' become cheap,
    Windows-only and barely reviewed; all others become expensive, on every
    platform and heavily reviewed.
    """
    from pyspark.sql import functions as F

    from shelfwise.sources.tables import read_catalog

    raw = read_catalog(spark, small_dir).where(F.col("data").isNotNull())
    indie = F.coalesce(F.col("data.genre").contains("Indie"), F.lit(False))
    platforms = F.struct(
        (~indie).alias("linux"), (~indie).alias("mac"), F.lit(True).alias("windows")
    )
    return raw.withColumn(
        "data",
        F.col("data")
        .withField("positive", F.when(indie, F.lit(3)).otherwise(F.lit(30000)).cast("bigint"))
        .withField("negative", F.lit(1).cast("bigint"))
        .withField("price", F.when(indie, F.lit("199")).otherwise(F.lit("5999")))
        .withField("platforms", platforms),
    )


def test_feed_merged_in_two_parts_equals_one_merge(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    from shelfwise.plans.ingest import create_version_table, merge_feed
    from shelfwise.schema import FLAT_COLUMNS
    from shelfwise.sources.tables import read_catalog

    records = feed_records(read_feed(spark, small_dir))
    half = records.agg(F.percentile_approx("feed_offset", 0.5)).first()[0]
    results = []
    for name, batches in (("once", [records]), ("twice", [records.where(F.col("feed_offset") <= half),
                                                          records.where(F.col("feed_offset") > half)])):
        table = str(tmp_path / name)
        create_version_table(read_catalog(spark, small_dir), table)
        for batch in batches:
            merged = merge_feed(spark, table, batch)
        results.append(sorted(map(tuple, merged.select(*FLAT_COLUMNS, "fetched_at").collect()), key=repr))
    assert results[0] == results[1]


def test_merge_rewrites_only_touched_buckets(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    from shelfwise.plans.ingest import create_version_table, id_bucket, merge_feed
    from shelfwise.sources.tables import read_catalog

    table = str(tmp_path / "versions")
    create_version_table(read_catalog(spark, small_dir), table, buckets=64)

    def files():
        out = {}
        for root, _, names in os.walk(table):
            for name in names:
                if name.endswith(".parquet"):
                    path = os.path.join(root, name)
                    out[path] = os.stat(path).st_mtime_ns
        return out

    before = files()
    few = feed_records(read_feed(spark, small_dir)).where("ok").orderBy("feed_offset").limit(3)
    touched = {f"bucket={r.b}" for r in few.select(id_bucket(64).alias("b")).collect()}
    merged = merge_feed(spark, table, few)
    after = files()
    untouched = {p: t for p, t in before.items() if os.path.basename(os.path.dirname(p)) not in touched}
    assert untouched and all(after.get(p) == t for p, t in untouched.items())
    assert {os.path.basename(os.path.dirname(p)) for p in set(after) - set(before)} <= touched
    assert merged.where(F.col("fetched_at").isNotNull()).count() >= 1


def test_heavy_hitters_bounds_under_heavy_pruning(spark):
    import random

    from shelfwise.operators.sketches import heavy_hitters

    # Made-up item stream: a few planted heavy items among 30,000 light ones, spread over 8 partitions.
    rng = random.Random(3)
    heavy = {"h1": 0.2, "h2": 0.05, "h3": 0.012, "h4": 0.0095, "h5": 0.008}
    n = 120_000
    items = [name for name, share in heavy.items() for _ in range(int(share * n))]
    items += [f"light{rng.randrange(30_000)}" for _ in range(n - len(items))]
    rng.shuffle(items)
    df = spark.createDataFrame([(i,) for i in items], "item string").repartition(8)
    got = {r.item: r.lines_estimate for r in heavy_hitters(df, "item", min_share=0.01, epsilon=0.001).collect()}
    exact = {}
    for i in items:
        exact[i] = exact.get(i, 0) + 1
    total = len(items)
    assert {"h1", "h2", "h3"} <= set(got)
    assert all(exact[i] >= 0.009 * total for i in got)
    assert all(exact[i] - 0.001 * total <= est <= exact[i] for i, est in got.items())
