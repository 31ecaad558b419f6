"""Stored tables are read and rewritten only where needed, and hold what the plain tables would. The rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.plans import archive_jobs, ingest_jobs
from eventide.session import work_dir
from eventide.sources import layouts
from eventide.sources.sinks import list_matching
from eventide.sources.tables import read_table, table_path
from tests.helpers import frame, ts

DAY = 86_400_000


def rows_scanned(df) -> int:
    """How many rows the Parquet scan of ``df`` gave after it had skipped row groups and pages."""
    query = df._jdf.queryExecution()
    query.executedPlan().executeCollect()
    plan = query.executedPlan()
    plan = plan.executedPlan() if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec" else plan
    leaves = plan.collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_index_finds_ids_by_value_and_by_join(spark, monkeypatch):
    index = layouts.SeenIds(spark, work_dir(spark, "test-ids"), buckets=8)
    ids = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("event_id"))
    index.add(ids)
    index.add(ids.union(spark.sql("SELECT CAST(NULL AS STRING)")))
    assert index.ids().count() == 20_000
    asked = ids.limit(3).union(spark.sql("SELECT '' UNION ALL SELECT \"o'x\" UNION ALL SELECT NULL"))
    wanted = sorted(r.event_id for r in ids.limit(3).collect())

    few = index.held(asked)
    assert sorted(r.event_id for r in few.collect()) == wanted
    assert "SelectedBucketsCount" in few._jdf.queryExecution().toString()
    monkeypatch.setattr(layouts, "LOOKUP_IDS", 1)
    many = index.held(asked)
    assert sorted(r.event_id for r in many.collect()) == wanted
    assert index.rewritten(work_dir(spark, "test-ids"), 4).ids().count() == 20_000


def test_many_ids_are_joined_without_moving_the_index(spark, monkeypatch):
    monkeypatch.setattr(layouts, "LOOKUP_IDS", 1)
    index = layouts.SeenIds(spark, work_dir(spark, "test-ids"), buckets=8)
    index.add(spark.range(1_000).select(F.col("id").cast("string").alias("event_id")))
    asked = spark.range(0, 2_000, 7).select(F.col("id").cast("string").alias("event_id"))
    found = index.held(asked)
    assert found.count() == 143
    tree = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].splitlines()
    depth = {i: len(line) - len(line.lstrip(" :+-*|")) for i, line in enumerate(tree)}
    at = next(i for i, line in enumerate(tree) if "FileScan" in line)
    above = []
    for i in range(at - 1, -1, -1):
        if depth[i] < depth[at]:
            above.append(tree[i])
            at = i
    assert above and not any("Exchange" in line for line in above)


def test_lookups_of_a_clustered_archive_skip_most_rows(spark):
    folder, out = work_dir(spark, "test-landed"), work_dir(spark, "test-clustered")
    rows = spark.range(300_000).select(
        F.sha2(F.col("id").cast("string"), 256).alias("event_id"), F.concat(F.lit("t"), F.col("id") % 4).alias("event_type"),
        (F.col("id") * 7919 % 300_000).alias("occurred_at"), F.lit("{}").alias("payload"), F.timestamp_micros("id").alias("created_at"))
    rows.write.parquet(table_path(folder, "raw_events"))
    assert archive_jobs.cluster_archive(spark, folder, out).count() == 300_000
    one = rows.filter("created_at = timestamp_micros(4711)").first()
    for query, most in [({"ids": [one.event_id]}, 80_000), ({"types": ["t1"], "start": 1_000, "end": 2_000}, 80_000)]:
        plain, fast = (archive_jobs.scan_archive(spark, d, **query) for d in (folder, out))
        assert sorted(plain.collect()) == sorted(fast.collect()) != []
        assert rows_scanned(archive_jobs.scan_archive(spark, out, **query)) < most


def counts(spark, rows):
    return spark.createDataFrame(rows, "event_type string, window_start long, event_count long")


def test_upserts_write_only_changed_days(spark):
    table = layouts.CountTable(spark, work_dir(spark, "test-counts"))
    assert table.read().count() == 0
    odd_times = [-(2**63), 2**63 - 1]
    first = [("a", day * DAY, day) for day in range(4)] + [("a", 4096 * DAY, 9)] + [("b", t, 1) for t in odd_times]
    table.upsert(counts(spark, first))
    before = set(table.read().inputFiles())
    table.upsert(counts(spark, first))
    assert set(table.read().inputFiles()) == before
    table.upsert(counts(spark, [("a", 2 * DAY, 20), ("a", 2 * DAY + 60_000, 1), ("a", 3 * DAY, 3)]))
    after = set(table.read().inputFiles())
    assert len(before - after) == len(after - before) == 1
    found = {(r.event_type, r.window_start): r.event_count for r in table.read().collect()}
    assert found == {(t, w): n for t, w, n in first} | {("a", 2 * DAY): 20, ("a", 2 * DAY + 60_000): 1}
    assert table.read().count() == len(found)


def test_an_upsert_that_did_not_finish_is_not_read(spark):
    root = work_dir(spark, "test-counts")
    table = layouts.CountTable(spark, root)
    table.upsert(counts(spark, [("a", 0, 1)]))
    counts(spark, [("a", 0, 5)]).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/load=00000001/slot=0")
    assert len(list_matching(spark, f"{root}/load=*")) == 2
    assert [r.event_count for r in table.read().collect()] == [1]


def test_count_table_job_can_be_repeated(spark, data_dir):
    out = work_dir(spark, "test-counts")
    keys = ["event_type", "window_start", "event_count", "updated_at"]
    first = sorted(map(tuple, archive_jobs.upsert_enriched_counts(spark, data_dir, out).select(*keys).collect()))
    assert sorted(map(tuple, archive_jobs.upsert_enriched_counts(spark, data_dir, out).select(*keys).collect())) == first


def test_catalog_table_is_created_and_gets_new_columns(spark):
    name = layouts.new_table_name("test")
    layouts.append_by_name(spark, name, spark.sql("SELECT 1 AS a, 'x' AS b"), path=work_dir(spark, "test-table"))
    layouts.append_by_name(spark, name, spark.sql("SELECT 'new' AS c, 2 AS A"))
    assert spark.table(name).columns == ["a", "b", "c"]
    assert sorted(spark.table(name).collect(), key=lambda r: r.a) == [(1, "x", None), (2, None, "new")]


def test_evolving_archive_can_be_loaded_twice(spark, odd_dir):
    name = layouts.new_table_name("test")
    once = archive_jobs.evolve_sink(spark, odd_dir, name).count()
    twice = archive_jobs.evolve_sink(spark, odd_dir, name)
    assert twice.count() == once
    assert twice.filter("topic IS NULL").count() == read_table(spark, odd_dir, "raw_events").count() < once


def test_archive_load_with_an_index_equals_the_plain_load(spark, odd_dir):
    index, out = work_dir(spark, "test-ids"), work_dir(spark, "test-out")

    def rows(df):
        return sorted(map(str, df.drop("created_at").collect()))

    plain = rows(archive_jobs.archive_raw_events(spark, odd_dir))
    for _ in range(2):
        assert rows(archive_jobs.archive_raw_events(spark, odd_dir, out, index)) == plain


def test_accepted_ids_in_the_archive_are_duplicates(spark, data_dir, monkeypatch):
    archived = {r.event_id for r in read_table(spark, data_dir, "raw_events").select("event_id").collect()}
    accepted = ingest_jobs.ingest_requests(spark, data_dir).filter("result = 'success'").select("seq", "event_id").collect()
    wanted = {r.seq: r.event_id in archived for r in accepted}
    for most in (layouts.LOOKUP_IDS, 10**6):
        monkeypatch.setattr(layouts, "LOOKUP_IDS", most)
        found = ingest_jobs.dedup_against_seen(spark, data_dir).collect()
        assert {r.seq: r.seen_before for r in found} == wanted
        assert all((r.result, r.status) == (("duplicate", 200) if r.seen_before else ("success", 202)) for r in found)


def test_clustered_archive_of_no_rows(spark):
    folder, out = work_dir(spark, "test-landed"), work_dir(spark, "test-clustered")
    frame(spark, "raw_events", [{"event_id": "a", "created_at": ts(1)}]).limit(0).write.parquet(table_path(folder, "raw_events"))
    assert archive_jobs.cluster_archive(spark, folder, out).count() == 0
