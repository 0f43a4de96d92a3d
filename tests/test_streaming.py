import datetime
import os

import pytest
from pyspark.sql import functions as F

from logloom.plans import orders, profiles, purchases, ranking
from logloom.session import table_path
from logloom.sinks.changelog import ChangelogTable
from logloom.sources.messages import MESSAGE_SCHEMA
from logloom.streaming import jobs
from tests.helpers import collect, normalize


def split_table(spark, source, target_dir, name, parts, order_col=None):
    """Write a table as ``parts`` Parquet files of one folder, in ``order_col`` order."""
    df = spark.read.parquet(source)
    if order_col:
        df = df.orderBy(order_col)
        rows = df.collect()
    else:
        rows = df.collect()
    size = (len(rows) + parts - 1) // parts
    folder = os.path.join(target_dir, f"{name}.parquet")
    chunks = []
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        chunks.append(spark.createDataFrame(chunk, df.schema))
    return folder, chunks


@pytest.fixture
def small_tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_running_teacher_counts_resume(spark, small_tables, tmp_path):
    tables = str(tmp_path / "tables")
    folder, chunks = split_table(spark, table_path(small_tables, "course_visits"), tables,
                                 "course_visits", 3)
    work = str(tmp_path / "job")
    chunks[0].write.mode("append").parquet(folder)
    chunks[1].write.mode("append").parquet(folder)
    jobs.running_teacher_counts_job(spark, tables, folder=work)
    chunks[2].write.mode("append").parquet(folder)
    resumed = jobs.running_teacher_counts_job(spark, tables, folder=work)
    expected = ranking.visit_counts_job(spark, small_tables)
    assert collect(resumed) == collect(expected)
    # Running again with no new input changes nothing.
    assert collect(jobs.running_teacher_counts_job(spark, tables, folder=work)) == collect(expected)


def test_order_pipeline_resume_and_outputs(spark, small_tables, tmp_path):
    tables = str(tmp_path / "tables")
    folder, chunks = split_table(spark, table_path(small_tables, "order_messages"), tables,
                                 "order_messages", 3, order_col="ts")
    spark.read.parquet(table_path(small_tables, "ip_ranges")).write.parquet(
        table_path(tables, "ip_ranges"))
    work = str(tmp_path / "job")
    chunks[0].write.mode("append").parquet(folder)
    jobs.order_stream_job(spark, tables, folder=work)
    for chunk in chunks[1:]:
        chunk.write.mode("append").parquet(folder)
        counters = jobs.order_stream_job(spark, tables, folder=work)
    expected = orders.running_counters(orders._located(spark, small_tables))
    assert normalize(tuple(r) for r in counters.collect()) == normalize(
        tuple(r) for r in expected.collect())
    archived = orders.read_archive(spark, f"{work}/archive").drop("batch_id")
    batch_archive = orders.with_arrival_hour(orders.clean_orders_job(spark, small_tables)).drop("ts")
    assert collect(archived) == collect(batch_archive.select(*archived.columns))
    rejects = spark.read.parquet(f"{work}/rejects").count()
    validated = orders.validate_orders(orders._messages(spark, small_tables))
    assert rejects == validated.where(F.col("reject_reason").isNotNull()).count()


def test_usage_totals_stream_equals_batch(spark, small_tables, tmp_path):
    got = jobs.running_usage_totals_job(spark, small_tables, folder=str(tmp_path / "u"))
    assert collect(got) == collect(profiles.usage_totals_job(spark, small_tables))


def test_landing_holds_each_message_once(spark, small_tables, tmp_path):
    landed = jobs.message_landing_job(spark, small_tables, folder=str(tmp_path / "land"))
    keys = landed.groupBy("topic", "partition", "offset").count()
    assert keys.where("count > 1").count() == 0
    assert landed.count() == keys.count()


def test_offset_audit_per_micro_batch(spark, small_tables, tmp_path):
    tables = str(tmp_path / "tables")
    folder, chunks = split_table(spark, table_path(small_tables, "text_messages"), tables,
                                 "text_messages", 2, order_col="ts")
    audit = jobs.OffsetAudit(spark, str(tmp_path / "audit"))
    checkpoint = str(tmp_path / "checkpoint")
    for chunk in chunks:
        chunk.write.mode("append").parquet(folder)
        audit.start(jobs.stream_messages(spark, folder), checkpoint).awaitTermination()
    rows = audit.table().collect()
    assert sorted({r["batch_id"] for r in rows}) == [0, 1]
    for batch_id, chunk in enumerate(chunks):
        expected = {(r[0], r[1]): (r[2], r[3], r[4]) for r in chunk.groupBy("topic", "partition")
                    .agg(F.min("offset"), F.max("offset"), F.count(F.lit(1))).collect()}
        got = {(r["topic"], r["partition"]): (r["from_offset"], r["until_offset"], r["messages"])
               for r in rows if r["batch_id"] == batch_id}
        assert got == expected


@pytest.mark.parametrize("job, table, expected", [
    (jobs.running_revenue_job, "order_messages",
     lambda spark, tables: orders.running_counters(orders._located(spark, tables))),
    (jobs.batch_purchase_rollup_job, "purchase_messages", purchases.batch_purchase_rollup_job),
    (jobs.order_stream_job, "order_messages",
     lambda spark, tables: orders.running_counters(orders._located(spark, tables))),
    (jobs.message_landing_job, "text_messages",
     lambda spark, tables: spark.read.parquet(table_path(tables, "text_messages"))
     .dropDuplicates(["topic", "partition", "offset"])),
])
def test_late_messages_count(spark, small_tables, tmp_path, job, table, expected):
    """Newest messages first, one file per batch, with repeats and a restart in between."""
    tables = str(tmp_path / "tables")
    for name in ("text_messages", "order_messages", "purchase_messages", "ip_ranges"):
        if name != table:
            source = spark.read.parquet(table_path(small_tables, name))
            (source if name == "ip_ranges" else source.limit(0)).write.parquet(
                table_path(tables, name))
    folder, chunks = split_table(spark, table_path(small_tables, table), tables, table, 3,
                                 order_col="ts")
    for chunk in [chunks[2], chunks[0].union(chunks[2]), chunks[1]]:
        chunk.coalesce(1).write.mode("append").parquet(folder)
        result = job(spark, tables, folder=str(tmp_path / "job"), files_per_batch=1)
    assert normalize(tuple(r) for r in result.collect()) == normalize(
        tuple(r) for r in expected(spark, small_tables).select(*result.columns).collect())


def test_merged_changes_read_the_same(spark, tmp_path):
    schema = "word string, cnt bigint"
    plain = ChangelogTable(spark, str(tmp_path / "plain"), ["word"])
    merging = ChangelogTable(spark, str(tmp_path / "merging"), ["word"], merge_every=2)
    for batch_id in [0, 1, 2, 3, 3, 4]:  # one batch is replayed
        changes = spark.createDataFrame([("a", batch_id), (f"w{batch_id}", 1)], schema)
        for table in (plain, merging):
            table.write_batch(changes, batch_id)
    assert collect(merging.read(schema)) == collect(plain.read(schema))
    assert ("a", 4) in collect(merging.read(schema))
    # What the copy holds is not read again.
    assert not any("batch_id=2" in name for name in merging.read(schema).inputFiles())


def test_changes_of_a_single_batch_are_read_without_a_shuffle(spark, tmp_path):
    schema = "word string, cnt bigint"
    table = ChangelogTable(spark, str(tmp_path / "table"), ["word"])
    table.write_batch(spark.createDataFrame([("a", 1), ("", 2), (None, 3)], schema), 0)
    assert set(collect(table.read(schema))) == {("a", 1), ("", 2), (None, 3)}
    assert "Exchange" not in table.read(schema)._jdf.queryExecution().executedPlan().toString()
    table.write_batch(spark.createDataFrame([("b", 1), (None, 4)], schema), 1)
    assert set(collect(table.read(schema))) == {("a", 1), ("", 2), (None, 4), ("b", 1)}


def test_order_outputs_reconcile_after_a_restart_in_mid_batch(spark, small_tables, tmp_path, monkeypatch):
    """Newest messages first; the second batch fails after its archive was written."""
    tables, work = str(tmp_path / "tables"), str(tmp_path / "job")
    folder, chunks = split_table(spark, table_path(small_tables, "order_messages"), tables,
                                 "order_messages", 3, order_col="ts")
    spark.read.parquet(table_path(small_tables, "ip_ranges")).write.parquet(table_path(tables, "ip_ranges"))
    chunks[1].coalesce(1).write.mode("append").parquet(folder)
    jobs.order_stream_audit_job(spark, tables, folder=work)
    chunks[2].union(chunks[1]).coalesce(1).write.mode("append").parquet(folder)
    with monkeypatch.context() as failing:
        failing.setattr(jobs, "accumulate_counters", lambda *args: 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            jobs.order_stream_audit_job(spark, tables, folder=work)
    chunks[0].coalesce(1).write.mode("append").parquet(folder)
    audit = jobs.order_stream_audit_job(spark, tables, folder=work, files_per_batch=1).collect()
    validated = orders.validate_orders(orders._messages(spark, small_tables))
    rejected = F.count_if(F.col("reject_reason").isNotNull())
    expected = validated.groupBy("topic", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count("*"), F.count("*") - rejected, rejected, F.lit(0), F.lit(0))
    assert sorted(map(tuple, audit)) == sorted(map(tuple, expected.collect()))


def test_reconcile_tells_what_is_missing_and_extra(spark):
    hour = datetime.datetime(2026, 3, 2, 5)
    messages = spark.createDataFrame([("t", 0, n, hour, "v") for n in (0, 1, 2, 2, 3)], MESSAGE_SCHEMA)
    archived = messages.where("offset < 2").union(messages.where("offset = 1")).selectExpr(
        "*", "2026 AS year", "3 AS month", "2 AS day", "5 AS hour")
    quarantined = messages.where("offset = 0").union(messages.where("offset = 3").selectExpr(
        "topic", "partition", "offset + 6 AS offset", "ts", "value"))
    rows = orders.reconcile(messages, archived, quarantined).collect()
    assert [tuple(row)[2:] for row in rows] == [(4, 2, 1, 2, 3)]


def test_archived_hours_are_merged(spark, tmp_path):
    archive = orders.StreamArchive(spark, str(tmp_path))
    written = []
    for batch_id in range(7):  # three batches an hour; the last one brings an early hour again
        at = datetime.datetime(2026, 3, 2, 2 + batch_id // 3 if batch_id < 6 else 2, 10 * (batch_id % 3))
        rows = [("t", 0, 10 * batch_id + i, at, "u", 1, "c", "p", 1.0, 1.0, 1.0) for i in range(4)]
        batch = spark.createDataFrame(rows, "topic string, partition int, offset bigint, ts timestamp, "
                                      "user string, ip_num bigint, category string, product string, "
                                      "price double, quantity float, total double").coalesce(1)
        archive.write(batch, batch_id)
        archive.write(batch, batch_id)  # a batch that is written again counts once
        written += [row[2] for row in rows]
        assert sorted(r.offset for r in orders.read_archive(spark, str(tmp_path)).collect()) == written
    batches = {name.split("batch_id=")[1].split("/")[0] for name in archive.read().inputFiles()
               if "batch_id=" in name}
    assert batches == {"3", "4", "5", "6"}
    archive.merge(6)
    assert not any("batch_id=" in name for name in archive.read().inputFiles())
    assert sorted(r.offset for r in archive.read().collect()) == written



def test_state_holds_one_row_per_block_of_offsets(spark, small_tables, tmp_path):
    messages = jobs.stream_messages(spark, table_path(small_tables, "text_messages"))
    table = ChangelogTable(spark, str(tmp_path / "table"), ["word"])
    query = jobs.run_changelog(jobs.word_counts_stream(messages), table, str(tmp_path / "checkpoint"))
    query.awaitTermination()
    rows = [operator["numRowsTotal"] for progress in query.recentProgress
            for operator in progress["stateOperators"] if "WithState" in operator["operatorName"]]
    assert rows and max(rows) == 3  # one per topic partition
