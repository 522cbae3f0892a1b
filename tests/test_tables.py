import pytest
from pyspark.sql import functions as F

from tallyard.session import settings_applied
from tallyard.sinks.keyed import UpsertTable
from tallyard.sinks.table import SchemaMismatchError, Table, list_tables


def ids(table):
    return sorted(row.id for row in table.read().collect())


def inject_failure(rows):
    return rows.filter(
        F.assert_true(F.col("id") < 3, F.lit("made-up failure")).isNull()
    )


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("amount").alias("amount"))


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


def test_failed_write_preserves_existing_rows(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(inject_failure(spark.range(10)))
    assert ids(table) == [0, 1]


def test_self_overwrite_preserves_reader_snapshot(spark, table):
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", F.col("id") + 10))
    assert ids(table) == [10, 11]
    assert sorted(row.id for row in snapshot_df.collect()) == [0, 1]


def test_put_overwrites_part_with_same_name(spark, table):
    for part_name, df in [
        ("a", spark.range(2)),
        ("b", spark.range(5, 6)),
        ("a", spark.range(1)),
    ]:
        table.put(part_name, df)
    assert ids(table) == [0, 5]


def test_compaction_preserves_all_rows_and_latest_batch_name(spark, table, monkeypatch):
    monkeypatch.setattr("tallyard.sinks.table.BUNDLE_SIZE", 2)
    for batch_id in (0, 1, 2, 2, 3):
        table.put(str(batch_id), spark.range(batch_id, batch_id + 1))
        table.bundle(but=str(batch_id))
    assert ids(table) == [0, 1, 2, 3] and len(table.current().parts) == 3


def test_put_by_overwrites_only_listed_and_incoming_partitions(spark, table):
    def make_labelled_df(*labels):
        return spark.range(len(labels)).withColumn(
            "label", F.lit(list(labels))[F.col("id")]
        )

    table.put_by("label", make_labelled_df("kept", "a/b", "emptied"))
    unchanged_part = table.current().parts["kept"]
    table.put_by("label", make_labelled_df("a/b"), replacing=["emptied"])
    assert sorted(map(tuple, table.read().collect())) == [(0, "a/b"), (0, "kept")]
    assert table.current().parts["kept"] == unchanged_part


def test_cleared_table_preserves_and_enforces_schema(spark, table):
    table.replace(spark.range(2))
    table.clear()
    assert table.read().dtypes == [("id", "bigint")] and ids(table) == []
    with pytest.raises(SchemaMismatchError):
        table.replace(spark.range(2).toDF("other"))


def test_reading_unwritten_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_small_upserts_defer_compaction_and_large_upserts_rewrite_table(spark, table):
    def make_unit_amounts(row_count):
        return spark.range(row_count).withColumn("amount", F.lit(1))

    totals_table = UpsertTable(table, add_up)
    totals_table.merge(make_unit_amounts(20_000), "first")
    totals_table.merge(make_unit_amounts(2), "small")
    totals_table.merge(make_unit_amounts(2), "small")
    assert len(table.current().parts) == 2
    assert totals_table.read().filter("id = 1").first().amount == 2

    with pytest.raises(Exception, match="made-up failure"):
        totals_table.merge(inject_failure(make_unit_amounts(20_000)), "large")
    totals_table.merge(make_unit_amounts(20_000), "large")
    assert len(table.current().parts) == 1
    assert dict(totals_table.read().groupBy("amount").count().collect()) == {
        3: 2,
        2: 19_998,
    }


def test_versions_span_folders_and_replaced_data_is_listed_as_unused(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyard.sinks.table.VERSIONS_PER_FOLDER", 2)
    table = Table(spark, str(tmp_path / "table"))
    table.replace(spark.range(9))
    (replaced_folder,) = table.current().parts.values()
    table.put_by("id", spark.range(2), replacing=table.current().parts)
    for part_name in "abc":
        table.attach(part_name, spark.range(0).schema, None)
    (tmp_path / "table" / "versions-000000003").mkdir()
    assert table.current().number == 5 and table.read().count() == 2
    assert [
        listed_table.unused_folders()
        for listed_table in list_tables(spark, str(tmp_path))
    ] == [[replaced_folder]]


def test_put_by_rebalances_single_partition_across_tasks(spark, table):
    df = spark.range(40_000, numPartitions=1).selectExpr(
        "id % 20 AS run", "xxhash64(id) AS id"
    )
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with settings_applied(spark, small_partition_conf):
        table.put_by("run", df)
    task_id = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).alias("task")
    rows_per_task = [
        count
        for _, count in table.read().select(task_id).groupBy("task").count().collect()
    ]
    assert sum(rows_per_task) == 40_000 and max(rows_per_task) <= 8_000
