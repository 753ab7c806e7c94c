"""How rows of large tables are dealt out to tasks."""

from tidemark.operators.common import distinct_rows
from tidemark.sources.sinks import BucketedTable


def test_rows_are_dealt_out_before_they_are_compared(spark, scratch_dir):
    spark.range(9).selectExpr("id div 2 as id", "array(id div 2) as `a.b`").write.parquet(f"{scratch_dir}/rows")
    found = distinct_rows(spark.read.parquet(f"{scratch_dir}/rows"))
    assert sorted(r.id for r in found.collect()) == [0, 1, 2, 3, 4]
    # The task that reads the table, below the exchange, remembers no rows.
    read = found._jdf.queryExecution().sparkPlan().toString().rsplit("RepartitionByExpression", 1)[-1].rsplit("Exchange", 1)[-1]
    assert "FileScan" in read and "Aggregate" not in read


def test_a_large_bucket_is_written_by_several_tasks(spark, scratch_dir):
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    table = BucketedTable(spark, f"{scratch_dir}/table", ["group"], 4)
    rows = spark.range(40_000).selectExpr("'one' as group", "sha2(string(id), 256) as value")
    spark.conf.set(name, "64k")
    try:
        table.replace_groups(rows, rows.select("group"), ["group"])
    finally:
        spark.conf.set(name, before)
    assert table.read().count() == 40_000
    assert len(table.read().inputFiles()) > 1
