"""How typed order lines are stored and reduced."""

from pyspark.sql import functions as F

from ordersmith.operators import order_lines
from ordersmith.sources import tables
from ordersmith.sources.tables import read_table


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_files_hold_a_bounded_number_of_lines(spark, data_dir, scratch, monkeypatch):
    monkeypatch.setattr(order_lines, "LINES_PER_FILE", 1000)
    lines = read_table(spark, f"{data_dir}/sf0.001", "order_lines")
    typed = order_lines.store_typed(order_lines.typed_with_quarantine(lines), f"{scratch}/stored_lines")
    assert typed.count() == lines.count() > 1000
    assert typed.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] <= 1000
    rejected = spark.read.parquet(f"{scratch}/stored_lines/quarantine")
    assert sorted(rejected.collect()) == sorted(order_lines.rejected_order_lines(lines).collect())


def test_a_busy_day_is_stored_in_several_files_by_tasks_of_bounded_size(spark, data_dir, scratch, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(tables, "ROWS_PER_FILE", 20)
    lines = read_table(spark, f"{data_dir}/sf0.001", "order_lines")
    tables.store_by_day(lines, f"{scratch}/lines_by_day")
    stored = spark.read.schema(lines.schema).parquet(f"{scratch}/lines_by_day")
    assert sorted(stored.collect(), key=str) == sorted(lines.collect(), key=str)
    # A file's name begins with the number of the task that wrote it.
    files = stored.groupBy(F.input_file_name().alias("file")).count().collect()
    assert max(row["count"] for row in files) <= 20
    assert len({row["file"].rsplit("/", 1)[1].split("-")[1] for row in files}) > lines.count() // 1000
