"""A full refresh leaves the tables of earlier ones readable."""

from ordersmith.plans import reports


def test_refresh_twice(spark, data_dir, tmp_path):
    base, root = f"{data_dir}/sf0.001", str(tmp_path)
    reports.full_refresh(spark, base, root)
    first = reports.read_current_tables(spark, root)
    reports.full_refresh(spark, base, root)
    second = reports.read_current_tables(spark, root)
    assert first.customers.inputFiles() != second.customers.inputFiles()
    assert first.customers.count() == second.customers.count() > 0
