"""Validators, profiles, audits and report jobs against plain Python on a
folder with nulls and repeated rows."""

import unicodedata
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordersmith.config import MAX_LENGTHS
from ordersmith.operators import quality
from ordersmith.plans import feed_reports, reports, stored_reports

from brute_force import clean_customer, type_line

KPIS = {"repeat_customers", "monthly_trends", "regional_revenue", "top_customers"}


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def plain(base):
    """Stored tables, cleaned customers, orders and items as lists of dicts."""
    table = lambda name: pq.read_table(f"{base}/{name}.parquet").to_pylist()
    customers = [c for c in map(clean_customer, table("customer_feed")) if c]
    items = sorted((t for t in map(type_line, table("order_lines")) if t), key=lambda t: (t["file_name"], t["line_no"]))
    orders = {}
    for line in items:
        orders.setdefault(line["order_id"], line)
    stored = [table(name) for name in ("stored_customers", "stored_orders", "stored_order_items")]
    return stored, customers, list(orders.values()), items, len(table("order_lines")) - len(items)


def found(df):
    return {(r.table_name, r.rule, r.column_name, r.severity): r.violations for r in df.collect()}


def customer_findings(customers):
    ids = Counter(c["customer_id"] for c in customers)
    checks = {("customers", "duplicate_id", "customer_id", "warning"): sum(n for n in ids.values() if n > 1),
              ("customers", "invalid_mobile", "mobile_number", "warning"):
                  sum(not (len(c["mobile_number"]) == 10 and all(unicodedata.category(d) == "Nd" for d in c["mobile_number"])) for c in customers)}
    return {rule: n for rule, n in checks.items() if n}


def order_findings(orders, items):
    checks = {("orders", "negative_amount", "total_amount", "warning"): sum(o["total_amount"] < 0 for o in orders),
              ("order_items", "invalid_sku_count", "sku_count", "warning"): sum(i["sku_count"] <= 0 for i in items)}
    return {rule: n for rule, n in checks.items() if n}


def audit(tables, keys):
    """Violations of the stored schema, rule by rule."""
    checks = {}
    for table, column, rule in keys:
        counts = Counter(r[column] for r in tables[table] if r[column] is not None)
        checks[table, rule, column, "error"] = sum(n for n in counts.values() if n > 1)
    columns = {"customers": ["customer_id", "customer_name", "mobile_number", "region"], "order_items": ["order_id", "sku_id", "sku_count"],
               "orders": ["order_id", "mobile_number", "order_date_time", "total_amount"]}
    for table, names in columns.items():
        for name in names:
            checks[table, "not_null", name, "error"] = sum(r[name] is None for r in tables[table])
            if (table, name) in MAX_LENGTHS:
                checks[table, "max_length", name, "error"] = sum(len(r[name] or "") > MAX_LENGTHS[table, name] for r in tables[table])
    for child, parent, key in (("orders", "customers", "mobile_number"), ("order_items", "orders", "order_id")):
        known = {r[key] for r in tables[parent]}
        checks[child, "foreign_key", key, "error"] = sum(r[key] is not None and r[key] not in known for r in tables[child])
    return {rule: n for rule, n in checks.items() if n}


def test_validators(spark, base, plain, tmp_path):
    _, customers, orders, items, rejected = plain
    assert found(feed_reports.customer_findings(spark, base)) == customer_findings(customers)
    assert found(feed_reports.order_findings(spark, base)) == order_findings(orders, items)
    everything = customer_findings(customers) | order_findings(orders, items) | {("order_lines", "rejected_line", "*", "warning"): rejected}
    assert found(reports.feed_validation_job(spark, base, f"{tmp_path}/job")) == everything
    assert spark.read.parquet(f"{tmp_path}/job/order_profile").first().total_orders == len(orders)


def test_missing_columns_stop_the_validators(spark):
    customers = spark.createDataFrame([("A", "1")], "customer_id string, mobile_number string")
    assert found(quality.validate_customers(customers)) == {("customers", "missing_column", "customer_name,region", "error"): 2}
    orders = spark.createDataFrame([("O",)], "order_id string")
    assert found(quality.validate_orders(orders, orders)) == {
        ("orders", "missing_column", "mobile_number,order_date_time,total_amount", "error"): 3}


def test_audits(spark, base, plain):
    stored, customers, orders, items, _ = plain
    keys = [("customers", "customer_id", "primary_key"), ("customers", "mobile_number", "unique"), ("orders", "order_id", "primary_key")]
    assert found(feed_reports.feed_constraint_audit(spark, base)) == audit({"customers": customers, "orders": orders, "order_items": items}, keys)
    tables = dict(zip(("customers", "orders", "order_items"), stored, strict=True))
    assert found(feed_reports.stored_constraint_audit(spark, base)) == audit(tables, [*keys, ("order_items", "id", "primary_key")])


def test_summary(spark, base, plain):
    _, customers, orders, items, _ = plain
    row = feed_reports.feed_dataset_summary(spark, base).first()
    assert (row.customer_count, row.order_count, row.item_count) == (len(customers), len(orders), len(items))
    assert row.regions == sorted({c["region"] for c in customers}) and row.unique_skus == len({i["sku_id"] for i in items})
    times = [o["order_date_time"] for o in orders]
    assert (row.first_order_date, row.last_order_date) == (min(times), max(times))
    assert row.total_revenue == pytest.approx(float(sum(o["total_amount"] for o in orders)))


def test_region_variants_and_estimates(spark, base, plain):
    _, customers, _, items, _ = plain
    fold = lambda text: "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c)).lower()
    regions = Counter(c["region"] for c in customers)
    groups = Counter(map(fold, regions))
    assert {tuple(r) for r in feed_reports.region_spelling_variants(spark, base).collect()} == {
        (region, fold(region), n) for region, n in regions.items() if groups[fold(region)] > 1}
    buyers = {}
    for line in items:
        buyers.setdefault(line["order_date_time"].strftime("%Y-%m"), set()).add(line["mobile_number"])
    estimates = feed_reports.distinct_buyers_estimate(spark, base)
    column = next(c for c in estimates.columns if "buyer" in c or "customer" in c)
    assert {r.month: r[column] for r in estimates.collect()} == {m: pytest.approx(len(b), rel=0.1, abs=1) for m, b in buyers.items()}


def test_kpi_jobs_agree_with_the_single_reports(spark, base, tmp_path):
    single = {"repeat_customers": feed_reports.feed_repeat_customers, "monthly_trends": feed_reports.feed_monthly_trends,
              "regional_revenue": feed_reports.feed_regional_revenue, "top_customers": feed_reports.feed_top_customers}
    sizes = {name: report(spark, base).count() for name, report in single.items()}
    assert {r.kpi: r.rows for r in feed_reports.feed_kpi_bundle(spark, base).collect()} == sizes
    assert {r.kpi: r.rows for r in reports.in_memory_report(spark, base, f"{tmp_path}/memory").collect()} == sizes
    compared = reports.dual_path_report(spark, base, f"{tmp_path}/both").collect()
    assert {r.kpi for r in compared} == KPIS and {r.kpi: r.memory_rows for r in compared} == sizes
    assert all((r.status == "MATCH") == (r.table_rows == r.memory_rows) for r in compared)
    assert sorted(map(tuple, reports.reconcile_paths(spark, base).collect())) == sorted(map(tuple, compared))
    for r in reports.diff_paths(spark, base).collect():
        sides = [spark.read.parquet(f"{tmp_path}/both/{side}/{r.kpi}") for side in ("table_kpis", "memory_kpis")]
        counts = [Counter(tuple(f"{v:.8g}" if isinstance(v, float) else v for v in row) for row in side.collect()) for side in sides]
        assert (r.only_in_table, r.only_in_memory) == ((counts[0] - counts[1]).total(), (counts[1] - counts[0]).total())


def test_stored_kpis_are_published_and_equal_in_sql(spark, base, tmp_path):
    single = {"repeat_customers": stored_reports.stored_repeat_customers, "monthly_trends": stored_reports.stored_monthly_trends,
              "regional_revenue": stored_reports.stored_regional_revenue, "top_customers": stored_reports.stored_top_customers}
    published = {r.dataset: r.rows for r in reports.publish_stored_kpis(spark, base, f"{tmp_path}/kpis").collect()}
    assert published == {r.kpi: r.rows for r in reports.stored_kpis_in_sql(spark, base).collect()}
    tables = stored_reports.StoredTables.read(spark, base)
    in_sql = reports.sql_kpis(spark, tables.customers, tables.orders, tables.items)
    for name, report in single.items():
        rows = spark.read.parquet(f"{tmp_path}/kpis/{name}")
        assert rows.count() == published[name] > 0
        for other in (report(spark, base), in_sql[name]):
            difference = reports.value_diff(rows, other).first()
            assert (difference.only_in_table, difference.only_in_memory) == (0, 0)
    # Published times are wall times without a zone.
    assert dict(spark.read.parquet(f"{tmp_path}/kpis/top_customers").dtypes)["last_order_date"] == "timestamp_ntz"


def test_table_based_report(spark, base, tmp_path):
    report = reports.table_based_report(spark, base, f"{tmp_path}/job")
    assert {r.kpi: r.rows for r in report.collect()} == {name: spark.read.parquet(f"{tmp_path}/job/kpis/{name}").count() for name in KPIS}
    months = spark.read.parquet(f"{tmp_path}/job/kpis/monthly_trends").agg(F.sum("order_count")).first()[0]
    assert months == reports.replay_all(spark, base).count()


def test_rejected_lines_are_quarantined(spark, base, plain, tmp_path):
    rejects = feed_reports.rejected_lines(spark, base, f"{tmp_path}/quarantine")
    assert rejects.count() == spark.read.parquet(f"{tmp_path}/quarantine").count() == plain[-1] > 0
    with pytest.raises(ValueError, match="failed on"):
        feed_reports.rejected_lines(spark, base, f"{tmp_path}/strict", strict=True)
    assert not (tmp_path / "strict").exists()
