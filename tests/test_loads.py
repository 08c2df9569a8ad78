"""Loads: typed bronze reads, reruns without duplicates, all-or-nothing silver, gold publication."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from goldvein import jobs
from goldvein.plans import loads
from goldvein.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from goldvein.sources.extracts import extract_paths, read_extract
from goldvein.sources.warehouse import AuditRow, Warehouse
from tests.conftest import data_root

SMALL = "sf0.001"


@pytest.fixture()
def warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="goldvein-wh-"))


def sources():
    return extract_paths(os.path.join(data_root(), SMALL))


def test_bronze_load_keeps_every_row_and_reruns_replace(spark, warehouse):
    first = {r.table_name: r.row_count for r in loads.load_bronze(spark, sources(), warehouse).collect()}
    assert list(first) == [f"bronze.{t}" for t in SOURCE_TABLES]
    for name in SOURCE_TABLES:
        raw = spark.read.parquet(sources()[name])
        assert first[f"bronze.{name}"] == raw.count()
    loads.load_bronze(spark, sources(), warehouse)
    bronze = loads.read_bronze(spark, warehouse)
    assert {f"bronze.{n}": df.count() for n, df in bronze.items()} == first
    # Bronze keeps rows unchanged: same multiset as the extract.
    raw_sales = spark.read.parquet(sources()["crm_sales_details"])
    assert bronze["crm_sales_details"].exceptAll(raw_sales).count() == 0
    assert raw_sales.exceptAll(bronze["crm_sales_details"]).count() == 0
    assert spark.table("bronze.crm_sales_details").count() == raw_sales.count()


def test_bronze_stops_at_first_bad_source(spark, warehouse, scratch_dir):
    bad = dict(sources())
    broken = os.path.join(tempfile.mkdtemp(dir=scratch_dir), "crm_sales_details.csv")
    with open(broken, "w", encoding="utf-8") as handle:
        # Made up for the test: a sales extract whose customer id is not a number.
        handle.write("sls_ord_num,sls_prd_key,sls_cust_id,a,b,c,d,e,f\nSO1,P1,not-a-number,1,1,1,1,1,1\n")
    bad["crm_sales_details"] = broken
    with pytest.raises(loads.LoadFailed) as failure:
        loads.load_bronze(spark, bad, warehouse, fmt=None)
    result = {r.table_name: r.status for r in failure.value.result.collect()}
    assert result == {"bronze.crm_cust_info": "success", "bronze.crm_prd_info": "success",
                      "bronze.crm_sales_details": "failed"}
    audit = loads.load_audit(spark, warehouse).where(F.col("status") == "failed").collect()
    assert any(r.table_name == "bronze.crm_sales_details" and r.error_message for r in audit)
    assert set(warehouse.current_bronze()) == {"crm_cust_info", "crm_prd_info"}


def test_csv_extract_binds_by_position(spark, scratch_dir):
    path = os.path.join(tempfile.mkdtemp(dir=scratch_dir), "PX_CAT_G1V2.csv")
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write('ID,CAT,SUBCAT,MAINTENANCE\r\nAC_BR,Accessories, "Bike Racks",Yes\r\nAC_BC,"",,No')
    from goldvein.schemas import ERP_PX_CAT_G1V2

    rows = read_extract(spark, path, ERP_PX_CAT_G1V2).collect()
    assert [tuple(r) for r in rows] == [("AC_BR", "Accessories", ' "Bike Racks"', "Yes"), ("AC_BC", None, None, "No")]


def silver_by_name(spark):
    """Load stamps and rows of each silver table, read by its name."""
    return {
        name: spark.table(f"silver.{name}").agg(F.max("dwh_create_date"), F.count("*")).first() for name in SOURCE_TABLES
    }


def test_silver_is_all_or_nothing_and_reruns_are_stable(spark, warehouse, monkeypatch):
    loads.load_bronze(spark, sources(), warehouse)
    stamp = dt.datetime(2026, 1, 1, 6, 0, 0)
    first = {r.table_name: r.row_count for r in loads.load_silver(spark, warehouse, loaded_at=stamp).collect()}
    batch, _ = warehouse.current_silver()
    before = loads.read_silver(spark, warehouse)
    snapshot = {n: df.drop("dwh_create_date") for n, df in before.items()}

    by_name = silver_by_name(spark)
    assert {stamp for stamp, _ in by_name.values()} == {stamp}
    assert {f"silver.{name}": rows for name, (_, rows) in by_name.items()} == first

    write, seen = loads.full_refresh, []

    def failing_write(wh, layer, table, *rest):
        seen.append(silver_by_name(spark))
        if table == "erp_px_cat_g1v2":
            raise OSError("disk full")
        return write(wh, layer, table, *rest)

    with monkeypatch.context() as patch, pytest.raises(loads.LoadFailed):
        patch.setattr(loads, "full_refresh", failing_write)
        loads.load_silver(spark, warehouse, loaded_at=dt.datetime(2026, 1, 2))
    assert len(seen) == 6 and all(tables == by_name for tables in [*seen, silver_by_name(spark)])
    assert warehouse.current_silver()[0] == batch
    after_failure = loads.read_silver(spark, warehouse)
    for name, df in after_failure.items():
        assert df.select(F.max("dwh_create_date")).first()[0] == stamp, name

    second = {r.table_name: r.row_count for r in loads.load_silver(spark, warehouse).collect()}
    assert second == first
    rerun = loads.read_silver(spark, warehouse)
    for name, df in rerun.items():
        assert df.drop("dwh_create_date").exceptAll(snapshot[name]).count() == 0, name
        assert snapshot[name].exceptAll(df.drop("dwh_create_date")).count() == 0, name
    assert first["silver.crm_cust_info"] < spark.read.parquet(sources()["crm_cust_info"]).count()


def test_jobs_and_loads_take_a_folder_of_csv_files(spark, scratch_dir):
    folder = tempfile.mkdtemp(dir=scratch_dir)
    as_is = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    for name, path in sources().items():
        spark.read.parquet(path).write.options(**as_is).csv(f"{folder}/{name}.csv")
    parquet = os.path.join(data_root(), SMALL)
    assert jobs.revenue_by_category(spark, folder).collect() == jobs.revenue_by_category(spark, parquet).collect()
    loaded = {r.table_name: r.row_count for r in jobs.load_bronze(spark, folder).collect()}
    assert loaded == {f"bronze.{name}": spark.read.parquet(path).count() for name, path in sources().items()}


def test_publish_gold_and_refresh(spark, warehouse):
    out = loads.refresh_warehouse(spark, sources(), warehouse, materialize=True).collect()
    stages = [r.stage for r in out]
    assert stages == ["bronze"] * 6 + ["silver"] * 6 + ["silver_checks"] * 11 + ["gold"] * 5 + ["gold_checks"] * 4
    counts = {(r.stage, r.name): r.row_count for r in out}
    assert counts[("gold", "gold.fact_sales")] == counts[("silver", "silver.crm_sales_details")]
    assert counts[("gold_checks", "check_dim_customer_key")] == 0
    checks = spark.createDataFrame([(n, c) for (stage, n), c in counts.items() if stage == "silver_checks"], "check_name string, violation_count long")
    alone = jobs.silver_quality_checks(spark, os.path.join(data_root(), SMALL))
    assert {tuple(r) for r in checks.collect()} == {tuple(r) for r in alone.collect()}
    assert spark.table("gold.report_customers").count() == counts[("gold", "gold.report_customers")]
    stored = {name: spark.table(f"gold.{name}").collect() for name in loads.GOLD_RELATIONS}
    views = {r.relation_name: r.row_count for r in loads.publish_gold(spark, warehouse, materialize=False).collect()}
    assert views == {k[1]: v for k, v in counts.items() if k[0] == "gold"}
    another = spark.newSession()
    for name, rows in stored.items():
        evaluated = another.table(f"gold.{name}")
        assert evaluated.columns == list(rows[0].asDict()), name
        assert sorted(map(repr, evaluated.collect())) == sorted(map(repr, rows)), name
    recorded = {r["layer"] for r in warehouse.audit().select("layer").distinct().collect()}
    assert recorded == {"bronze", "silver", "silver_checks", "gold", "gold_checks"}
    audit = loads.load_audit(spark, warehouse, loads.latest_batches(spark, warehouse)).collect()
    assert len(audit) == 14 and {r.status for r in audit} == {"success"}


def test_registered_jobs_are_rerun_safe(spark):
    folder = os.path.join(data_root(), SMALL)
    first = jobs.stream_sales_ingest(spark, folder).drop("dwh_create_date")
    again = jobs.stream_sales_ingest(spark, folder).drop("dwh_create_date")
    assert first.count() == spark.read.parquet(sources()["crm_sales_details"]).count()
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
    preview = jobs.bronze_preview(spark, folder)
    raw = spark.read.parquet(sources()["crm_sales_details"])
    assert preview.count() == 20 and preview.exceptAll(raw).count() == 0
    extract = [r.cst_id for r in jobs.dashboard_extract(spark, folder).collect()]
    assert extract == sorted(extract)


def test_parallel_audit_appends_lose_no_row(spark, warehouse):
    rows = [AuditRow(f"b{i}", "bronze", None, i, 0.0, "failed", "x" * 10_000) for i in range(24)]
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda r: warehouse.append_audit([r]), rows))
    stored = warehouse.audit().collect()
    assert sorted(r.batch_id for r in stored) == sorted(r.batch_id for r in rows)
    assert {len(r.error_message) for r in stored} == {10_000}


def csv_extracts(spark, folder, customers):
    """Six CSV files of which only that of the customers has lines."""
    paths = extract_paths(folder, "csv")
    for name, schema in SOURCE_SCHEMAS.items():
        with open(paths[name], "w", encoding="utf-8", newline="") as handle:
            handle.write(",".join(schema.names) + "\n" + (customers if name == "crm_cust_info" else ""))
    return paths


def test_csv_text_arrives_unchanged(spark, warehouse, scratch_dir):
    # Made up for the test: names with padding, quotes, commas and line breaks.
    customers = (
        '1," AW1 ","two\nlines, ""quoted""",Øst\\n,,"",2020-01-02\n'
        '2,aw2 ,"win\r\ndows",  x  ,\'S\',"M",\n2,aw2 ,"win\r\ndows",  x  ,\'S\',"M",\n'
    )
    paths = csv_extracts(spark, tempfile.mkdtemp(dir=scratch_dir), customers)
    loaded = {r.table_name: (r.row_count, r.null_count, r.status) for r in loads.load_csv_extracts(spark, paths, warehouse).collect()}
    assert loaded == {f"bronze.{t}": (0, 0, "success") for t in SOURCE_TABLES} | {"bronze.crm_cust_info": (3, 4, "success")}
    rows = sorted(tuple(r) for r in loads.read_bronze(spark, warehouse)["crm_cust_info"].collect())
    second = (2, "aw2 ", "win\r\ndows", "  x  ", "'S'", "M", None)
    assert rows == [(1, " AW1 ", 'two\nlines, "quoted"', "Øst\\n", None, None, dt.date(2020, 1, 2)), second, second]


@pytest.mark.parametrize("line", ["1,a,b,c,d,e", "1,a,b,c,d,e,2020-01-01,x", "x,a,b,c,d,e,", "1,a,b,c,d,e,2020-13-01", "1"])
def test_a_malformed_csv_row_stops_its_table(spark, warehouse, scratch_dir, line):
    paths = csv_extracts(spark, tempfile.mkdtemp(dir=scratch_dir), f"1,a,b,c,d,e,\n{line}\n")
    with pytest.raises(loads.LoadFailed):
        loads.load_csv_extracts(spark, paths, warehouse)
    failed = loads.load_audit(spark, warehouse).where("status = 'failed' AND table_name IS NOT NULL").collect()
    assert [r.table_name for r in failed] == ["bronze.crm_cust_info"] and failed[0].error_message
    assert warehouse.current_bronze() == {}


def test_gold_switches_in_one_step(spark, warehouse, monkeypatch):
    loads.load_bronze(spark, sources(), warehouse)
    loads.load_silver(spark, warehouse)
    loads.publish_gold(spark, warehouse)
    by_name = lambda: {name: spark.table(f"gold.{name}").count() for name in loads.GOLD_RELATIONS}
    before, write = by_name(), loads.full_refresh

    def failing_write(wh, layer, table, df, *rest):
        assert by_name() == before
        if table == "report_products":
            raise OSError("disk full")
        return write(wh, layer, table, df.limit(1), *rest)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(loads, "full_refresh", failing_write)
        loads.publish_gold(spark, warehouse)
    assert by_name() == before and all(before.values())
