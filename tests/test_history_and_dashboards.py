"""Product history, margins, recommendations, dashboards and reconciliation on hand-made rows and against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import os
import statistics
from collections import defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from goldvein import jobs
from goldvein.plans import analytics, dashboards, history, reconciliation, reports
from tests.conftest import data_root

D = dt.date
SILVER_PRODUCTS = "prd_id long, cat_id string, prd_key string, prd_nm string, prd_cost int, prd_line string, prd_start_dt date, prd_end_dt date"
SILVER_SALES = (
    "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, sls_ship_dt date, sls_due_dt date, "
    "sls_sales int, sls_quantity int, sls_price int"
)
FACT = (
    "order_number string, product_key long, customer_key long, order_date date, shipping_date date, due_date date, "
    "sales_amount int, quantity int, price int"
)
PRODUCTS = "product_key long, product_number string, product_name string, category string"
CUSTOMERS = "customer_key long, customer_id long, country string"


def lines(spark, *rows):
    """Fact lines from (order, product, customer, date, sales, quantity)."""
    return spark.createDataFrame([(o, p, c, d, None, None, s, q, None) for o, p, c, d, s, q in rows], FACT)


@pytest.fixture(scope="module")
def versions(spark):
    rows = [
        (1, "A_B", "X1", "old", 10, "Road", D(2020, 1, 1), None),
        (1, "A_B", "X1", "old", 10, "Road", D(2020, 1, 1), None),  # repeated row
        (2, "A_B", "x1 ", "replaced at once", 20, "Road", D(2021, 1, 1), None),
        (3, "C_D", "X1", "moved", 30, "Road", D(2021, 1, 1), None),
        (None, "C_D", "X1", "no id", 40, "Road", D(2022, 1, 1), None),
        (5, "C_D", "X1", "current", 0, "Road", D(2023, 1, 1), None),
        (6, "A_B", "X2", "always", 7, "Road", None, None),
        (7, "A_B", None, "no number", 9, "Road", None, None),
        (8, "A_B", "", "empty number", 9, "Road", None, None),
    ]
    categories = spark.createDataFrame([("a_b", "Tents", "n/a", "Yes")], "id string, cat string, subcat string, maintenance string")
    return history.product_version_history(spark, spark.createDataFrame(rows, SILVER_PRODUCTS), categories)


def test_versions_of_a_number_follow_each_other(versions):
    rows = {r.product_key: r for r in versions.collect()}
    assert sorted(rows) == [-1, 1, 2, 3, 5, 6, 7, 8] and versions.count() == 8
    dates = {k: (r.start_date, r.end_date, r.is_current) for k, r in rows.items()}
    assert dates == {
        -1: (None, None, True),
        1: (D(2020, 1, 1), D(2020, 12, 31), False),
        2: (D(2021, 1, 1), D(2020, 12, 31), False),
        3: (D(2021, 1, 1), D(2021, 12, 31), False),
        5: (D(2023, 1, 1), None, True),
        6: (D(1900, 1, 1), None, True),
        7: (D(1900, 1, 1), None, True),
        8: (D(1900, 1, 1), None, True),
    }
    assert (rows[1].category, rows[3].category, rows[1].maintenance) == ("Tents", "n/a", "Yes")


def test_no_two_versions_are_valid_on_one_day(spark):
    found = jobs.product_version_history(spark, os.path.join(data_root(), "odd")).where("product_key <> -1").collect()
    valid = defaultdict(list)
    for r in found:
        end = r.end_date or D.max
        if r.start_date <= end:
            valid[(r.product_number or "").upper().rstrip(" "), r.product_number is None].append((r.start_date, end))
    for spans in valid.values():
        spans.sort()
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
    assert len(found) > len(valid)


def test_margin_uses_the_cost_of_the_order_date(spark, versions):
    rows = [
        ("1", "X1", 1, D(2020, 6, 1), 100, 2),  # cost 10
        ("1", "x1 ", 1, D(2021, 6, 1), 100, 2),  # cost 30
        ("2", "X1", 1, D(2021, 1, 1), None, 2),  # unknown amount
        ("2", "X1", 1, D(2022, 6, 1), 50, 1),  # the version has no id
        ("3", "X1", 1, D(2023, 6, 1), 50, 1),  # cost 0
        ("4", "X9", 1, D(2020, 1, 1), 5, 1),  # unknown product
        ("5", None, 1, D(2020, 1, 1), 6, 1),
        ("6", "X1", 1, None, 1000, 1),  # no date
    ]
    sales = spark.createDataFrame([(o, p, c, d, None, None, s, q, None) for o, p, c, d, s, q in rows], SILVER_SALES)
    products = spark.createDataFrame([(5, "X1", "current", "Tents"), (-1, "UNKNOWN", "Unknown", "n/a")], PRODUCTS)
    found = {(r.category, r.order_year): tuple(r)[2:] for r in history.category_margin(sales, products, versions).collect()}
    assert found == {
        ("Tents", 2020): (100, 100, 20, 80, 80.0),
        ("Tents", 2021): (100, 100, 60, 40, 40.0),
        ("Tents", 2022): (50, 0, 0, 0, None),
        ("Tents", 2023): (50, 0, 0, 0, None),
        ("n/a", 2020): (11, 0, 0, 0, None),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_margins_cover_all_sales(spark, folder):
    path = os.path.join(data_root(), folder)
    totals = lambda df: {(r.category, r.order_year): r.total_sales for r in df.collect()}
    assert totals(jobs.category_margin(spark, path)) == totals(jobs.category_year_over_year(spark, path))


def plain_recommendations(rows, n, min_orders):
    """Recommendations by loops over orders and customers."""
    baskets, owned = defaultdict(set), defaultdict(set)
    for order, item, customer, *_ in rows:
        if item != -1 and order is not None:
            baskets[order].add(item)
        if item != -1 and customer != -1:
            owned[customer].add(item)
    orders, together = defaultdict(int), defaultdict(int)
    for items in baskets.values():
        for a in items:
            orders[a] += 1
        for pair in combinations(sorted(items), 2):
            together[pair] += 1
    links = {p: k / math.sqrt(orders[p[0]] * orders[p[1]]) for p, k in together.items() if k >= min_orders}
    found = []
    for customer, items in owned.items():
        scores = defaultdict(float)
        for (a, b), strength in links.items():
            for mine, other in ((a, b), (b, a)):
                if mine in items and other not in items:
                    scores[other] += strength
        best = sorted(scores, key=lambda p: (-round(scores[p], 9), p))[:n]
        found += [(customer, i, p, round(scores[p], 9)) for i, p in enumerate(best, 1)]
    return sorted(found)


def test_every_subtotal_of_the_cube_counts_its_own_lines(spark):
    rows = [
        ("1", 1, 1, D(2020, 1, 1), 10, 1), ("1", 2, 1, D(2020, 1, 1), 20, 2), ("1", 1, 2, D(2021, 1, 1), None, None),
        (None, -1, -1, D(2020, 5, 1), 5, 1), ("2 ", -1, -1, D(2020, 5, 1), 5, 1), ("2", 1, 2, D(2020, 5, 1), 7, 1),
        ("9", 1, 1, None, 1000, 1),
    ]
    country, category = {1: "Peru", 2: "Chile", -1: "n/a"}, {1: "Tents", 2: "Ropes", -1: "n/a"}
    customers = spark.createDataFrame([(k, k, v) for k, v in country.items()], CUSTOMERS)
    products = spark.createDataFrame([(k, "", "", v) for k, v in category.items()], PRODUCTS)
    expected = defaultdict(lambda: ([], [], set(), set()))
    for order, item, customer, day, sales, quantity in rows:
        if day:
            for keep in product([True, False], repeat=3):
                key = tuple(v if k else None for v, k in zip((day.year, country[customer], category[item]), keep))
                own = expected[key]
                own[0].append(sales)
                own[1].append(quantity)
                own[2].update({order} - {None})
                own[3].add(customer)
    total = lambda values: sum(v for v in values if v is not None) if any(v is not None for v in values) else None
    found = {tuple(r)[:3]: tuple(r)[3:] for r in dashboards.sales_cube(lines(spark, *rows), customers, products).collect()}
    assert found == {k: (total(s), total(q), len(o), len(c)) for k, (s, q, o, c) in expected.items()}


def test_country_months_add_up_to_the_months(spark):
    path = os.path.join(data_root(), "odd")
    per_country = jobs.sales_by_country_month(spark, path).groupBy("order_month").agg(F.sum("total_sales"), F.sum("total_customers"))
    months = jobs.sales_by_month_start(spark, path).select("order_date", "total_sales", "total_customers")
    assert {tuple(r) for r in per_country.collect()} == {tuple(r) for r in months.collect()}


def test_the_cube_copies_no_row_for_each_level(spark):
    members = spark.createDataFrame([(1, 1, "Peru")], CUSTOMERS), spark.createDataFrame([(1, "", "", "Tents")], PRODUCTS)
    cube = dashboards.sales_cube(lines(spark, ("1", 1, 1, D(2020, 1, 1), 10, 1)), *members)
    assert "Expand" not in cube._jdf.queryExecution().optimizedPlan().toString()
    assert cube.count() == 8


def test_shipping_times(spark):
    day = lambda n: D(2020, 1, 1) + dt.timedelta(n)
    rows = [(f"o{n}", day(0), day(n)) for n in (3, 4, 5, 9)]
    rows += [("o9", day(2), day(4)), ("open", day(0), None), ("open", day(0), day(2)), ("early", day(5), day(1))]
    rows += [("undated", None, day(1)), (None, day(0), day(1)), ("feb", D(2020, 2, 3), None)]
    fact = spark.createDataFrame([(o, 1, 1, d, s, None, 1, 1, 1) for o, d, s in rows * 2], FACT)
    found = [tuple(r) for r in dashboards.shipping_times(fact).collect()]
    assert found == [(D(2020, 1, 1), 6, 4, 1, 5.25, 4, 9), (D(2020, 2, 1), 1, 0, 0, None, None, None)]


def test_each_conflict_between_sources(spark):
    crm = spark.createDataFrame([
        ("AW1", "Male"), ("aw1 ", "Male"), ("AW2", "n/a"), ("AW3", "Male"), ("AW4", "Female"), ("", "Male"), (None, "Male"),
    ], "cst_key string, cst_gndr string")
    demographics = spark.createDataFrame([
        ("AW1", D(1990, 1, 2), "Female"), ("AW2", D(1990, 1, 2), "Male"), ("AW2", D(1980, 1, 2), "n/a"), ("AW4", None, "Female"),
        ("AW5", None, "n/a"),
    ], "cid string, bdate date, gen string")
    locations = spark.createDataFrame([
        ("AW1", "Peru"), ("AW2", "Peru"), ("AW2 ", "peru"), ("AW3", "n/a"), ("AW3", "Peru"), ("AW5", "Peru"),
    ], "cid string, cntry string")
    found = {tuple(r) for r in reconciliation.source_conflicts(crm, demographics, locations).collect()}
    assert found == {
        ("AW1", "gender_conflict", "Female, Male"), ("AW2", "birthdate_conflict", "1980-01-02, 1990-01-02"),
        ("AW2", "country_conflict", "Peru, peru"), ("AW3", "missing_demographics", None), ("AW4", "missing_location", None),
        ("AW5", "missing_crm", None),
    }


def test_repeated_sales_lines(spark):
    row = ("1", "X", None, D(2020, 1, 1), None, None, 7, 1, 7)
    rows = [row, row, row, ("1 ", *row[1:]), (*row[:6], None, 1, 7), (*row[:6], None, 1, 7)]
    found = {tuple(r) for r in reconciliation.check_repeated_sales_lines(spark.createDataFrame(rows, SILVER_SALES)).collect()}
    assert found == {(*row, 3, 14), (*row[:6], None, 1, 7, 2, None)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconciled_turnover_adds_up(spark, folder):
    path = os.path.join(data_root(), folder)
    found = jobs.sales_reconciliation(spark, path).collect()
    raw = spark.read.parquet(f"{path}/crm_sales_details.parquet").agg(F.count("*"), F.sum("sls_sales")).first()
    metrics = {r.measure_name: r.measure_value for r in jobs.key_metrics(spark, path).collect()}
    assert (sum(r.line_count for r in found), sum(r.raw_sales for r in found)) == tuple(raw)
    assert sum(r.clean_sales for r in found) == metrics["Total Sales"]
    assert len({tuple(r)[:4] for r in found}) == len(found)


def test_repair_outcomes(spark):
    cases = [(None, None, "missing"), (None, 5, "filled"), (5, None, "lost"), (5, 5, "unchanged"), (-30, 30, "corrected")]
    rows = spark.createDataFrame(cases, "raw int, clean int, expected string")
    assert rows.where(reconciliation.repair_outcome(F.col("raw"), F.col("clean")) != F.col("expected")).count() == 0


def test_anomalies_equal_a_plain_version(spark):
    import random

    rng = random.Random(8)
    first = D(2020, 1, 1)
    sales = {(k, i): rng.choice([0, 90, 100, 110, 120, 105, 95]) for k in (1, 2) for i in range(60) if rng.random() < 0.9}
    sales[1, 0], sales[2, 59], sales[1, 40], sales[2, 45] = 100, 100, 5000, None
    products = spark.createDataFrame([(1, "", "", "Tents"), (2, "", "", "Ropes")], PRODUCTS)
    fact = lines(spark, *[("1", k, 1, first + dt.timedelta(i), s, 1) for (k, i), s in sales.items()])
    expected = set()
    for k, name in ((1, "Tents"), (2, "Ropes")):
        values = [sales.get((k, i)) or 0 for i in range(60)]
        for i in range(28, 60):
            middle = statistics.median(values[i - 28 : i])
            spread = statistics.median(abs(v - middle) for v in values[i - 28 : i])
            if spread > 0 and abs(values[i] - middle) > 5 * spread:
                expected.add((name, first + dt.timedelta(i), values[i], middle, spread, (values[i] - middle) / spread))
    found = {tuple(r) for r in reconciliation.sales_anomalies(fact, products).collect()}
    assert found == expected and ("Tents", first + dt.timedelta(40)) in {r[:2] for r in found}


def test_unknown_amounts(spark):
    """A customer without known sales is new, however long the history; a year without known sales counts for the mean."""
    fact = lines(spark, ("1", 1, 1, D(2020, 1, 1), None, 1), ("2", 1, 1, D(2022, 1, 1), None, 1), ("3", 2, 2, D(2020, 1, 1), 10, 1), ("4", 2, 2, D(2021, 1, 1), None, 1))
    customers = spark.createDataFrame([(1, "A", "a", "b", None), (2, "B", "a", "b", None)], "customer_key long, customer_number string, first_name string, last_name string, birthdate date")
    for stored in (True, False):
        report = {r.customer_key: r.customer_segment for r in reports.report_customers(fact, customers, fact_is_stored=stored).collect()}
        assert report == {1: "New", 2: "Regular"}
    products = spark.createDataFrame([(1, "", "x", ""), (2, "", "y", "")], PRODUCTS)
    years = {(r.product_name, r.order_year): r.avg_sales for r in analytics.product_performance(fact, products).collect()}
    assert years == {("x", 2020): None, ("x", 2022): None, ("y", 2020): 5, ("y", 2021): 5}
