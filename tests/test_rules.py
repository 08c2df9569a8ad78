"""Cleansing and modelling rules on small hand-built inputs, including odd rows."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from goldvein.functions import (
    percent_of,
    blank_to_null,
    decode_codes,
    month_boundaries,
    normalize_country,
    parse_int_date,
    repair_price,
    repair_sales,
    split_product_key,
    strip_prefix,
)
from goldvein.functions.text import MARITAL_STATUS_CODES
from goldvein.plans import analytics, gold, reports, silver
from goldvein.schemas import CRM_CUST_INFO, CRM_PRD_INFO, CRM_SALES_DETAILS

D = dt.date


def sales_rows(spark, triples):
    rows = [("SO1", "P1", 1, 20200101, 20200105, 20200110, s, q, p) for s, q, p in triples]
    return spark.createDataFrame(rows, CRM_SALES_DETAILS)


# Cases: (sales, quantity, price) -> (sales, price) after repair.
REPAIR_CASES = [
    ((20, 2, 10), (20, 10)),
    ((None, 2, 10), (20, 10)),
    ((-20, 2, 10), (20, 10)),
    ((25, 2, 10), (20, 10)),
    ((20, 2, None), (20, 10)),
    ((30, 2, -10), (30, 15)),
    ((None, 2, -10), (None, None)),
    ((10, 3, None), (10, 3)),
    ((1, 2, None), (1, 0)),
    ((20, 0, 10), (20, 10)),
    ((20, 0, None), (20, None)),
    ((0, 0, 10), (None, 10)),
]


def test_sales_repair_cases(spark):
    out = silver.silver_sales(sales_rows(spark, [c[0] for c in REPAIR_CASES])).collect()
    assert [(r.sls_sales, r.sls_price) for r in out] == [c[1] for c in REPAIR_CASES]


def exact_repair(sales, qty, price):
    """The repair rule with exact rational arithmetic, as the rule is stated."""
    if price is not None and price > 0:
        p = Fraction(price)
    elif sales is not None and qty is not None and sales > 0 and qty > 0:
        p = Fraction(sales, qty)
    else:
        p = None
    if qty is not None and qty > 0 and p is not None and p > 0 and (
        sales is None or sales <= 0 or abs(sales - qty * p) > Fraction(1, 100)
    ):
        new_sales = qty * p
    elif sales is not None and sales > 0:
        new_sales = Fraction(sales)
    else:
        new_sales = None

    def trunc(x):
        if x is None:
            return None
        v = int(x)  # int() of a Fraction truncates toward zero
        return v if -(2**31) <= v < 2**31 else None

    return trunc(new_sales), trunc(p)


small_int = st.one_of(st.none(), st.integers(-50, 5000))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(small_int, st.one_of(st.none(), st.integers(-5, 40)), small_int), min_size=1, max_size=40))
def test_sales_repair_matches_exact_arithmetic(spark, triples):
    out = sales_rows(spark, triples).select(
        repair_sales("sls_sales", "sls_quantity", "sls_price").alias("s"),
        repair_price("sls_sales", "sls_quantity", "sls_price").alias("p"),
    ).collect()
    assert [(r.s, r.p) for r in out] == [exact_repair(*t) for t in triples]


def expected_date(value):
    if value is None or not (10000000 <= value <= 99999999):
        return None
    try:
        return dt.datetime.strptime(str(value), "%Y%m%d").date()
    except ValueError:
        return None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(
    st.none(),
    st.integers(-99999999, 999999999),
    st.dates(D(1000, 1, 1), D(9999, 12, 31)).map(lambda d: int(d.strftime("%Y%m%d"))),
    st.sampled_from([0, 2013123, 20230230, 99999999, 20240229, 20230229, 10000101, -2023010]),
), min_size=1, max_size=50))
def test_integer_dates_match_calendar(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d int")
    out = [r.x for r in df.select(parse_int_date("d").alias("x")).collect()]
    assert out == [expected_date(v) for v in values]


def test_text_rules(spark):
    df = spark.createDataFrame(
        [(" m ", "de", "AB-CD-X-1", "nasAW1"), ("single", " USA", "AB-CD", "AWNAS1"),
         ("X", " ", None, "NAS"), (None, "France", "", "  ")],
        "marital string, country string, key string, cid string",
    )
    cat, number = split_product_key("key")
    out = df.select(
        decode_codes("marital", MARITAL_STATUS_CODES).alias("m"),
        normalize_country("country").alias("c"),
        cat.alias("cat"), number.alias("num"),
        strip_prefix(blank_to_null("cid"), "NAS").alias("cid"),
    ).collect()
    assert [tuple(r) for r in out] == [
        ("Married", "Germany", "AB_CD", "X-1", "AW1"),
        ("Single", "United States", "AB_CD", "AB-CD", "AWNAS1"),
        ("n/a", "n/a", None, None, ""),
        ("n/a", "France", "", "", None),
    ]


def test_month_boundaries(spark):
    df = spark.createDataFrame([(D(2020, 1, 31), D(2020, 2, 1)), (D(2019, 12, 31), D(2021, 1, 1))], "a date, b date")
    assert [r.m for r in df.select(month_boundaries("a", F.col("b")).alias("m")).collect()] == [1, 13]


def test_customer_dedup_keeps_latest_then_most_complete(spark):
    rows = [
        # Newer sparse record beats an older complete one; its gaps stay unfilled.
        (1, "AW1", None, "Old", "M", "F", D(2021, 1, 1)),
        (1, "AW1", "Ann", "Old", "M", "F", D(2020, 1, 1)),
        # Same date: the higher score wins.
        (2, "AW2", "Bo", "B", "S", None, D(2020, 5, 5)),
        (2, "AW2", "Bo", "B", "S", "M", D(2020, 5, 5)),
        # A dated record beats an undated one.
        (3, "AW3", "Cy", "C", None, None, None),
        (3, "AW3", "Cy", "C", None, None, D(2019, 1, 1)),
        # NULL id is dropped; an exact repeat collapses.
        (None, "AW4", "Di", "D", "M", "F", D(2020, 1, 1)),
        (5, " AW5 ", " Ed ", "E", " m ", "female", D(2020, 1, 1)),
        (5, " AW5 ", " Ed ", "E", " m ", "female", D(2020, 1, 1)),
    ]
    out = {r.cst_id: r for r in silver.silver_customers(spark.createDataFrame(rows, CRM_CUST_INFO)).collect()}
    assert sorted(out) == [1, 2, 3, 5]
    assert out[1].cst_firstname is None and out[1].cst_create_date == D(2021, 1, 1)
    assert out[2].cst_gndr == "Male"
    assert out[3].cst_create_date == D(2019, 1, 1)
    assert (out[5].cst_key, out[5].cst_firstname, out[5].cst_marital_status, out[5].cst_gndr) == (
        "AW5", "Ed", "Married", "Female")


def product_rows(spark, rows):
    return spark.createDataFrame(rows, CRM_PRD_INFO)


def test_product_validity_and_current_version(spark):
    ts = dt.datetime
    rows = [
        (1, "AA-AA-X1", "Old", 10, "R ", ts(2011, 7, 1), ts(2007, 12, 28)),
        (2, "BB-BB-X1", "New", None, "m", ts(2012, 7, 1), None),
        (3, "CC-CC-Y1 ", "Solo", -5, None, ts(2013, 7, 1), None),
    ]
    prods = silver.silver_products(product_rows(spark, rows))
    by_id = {r.prd_id: r for r in prods.collect()}
    # Keys AA-AA-X1 and BB-BB-X1 are different source keys: each is its own latest version.
    assert by_id[1].prd_end_dt is None and by_id[2].prd_end_dt is None
    assert (by_id[2].prd_cost, by_id[2].prd_line, by_id[1].prd_line) == (0, "Mountain", "Road")
    cats = spark.createDataFrame([("AA_AA", "A", "a", "Yes"), ("BB_BB", "B", "b", "No")], "id string, cat string, subcat string, maintenance string")
    dim = gold.dim_products(spark, prods, silver.silver_categories(cats))
    rows_by_number = {r.product_number: r for r in dim.collect()}
    # Product number X1 appears under two categories; the later version wins.
    assert rows_by_number["X1"].product_key == 2 and rows_by_number["X1"].category == "B"
    assert rows_by_number["Y1"].category == "n/a"
    assert rows_by_number["UNKNOWN"].product_key == -1


def test_versions_of_one_key_chain_end_dates(spark):
    ts = dt.datetime
    rows = [(1, "AA-AA-X1", "v1", 1, "R", ts(2011, 7, 1), None), (2, "aa-aa-x1 ", "v2", 1, "R", ts(2012, 7, 1), None)]
    out = {r.prd_id: r.prd_end_dt for r in silver.silver_products(product_rows(spark, rows)).collect()}
    assert out == {1: D(2012, 6, 30), 2: None}


def test_customer_dimension_and_fact_keys(spark):
    cust = silver.silver_customers(spark.createDataFrame(
        [(1, "AW1", "A", "B", "M", "n/a", D(2020, 1, 1)), (2, "AW2", None, None, "S", "F", D(2020, 1, 1))],
        CRM_CUST_INFO))
    demo = silver.silver_demographics(spark.createDataFrame(
        [("NASaw1", D(1990, 1, 1), "Female"), ("AW1", D(1991, 1, 1), None), ("AW2", D(2030, 1, 1), "Male")],
        "cid string, bdate date, gen string"))
    loc = silver.silver_locations(spark.createDataFrame([("AW-1", "de"), ("AW-1", None)], "cid string, cntry string"))
    dim = {r.customer_key: r for r in gold.dim_customers(spark, cust, demo, loc).collect()}
    assert dim[1].gender == "Female" and dim[1].birthdate == D(1991, 1, 1) and dim[1].country == "Germany"
    assert dim[2].customer_name is None and dim[2].gender == "Female" and dim[2].birthdate is None
    assert dim[-1].customer_name == "Unknown Customer"
    prods = gold.dim_products(spark, silver.silver_products(product_rows(spark, [
        (7, "AA-AA-P1", "Thing", 5, "R", dt.datetime(2020, 1, 1), None)])), silver.silver_categories(
        spark.createDataFrame([], "id string, cat string, subcat string, maintenance string")))
    sales = silver.silver_sales(spark.createDataFrame([
        ("SO1", "p1 ", 1, 20200101, 20200102, 20200103, 10, 1, 10),
        ("SO2", "P-NONE", None, 20200101, 20200102, 20200103, 10, 1, 10),
        ("SO2", None, -5, 0, 20200102, 20200103, 10, 1, 10),
    ], CRM_SALES_DETAILS))
    fact = gold.fact_sales(sales, prods, gold.dim_customers(spark, cust, demo, loc)).collect()
    assert sorted((r.order_number, r.product_key, r.customer_key) for r in fact) == [
        ("SO1", 7, 1), ("SO2", -1, -1), ("SO2", -1, -1)]


def fact_rows(spark, rows):
    return spark.createDataFrame(
        rows,
        "order_number string, product_key bigint, customer_key bigint, order_date date, shipping_date date, "
        "due_date date, sales_amount int, quantity int, price int",
    )


def test_cumulative_and_performance_examples(spark):
    fact = fact_rows(spark, [
        ("O1", 1, 1, D(2020, 3, 1), None, None, 10, 1, 10),
        ("O2", 1, 1, D(2020, 5, 1), None, None, 11, 1, 11),
        ("O3", 1, 1, D(2021, 5, 1), None, None, 15, 1, 15),
        ("O4", 1, 1, None, None, None, 99, 1, 99),
    ])
    cum = [(r.total_sales, r.running_total_sales, r.moving_average_price)
           for r in analytics.cumulative_sales(fact).collect()]
    assert cum == [(21, 21, 10), (15, 36, 12)]
    perf_fact = fact_rows(spark, [("O1", 1, 1, D(2020, 3, 1), None, None, 10, 1, 10),
                                  ("O2", 1, 1, D(2022, 3, 1), None, None, 11, 1, 11)])
    products = spark.createDataFrame([(1, "Bike")], "product_key bigint, product_name string")
    perf = analytics.product_performance(perf_fact, products).collect()
    assert [(r.order_year, r.avg_sales, r.avg_change, r.py_sales, r.py_change) for r in perf] == [
        (2020, 10, "Avg", None, "No Change"), (2022, 10, "Above Avg", 10, "Increase")]


def test_ranked_products_keeps_ties(spark):
    revenues = [9, 8, 7, 6, 5, 5, 4]
    fact = fact_rows(spark, [(f"O{i}", i, 1, D(2020, 1, 1), None, None, v, 1, v) for i, v in enumerate(revenues)])
    products = spark.createDataFrame([(i, f"P{i}") for i in range(len(revenues))], "product_key bigint, product_name string")
    assert analytics.ranked_products(fact, products).count() == 6
    assert [r.total_revenue for r in analytics.top_products(fact, products).collect()] == [9, 8, 7, 6, 5]


def test_segment_and_band_edges(spark):
    bands = spark.createDataFrame([(c,) for c in (99, 100, 500, 1000, 1001, None, -3)], "cost int")
    out = [r.b for r in bands.select(analytics.cost_band(F.col("cost")).alias("b")).collect()]
    assert out == ["Below 100", "100-500", "100-500", "500-1000", "Above 1000", "Above 1000", "Below 100"]
    seg = spark.createDataFrame([(12, 5001), (12, 5000), (11, 9999), (12, None)], "l int, s long")
    got = [r.x for r in seg.select(analytics.value_segment(F.col("l"), F.col("s")).alias("x")).collect()]
    assert got == ["VIP", "Regular", "New", "New"]


def test_report_ages_and_product_segments(spark):
    customers = spark.createDataFrame(
        [(1, "AW1", "A", None, D(2006, 12, 31)), (2, "AW2", None, "B", None)],
        "customer_key bigint, customer_number string, first_name string, last_name string, birthdate date")
    fact = fact_rows(spark, [("O1", 1, 1, D(2020, 1, 1), None, None, 50001, 1, 50001),
                             ("O2", 2, 2, D(2020, 1, 1), None, None, 50000, 0, 10)])
    rep = {r.customer_key: r for r in reports.report_customers(fact, customers).collect()}
    assert (rep[1].age, rep[1].age_group, rep[1].customer_name) == (20, "20-29", "A ")
    assert (rep[2].age, rep[2].age_group, rep[2].customer_name) == (None, "50 and above", " B")
    products = spark.createDataFrame([(1, "X", "c", "s", 1), (2, "Y", "c", "s", 1)],
                                     "product_key bigint, product_name string, category string, subcategory string, cost int")
    prod = {r.product_key: r for r in reports.report_products(fact, products).collect()}
    assert prod[1].product_segment == "High-Performer" and prod[2].product_segment == "Mid-Range"
    assert prod[2].avg_selling_price is None and prod[1].avg_selling_price == 50001.0


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(
    st.sampled_from(["A", "B", "C"]),
    st.one_of(st.none(), st.dates(D(2020, 1, 1), D(2020, 1, 6))),
    st.one_of(st.none(), st.integers(1, 4)),
    st.sampled_from(["x", "y", None]),
), min_size=1, max_size=30))
def test_validity_matches_a_lead_window(spark, rows):
    from pyspark.sql import Window

    from goldvein.operators.validity import derive_validity

    df = spark.createDataFrame(rows, "grp string, start date, id int, name string")
    got = derive_validity(df, "grp", "start", ["id", "name"], "end")
    window = Window.partitionBy("grp").orderBy(
        F.col("start").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("name").asc_nulls_first())
    expected = df.withColumn("end", F.date_sub(F.lead("start").over(window), 1))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


@pytest.mark.parametrize(
    ("part", "whole", "percent"),
    [(5001, 10001, 50.00), (1, 8, 12.5), (1, 800, 0.13), (-1, 800, -0.13), (1, 3, 33.33), (5, 0, None), (None, 5, None)],
)
def test_percentages_are_rounded_once(spark, part, whole, percent):
    row = spark.createDataFrame([(part, whole)], "part long, whole long").select(percent_of("part", "whole")).first()
    assert row[0] == percent
