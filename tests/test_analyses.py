"""Label variants, forecasts, promotions and baskets against brute force or planted effects."""

import decimal
import random
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from saleslens import jobs
from saleslens.operators import baskets, labels, promotions

from .conftest import data_dir


def skeleton(value):
    decomposed = unicodedata.normalize("NFD", value).lower()
    return re.sub(r"[\W_]", "", "".join(c for c in decomposed if not unicodedata.category(c).startswith("M")))


def test_label_variants_brute_force(spark):
    rows = jobs.dedup_lines(spark, data_dir("odd")).select(*labels.LABEL_COLUMNS).collect()
    want = set()
    for i, column in enumerate(labels.LABEL_COLUMNS):
        spellings = defaultdict(Counter)
        for value, n in Counter(r[i] for r in rows if r[i] is not None).items():
            spellings[skeleton(value)][value] = n
        for key, own in spellings.items():
            if key and len(own) > 1:
                best = min(own, key=lambda v: (-own[v], v.encode()))
                want |= {(column, v, n, best) for v, n in own.items()}
    got = [tuple(r) for r in jobs.label_variants(spark, data_dir("odd")).collect()]
    assert set(got) == want and len(got) == len(want) > 50


def test_proposals_leave_nothing_to_find(spark):
    # made-up labels, composed and decomposed accents among them
    values = ["Île-de-France", "Île de france", "ile-de-france ", "--", "  ", None, "X1", "x-1", "X 1", "alone"]
    lines = spark.createDataFrame([(v,) for v in values + ["Île-de-France"]], "Region string")
    found = {r.value: r.proposed for r in labels.label_variants(lines, ["Region"]).collect()}
    assert set(found.values()) == {"Île-de-France", "X 1"} and len(found) == 6
    merged = spark.createDataFrame([(found.get(v, v),) for v in values], "Region string")
    assert labels.label_variants(merged, ["Region"]).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_repeating_last_year(spark, folder):
    rows = jobs.revenue_forecast(spark, data_dir(folder)).collect()
    revenue = defaultdict(float)
    for r in jobs.lines(spark, data_dir(folder)).groupBy("Product_Category", "Year_Month").agg(
            F.sum("Sales_Amount").alias("s")).collect():
        revenue[r.Product_Category, r.Year_Month] = float(r.s)
    error = naive = 0.0
    for r in rows:
        assert r.forecast is not None
        if r.revenue is not None:
            assert r.revenue == pytest.approx(revenue[r.Product_Category, r.Year_Month])
            error += abs(r.revenue - r.forecast)
            naive += abs(r.revenue - revenue[r.Product_Category, f"{int(r.Year_Month[:4]) - 1}{r.Year_Month[4:]}"])
    assert len(rows) == 24 * len({r.Product_Category for r in rows}) == 2 * sum(r.revenue is not None for r in rows)
    assert error < naive


def test_planted_uplift_is_found(spark):
    """Made-up sales: one campaign adds 20% to its lines, another changes nothing."""
    rng = random.Random(1)
    rows = []
    for i in range(30_000):
        product = rng.randrange(20)
        code = rng.choice([None, None, "UP", " up", "SAME"])
        sale = (50 + 10 * product) * rng.uniform(0.8, 1.2) * (1.2 if code in ("UP", " up") else 1)
        rows.append((f"P{product}", "Online", "c", code, decimal.Decimal(f"{sale:.2f}"), decimal.Decimal(f"{sale / 4:.2f}"),
                     decimal.Decimal(f"{sale + 5:.2f}"), 1))
    lines = spark.createDataFrame(rows, "Product_ID string, Sales_Channel string, Product_Category string, "
                                        "Promotion_Code string, Sales_Amount decimal(18,2), Profit decimal(18,2), "
                                        "Unit_Price decimal(18,2), Quantity int")
    up, same = promotions.promotion_attribution(lines).orderBy(F.desc("Promotion_Code")).collect()
    assert (up.Promotion_Code, same.Promotion_Code) == ("UP", "SAME")
    assert up.extra_revenue / up.expected_revenue == pytest.approx(0.2, abs=0.02)
    assert up.extra_revenue > 10 * up.extra_revenue_error and abs(same.extra_revenue) < 3 * same.extra_revenue_error
    assert up.discounts == pytest.approx(5 * up.lines) and up.return_on_discounts > 0
    assert promotions.promotion_attribution(lines.limit(0)).count() == 0
    assert promotions.promotion_attribution(lines.where("Promotion_Code = 'UP'")).first().extra_revenue is None


def test_one_very_large_order(spark):
    rows = [("big", f"P{i:04d}") for i in range(700)] * 2 + [("small", "P0001"), ("small", "P0002"), ("one", "P0001"),
                                                          ("one", None), (None, "P0001")]
    pairs = baskets.products_bought_together(spark.createDataFrame(rows, "Order_ID string, Product_ID string"))
    assert pairs.count() == 700 * 699 // 2
    pair = pairs.where("product_a = 'P0001' and product_b = 'P0002'").first()
    assert tuple(pair)[2:] == (3, 2, 2, 2 * 3 / (3 * 2))
