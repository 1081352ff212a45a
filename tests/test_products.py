"""Product ids against plain linking, price slopes against a plain fit, promotion intervals against redrawn customers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tillroll.operators import products, promotion
from tillroll.plans import jobs
from tillroll.sources.tables import read_raw_lines

RAW = "InvoiceNo string, StockCode string, Description string, Quantity bigint, InvoiceDate timestamp_ntz, UnitPrice decimal(18,4), CustomerID string, Country string"


def link(described):
    """(code, id, codes, name) by following shared names until nothing changes, for (code, name, lines)."""
    home = {code: code for code, _, _ in described}
    real = [d for d in described if d[1] and d[1] != "unknown product"]
    while True:
        least = {}
        for code, name, _ in real:
            least[name] = min(least.get(name, home[code]), home[code])
        lower = {code: min([home[code], *(least[name] for c, name, _ in real if c == code)]) for code in home}
        if lower == home:
            break
        home = lower
    rows = set()
    for code, product in home.items():
        lines = {}
        for c, name, n in real:
            if home[c] == product:
                lines[name] = lines.get(name, 0) + n
        rows.add((code, product, sum(p == product for p in home.values()), min(lines, key=lambda k: (-lines[k], k)) if lines else None))
    return rows


def test_codes_of_one_product_get_one_id(spark):
    # Made-up clashes: spelling, spacing and composed or combining accents differ; B and D meet over C.
    lines = [
        ("B", "Red  Mug"), ("C", " red mug "), ("C", "Blue Café Cup"), ("D", "BLUE CAFÉ CUP"), ("E", "Unknown Product"),
        ("F", "unknown product"), ("G", None), ("H", ""), ("A", "Tray"), ("a", "tray"), ("a", "Tray"),
    ]
    rows = [(str(i), code, name, 1, None, None, None, None) for i, (code, name) in enumerate(lines)]
    raw = spark.createDataFrame(rows + rows[:4], RAW)
    got = {tuple(r) for r in products.product_identity(raw).collect()}
    assert got == link([(code, products.fold_name(name), 1) for code, name in lines])
    assert ("D", "B", 3, "blue café cup") in got and ("a", "A", 2, "tray") in got and ("E", "E", 1, None) in got
    assert products.product_identity(raw.limit(0)).collect() == []


def test_ids_of_the_stored_lines(spark, data_root):
    raw = read_raw_lines(spark, f"{data_root}/sf0.001")
    counts = {}
    for row in raw.distinct().collect():
        key = row.StockCode, products.fold_name(row.Description)
        counts[key] = counts.get(key, 0) + 1
    assert {tuple(r) for r in products.product_identity(raw).collect()} == link([(*key, n) for key, n in counts.items()])


def test_slopes_match_a_fit_with_one_constant_per_month(spark):
    rng = np.random.default_rng(5)
    rows = [("A", f"2024-{m:02d}", int(q), round(float(p), 2)) for m in range(1, 5) for q, p in zip(rng.integers(1, 90, 12), rng.uniform(1, 9, 12))]
    rows += [("B", "2024-01", 3, 2.0), ("B", "2024-02", 9, 4.0), ("C", "2024-01", 8, 1.0), ("C", "2024-01", 2, 2.0), ("D", None, 1, 1.0)]
    schema = "StockCode string, YearMonth string, Quantity bigint, UnitPrice double"
    slopes = lambda rows: {r.StockCode: r for r in products.price_sensitivity(spark.createDataFrame(rows, schema)).collect()}
    got = slopes(rows)
    months, price, units = zip(*((r[1], np.log(r[3]), np.log(r[2])) for r in rows if r[0] == "A"))
    columns = np.column_stack([price, *(np.array(months) == m for m in sorted(set(months)))]).astype(float)
    fit, rest = np.linalg.lstsq(columns, np.array(units), rcond=None)[:2]
    error = np.sqrt(rest[0] / (48 - 5) * np.linalg.inv(columns.T @ columns)[0, 0])
    assert np.allclose([got["A"].Elasticity, got["A"].StdError], [fit[0], error])
    assert got["B"][1:] == (2, None, None) and abs(got["C"].Elasticity + 2) < 1e-12 and got["C"].StdError is None and "D" not in got
    dearer = slopes([(c, m, q, p * 7 if m == "2024-02" else p) for c, m, q, p in rows])
    assert np.allclose(dearer["A"][2:], got["A"][2:])


def test_promotion_interval_matches_redrawing_customers(spark):
    rng = np.random.default_rng(11)
    rows = [(str(i), float(np.round(rng.lognormal(4, 1.3), 2)), int(rng.integers(1, 6))) for i in range(1400)]
    customers = spark.createDataFrame(rows, "CustomerID string, Revenue double, TotalOrders bigint").withColumn("TotalRevenue", F.col("Revenue").cast("decimal(28,2)"))
    promoted = F.expr("CAST(CustomerID AS INT) % 2 = 1")
    got = {r.Kpi: r for r in promotion.promotion_test(customers, promoted).collect()}
    assert got == {r.Kpi: r for r in promotion.promotion_test(customers.repartition(7, "Revenue"), promoted).collect()}
    kpis = {
        "revenue_per_customer": lambda v: v[..., 0].sum(-1) / v.shape[-2],
        "avg_order_value": lambda v: v[..., 0].sum(-1) / v[..., 1].sum(-1),
        "repeat_purchase_rate": lambda v: 100 * (v[..., 1] > 1).mean(-1),
    }
    values = np.array([r[1:] for r in rows])
    a, b = values[::2], values[1::2]
    for name, kpi in kpis.items():
        redrawn = kpi(b[rng.integers(0, 700, (6000, 700))]) - kpi(a[rng.integers(0, 700, (6000, 700))])
        assert np.allclose(got[name][1:4], [kpi(a), kpi(b), kpi(b) - kpi(a)])
        assert np.percentile(redrawn, 1) < got[name].CiLow < np.percentile(redrawn, 4)
        assert np.percentile(redrawn, 96) < got[name].CiHigh < np.percentile(redrawn, 99)


def test_promotion_without_customers(spark):
    none = spark.createDataFrame([], "CustomerID string, TotalRevenue decimal(28,2), TotalOrders bigint")
    rows = promotion.promotion_test(none, F.lit(True)).collect()
    assert len(rows) == 3 and all(value is None for r in rows for value in r[1:])


def test_promotion_of_the_stored_customers(spark, data_root):
    rows = jobs.promotion_test(spark, f"{data_root}/sf0.01").collect()
    assert all(r.CiLow < r.Difference < r.CiHigh for r in rows) and len(rows) == 3
