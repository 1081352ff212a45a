"""Chart tables and summary statistics against NumPy over the same clean lines."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tillroll.operators import distributions as D
from tillroll.plans import jobs


@pytest.fixture(scope="module")
def clean(spark, data_root):
    return jobs.clean_lines(spark, f"{data_root}/odd")


def _check_hist(rows, values, bins, mean, median=None):
    counts, edges = np.histogram(values, bins=bins)
    rows = sorted(rows, key=lambda r: r["bin"])
    assert [r["n"] for r in rows] == counts.tolist()
    assert [r["bin_lo"] for r in rows] == pytest.approx(edges[:-1].tolist())
    assert rows[0]["mean"] == pytest.approx(mean)
    if median is not None:
        assert rows[0]["median"] == pytest.approx(median)


def test_line_revenue_histogram(clean):
    v = np.array([float(r["Revenue"]) for r in clean.select("Revenue").collect()])
    capped = np.minimum(v, np.quantile(v, 0.99))
    _check_hist(D.line_revenue_histogram(clean).collect(), capped, 60, capped.mean())


def test_order_revenue_histogram(clean):
    totals = defaultdict(float)
    for r in clean.select("InvoiceNo", "Revenue").collect():
        if r["InvoiceNo"] is not None:
            totals[r["InvoiceNo"]] += float(r["Revenue"])
    v = np.array(list(totals.values()))
    capped = np.minimum(v, np.quantile(v, 0.99))
    _check_hist(D.order_revenue_histogram(clean).collect(), capped, 50, capped.mean())


def test_order_frequency_histogram(clean):
    orders = defaultdict(set)
    for r in clean.select("CustomerID", "InvoiceNo").collect():
        invoices = orders[r["CustomerID"]]
        if r["InvoiceNo"] is not None:
            invoices.add(r["InvoiceNo"])
    v = np.minimum(np.array([len(s) for s in orders.values()], dtype=float), 30)
    _check_hist(D.order_frequency_histogram(clean).collect(), v, 30, v.mean(), np.median(v))


def test_describe_revenue(clean):
    v = np.array([float(r["Revenue"]) for r in clean.select("Revenue").collect()])
    r = D.describe_revenue(clean).collect()[0]
    assert r["count"] == len(v)
    want = [v.mean(), v.std(ddof=1), v.min(), *np.quantile(v, [0.25, 0.5, 0.75]), v.max()]
    assert [r[c] for c in D.STAT_COLUMNS[1:]] == pytest.approx([round(x, 2) for x in want], abs=0.011)


def test_describe_rfm_and_box_stats(clean):
    from tillroll.operators import rfm

    segments = rfm.rfm_segments(clean)
    rows = segments.collect()
    stats = {r["metric"]: r for r in D.describe_rfm(segments).collect()}
    boxes = {(r["Metric"], r["Segment"]): r for r in D.segment_box_stats(segments).collect()}
    for m in D.RFM_METRICS:
        v = np.array([float(r[m]) for r in rows if r[m] is not None])
        assert stats[m]["q50"] == pytest.approx(round(float(np.median(v)), 2), abs=0.011)
        for seg in {r["Segment"] for r in rows}:
            x = np.array([float(r[m]) for r in rows if r["Segment"] == seg and r[m] is not None])
            if len(x) == 0:
                assert (m, seg) not in boxes
                continue
            q1, med, q3 = np.quantile(x, [0.25, 0.5, 0.75])
            lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            b = boxes[(m, seg)]
            assert (b["Q1"], b["Median"], b["Q3"]) == pytest.approx((q1, med, q3))
            assert b["WhiskerLow"] == pytest.approx(x[x >= lo].min())
            assert b["WhiskerHigh"] == pytest.approx(x[x <= hi].max())
            assert b["Outliers"] == int(((x < lo) | (x > hi)).sum())


def test_correlations(clean):
    rows = clean.select(*D.CORRELATION_VARIABLES).collect()
    got = {(r["row_var"], r["col_var"]): r["corr"] for r in D.correlation_matrix(clean).collect()}
    assert len(got) == 15
    for (a, b), c in got.items():
        pairs = np.array([(float(r[a]), float(r[b])) for r in rows if r[a] is not None and r[b] is not None])
        if pairs[:, 0].std() == 0 or pairs[:, 1].std() == 0:
            assert c is None
        else:
            assert c == pytest.approx(np.corrcoef(pairs[:, 0], pairs[:, 1])[0, 1], abs=1e-9)
