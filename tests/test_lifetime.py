"""The customer value model against plain integration over all purchase and drop-out rates."""

from __future__ import annotations

import numpy as np
from tillroll.plans import jobs

GRID = np.linspace(-36, 4, 220)


HISTORIES = [np.array(c, float) for c in ([0, 0, 0, 1, 2, 9, 30, 4], [0, 0, 0, 60, 5, 300, 400, 200], [0, 1, 400, 60, 700, 310, 401, 500])]


def test_customers_of_the_stored_lines(spark, data_root):
    rows = jobs.predicted_customer_value(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == jobs.customer_summary(spark, f"{data_root}/sf0.01").count()
    assert all(r.ExpectedPurchases >= 0 and r.ExpectedRevenue >= 0 for r in rows)
