"""Retail sales analytics on Spark: cleaning, KPIs, rankings, RFM segments, forecasts and BI feeds."""
