"""Declared schemas of every table the jobs read or write.

Every reader passes one of these to ``spark.read.schema`` so that no job
depends on type inference, and every operator's output matches them.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
PRICE = T.DecimalType(18, 4)

# The eight columns of a raw invoice line, in file order.
RAW_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

RAW_LINE = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("UnitPrice", PRICE),
        T.StructField("CustomerID", T.StringType()),
        T.StructField("Country", T.StringType()),
    ]
)

# Raw lines as they reach the landing area, with their load time.
INVOICE_LINES = T.StructType(RAW_LINE.fields + [T.StructField("LoadedAt", T.TimestampNTZType())])

LANDING_ROWS = T.StructType(
    [
        T.StructField("SourceFile", T.StringType()),
        T.StructField("LineNo", T.LongType()),
        T.StructField("Line", T.StringType()),
        T.StructField("ReceivedAt", T.TimestampNTZType()),
    ]
)

PRODUCT_POOL = T.StructType(
    [
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("ListPrice", T.DecimalType(10, 2)),
    ]
)

COUNTRY_MIX = T.StructType(
    [
        T.StructField("Country", T.StringType()),
        T.StructField("Weight", T.DoubleType()),
    ]
)

CALENDAR_COLUMNS = ["OrderYear", "OrderMonth", "OrderDay", "OrderDayOfWeek", "YearMonth"]

CLEAN_COLUMNS = RAW_COLUMNS + ["Revenue"] + CALENDAR_COLUMNS

TRANSACTIONS = T.StructType(
    RAW_LINE.fields
    + [
        T.StructField("Revenue", MONEY),
        T.StructField("OrderYear", T.IntegerType()),
        T.StructField("OrderMonth", T.IntegerType()),
        T.StructField("OrderDay", T.IntegerType()),
        T.StructField("OrderDayOfWeek", T.StringType()),
        T.StructField("YearMonth", T.StringType()),
    ]
)

MARKET_MONTHS = T.StructType(
    [
        T.StructField("YearMonth", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("Revenue", MONEY_SUM),
        T.StructField("FirstDate", T.TimestampNTZType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
    ]
)

DESCRIPTION_TOTALS = T.StructType([T.StructField("Description", T.StringType()), T.StructField("Revenue", MONEY_SUM)])

CUSTOMER_SUMMARY = T.StructType(
    [
        T.StructField("CustomerID", T.StringType()),
        T.StructField("TotalRevenue", MONEY_SUM),
        T.StructField("TotalOrders", T.LongType()),
        T.StructField("TotalItems", T.LongType()),
        T.StructField("FirstPurchase", T.TimestampNTZType()),
        T.StructField("LastPurchase", T.TimestampNTZType()),
        T.StructField("Country", T.StringType()),
        T.StructField("AvgOrderValue", T.DoubleType()),
        T.StructField("TenureDays", T.LongType()),
    ]
)

RFM_SEGMENTS = T.StructType(
    [
        T.StructField("CustomerID", T.StringType()),
        T.StructField("Recency", T.LongType()),
        T.StructField("Frequency", T.LongType()),
        T.StructField("Monetary", MONEY_SUM),
        T.StructField("R_Score", T.IntegerType()),
        T.StructField("F_Score", T.IntegerType()),
        T.StructField("M_Score", T.IntegerType()),
        T.StructField("RFM_Score", T.IntegerType()),
        T.StructField("RFM_Segment_Code", T.StringType()),
        T.StructField("Segment", T.StringType()),
    ]
)

FORECAST = T.StructType(
    [
        T.StructField("YearMonth", T.StringType()),
        T.StructField("TimeIndex", T.IntegerType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("Quarter", T.IntegerType()),
        T.StructField("MonthSin", T.DoubleType()),
        T.StructField("MonthCos", T.DoubleType()),
        T.StructField("ForecastRevenue", T.DoubleType()),
    ]
)

FORECAST_METRICS = T.StructType(
    [
        T.StructField("MAE", T.DoubleType()),
        T.StructField("MSE", T.DoubleType()),
        T.StructField("RMSE", T.DoubleType()),
        T.StructField("R2", T.DoubleType()),
    ]
)

KPI_RECORD = T.StructType(
    [
        T.StructField("total_revenue", MONEY_SUM),
        T.StructField("total_orders", T.LongType()),
        T.StructField("total_customers", T.LongType()),
        T.StructField("avg_order_value", T.DoubleType()),
        T.StructField("revenue_per_customer", T.DoubleType()),
        T.StructField("repeat_purchase_rate", T.DoubleType()),
        T.StructField("customer_retention_rate", T.DoubleType()),
        T.StructField("avg_monthly_growth_pct", T.DoubleType()),
        T.StructField("monthly_revenue", T.MapType(T.StringType(), T.DoubleType())),
    ]
)

FEED = T.StructType(
    [
        T.StructField("Period", T.StringType()),
        T.StructField("Metric", T.StringType()),
        T.StructField("Value", T.DoubleType()),
        T.StructField("Category", T.StringType()),
    ]
)
