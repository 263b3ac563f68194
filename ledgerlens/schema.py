"""Record layouts shared by every job: the report, the report message and the training set."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve amounts of a report, in message order.
AMOUNT_FIELDS = [
    "total_revenue",
    "net_income",
    "current_assets",
    "current_liabilities",
    "total_assets",
    "total_liabilities",
    "stockholders_equity",
    "interest_expense",
    "ebit",
    "close_price",
    "retained_earnings",
    "market_cap",
]

# The fifteen report fields, in the order a report message carries them.
REPORT_FIELDS = ["ticker", "year", "report_date"] + AMOUNT_FIELDS

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("report_date", T.StringType()),
    ]
    + [T.StructField(name, T.DoubleType()) for name in AMOUNT_FIELDS]
)

# Column order of a report log record, as a Kafka source yields it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Position of a message in the log; the newest message of a key wins by this order.
LOG_POSITION = ["timestamp", "partition", "offset"]

# Vendor line-item labels mapped to report fields, per statement.
INCOME_ITEMS = {
    "total_revenue": "Total Revenue",
    "net_income": "Net Income",
    "interest_expense": "Interest Expense",
    "ebit": "EBIT",
}
BALANCE_ITEMS = {
    "current_assets": "Current Assets",
    "current_liabilities": "Current Liabilities",
    "total_assets": "Total Assets",
    "total_liabilities": "Total Liabilities Net Minority Interest",
    "stockholders_equity": "Stockholders Equity",
    "retained_earnings": "Retained Earnings",
    "market_cap": "Market Cap",
}
STATEMENT_ITEMS = {"income": INCOME_ITEMS, "balance": BALANCE_ITEMS}
MAPPED_LABELS = list(INCOME_ITEMS.values()) + list(BALANCE_ITEMS.values())

# Balance fields that stay NULL when absent, so that no Z-score is invented from a zero.
NULLABLE_ITEMS = {"retained_earnings", "market_cap"}

# Amounts that the training path fills with zero when NULL or NaN.
TRAINING_AMOUNTS = [
    "total_revenue",
    "net_income",
    "current_assets",
    "current_liabilities",
    "total_assets",
    "total_liabilities",
    "stockholders_equity",
    "interest_expense",
    "ebit",
    "close_price",
]

# The six ratios the growth model reads, in feature order.
RATIO_FIELDS = [
    "current_ratio",
    "net_profit_margin",
    "roe",
    "roa",
    "debt_to_equity",
    "debt_to_assets",
]

LABEL_FIELDS = ["next_year_price", "yearly_return", "label"]

# The 22 training-set columns.
TRAINING_FIELDS = ["ticker", "year", "report_date"] + TRAINING_AMOUNTS + RATIO_FIELDS + LABEL_FIELDS

LEADERBOARD_FIELDS = [
    "year",
    "Rank",
    "ticker",
    "Z_Score",
    "Health_Zone",
    "Performance",
    "Is_Anomaly",
    "Yearly_Avg_Z",
]

# Altman (1968) zone labels.
SAFE = "Safe (Green)"
GREY = "Grey (Caution)"
DISTRESS = "Distress (Red)"
