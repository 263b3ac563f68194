"""ledgerlens: company financial reports on Spark.

Assembles annual reports from statement lines and trade prints, decodes and encodes the report
log, scores each report with the Altman (1968) Z-score, compares companies with their peers,
keeps a yearly top-five board in batch or over a stream, builds a labelled training set and fits
a random forest that predicts next-year share-price growth.
"""

__version__ = "0.1.0"
