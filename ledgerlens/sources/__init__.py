"""Readers and writers: project tables, the report log, report files and HTML filings."""
