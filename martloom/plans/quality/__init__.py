"""Data quality checks for raw data issues that affect downstream reports."""
