"""Data quality audits that assess the reliability of the input and the reports built on it."""
