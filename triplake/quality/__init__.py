"""Data quality audits of incoming data, rejected records and the Silver table."""
