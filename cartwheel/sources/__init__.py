"""Readers and writers: shop tables (CSV, Parquet) and click topics (Kafka or a folder)."""
