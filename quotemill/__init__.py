"""Spark ETL for a lender's quote feed, from raw files to validated warehouse tables and reports."""
