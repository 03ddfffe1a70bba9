"""Readers for the loan tables, text exports and form posts."""
from lendkit.sources.csv import read_csv, read_csv_na
from lendkit.sources.history_text import (
    history_text_rejects,
    load_history_text,
    na_token_counts,
    parse_history_text,
)
from lendkit.sources.tables import read_applications, read_history_text, read_loan_history, table_path

__all__ = [
    "read_csv",
    "read_csv_na",
    "history_text_rejects",
    "load_history_text",
    "na_token_counts",
    "parse_history_text",
    "read_applications",
    "read_history_text",
    "read_loan_history",
    "table_path",
]
