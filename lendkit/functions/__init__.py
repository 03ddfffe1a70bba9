"""Column expressions shared by the operators and recipes."""

from lendkit.functions.derived import income_ratio, total_income
from lendkit.functions.missing import is_missing, missing_flags
from lendkit.functions.split import key_bucket, split_side, train_test_split
from lendkit.functions.text import is_decimal, is_non_finite, is_na_token, parse_decimal, strip

__all__ = [
    "income_ratio",
    "total_income",
    "is_missing",
    "missing_flags",
    "key_bucket",
    "split_side",
    "train_test_split",
    "is_decimal",
    "is_non_finite",
    "is_na_token",
    "parse_decimal",
    "strip",
]
