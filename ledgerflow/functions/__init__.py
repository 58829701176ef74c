"""Column expressions shared by the operators: dates, hashing, headers, money."""

from ledgerflow.functions.dates import month_start, parse_issue_date, parse_reception_time, utc_iso_text
from ledgerflow.functions.hashing import salted_hash
from ledgerflow.functions.headers import fold_header, normalized_header
from ledgerflow.functions.money import MONEY, money, money_sum, operand

__all__ = [
    "MONEY", "fold_header", "money", "money_sum", "month_start", "normalized_header", "operand",
    "parse_issue_date", "parse_reception_time", "salted_hash", "utc_iso_text",
]
