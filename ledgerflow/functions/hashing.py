"""Stable salted pseudonyms for personal data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PSEUDONYM_LENGTH = 16


def salted_hash(value: Column, salt: str) -> Column:
    """First 16 hex digits of SHA-256 over the UTF-8 text salt + '|' + value.

    A null value hashes as the text 'nan', so missing ids still map to one
    stable pseudonym instead of leaking as null.  Equal inputs give equal
    pseudonyms, which keeps distinct-person counts possible after hashing.
    """
    if not salt:
        raise ValueError("a non-empty salt is required to pseudonymise personal data")
    text = F.concat(F.lit(salt), F.lit("|"), F.coalesce(value, F.lit("nan")))
    return F.substring(F.sha2(text, 256), 1, PSEUDONYM_LENGTH)
