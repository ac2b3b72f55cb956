"""Deterministic surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start position and length of each of the five groups in a UUID's 32 hexadecimal digits.
_UUID_GROUPS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))


def stable_id(entity_type: str, *key_cols: Column | str) -> Column:
    """Hash a natural key of non-null string columns into a UUID-formatted surrogate key.

    Ids are deterministic across task retries and job restarts, so they need no coordination.
    Each value is length-prefixed so that ('a', 'bc') and ('ab', 'c') do not collide.
    """
    parts = [
        part
        for key_col in key_cols
        for part in (F.octet_length(key_col).cast("string"), key_col)
    ]
    digest = F.sha2(F.concat_ws(":", F.lit(entity_type), *parts), 256)
    return F.concat_ws(
        "-", *(F.substring(digest, start, length) for start, length in _UUID_GROUPS)
    )
