"""Deterministic hash-based surrogate keys, which need no shared counter."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*parts: Column) -> Column:
    """Return the first 64 bits of the MD5 hash of the parts, or null if any part is null.

    All parts but the last are length-prefixed, so ('ab', 'c') and ('a', 'bc') get different keys.
    """
    *leading, last = parts
    prefixed = [
        F.concat(F.length(part).cast("string"), F.lit(":"), part) for part in leading
    ]
    digest = F.md5(F.concat(*prefixed, last))
    return F.conv(digest.substr(1, 16), 16, -10).cast("long")
