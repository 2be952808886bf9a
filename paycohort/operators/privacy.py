"""Pseudonymise HCP ids with a keyed hash before a table is shared outside the team."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from paycohort.runtime import create_small_df
from paycohort.schema import HCP_ID, struct

# Block size of SHA-256 and the two key paddings of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def pseudonymise_ids(df: DataFrame, secret: str) -> DataFrame:
    """Replace the HCP id with `pseudonym`, its HMAC-SHA256 keyed with `secret`.

    Ids are short numbers, so an unkeyed hash could be brute-forced. The key is passed to the query
    as data rather than as a literal, which keeps it out of printed plans and event logs.
    """
    if not secret:
        raise ValueError("pseudonyms need a non-empty secret")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key).ljust(
        _BLOCK_BYTES, b"\0"
    )
    padded_keys = [
        bytes(byte ^ pad for byte in key) for pad in (_INNER_PAD, _OUTER_PAD)
    ]
    keys = create_small_df(
        df.sparkSession, [padded_keys], struct(inner=BinaryType(), outer=BinaryType())
    )

    inner_digest = F.unhex(
        F.sha2(
            F.concat(keys.select("inner").scalar(), F.col(HCP_ID).cast("binary")), 256
        )
    )
    pseudonym = F.sha2(F.concat(keys.select("outer").scalar(), inner_digest), 256)
    return df.withColumn(HCP_ID, pseudonym).withColumnRenamed(HCP_ID, "pseudonym")
