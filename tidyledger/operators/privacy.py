"""Customer pseudonyms that only the holder of a secret can trace."""

from __future__ import annotations

import hmac

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pseudonym(column: Column, secret: bytes) -> Column:
    """Keyed hash (HMAC-SHA256, in hex) of each value; NULL stays NULL.

    The secret travels to the workers inside the function's code and not as a
    literal, so it shows in no plan, event log or result.  Without it a key
    can't be found by hashing guessed values.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")

    @F.arrow_udf("string")
    def keyed_hash(values: pa.Array) -> pa.Array:
        distinct = values.dictionary_encode()
        keys = [None if v is None else hmac.digest(secret, v.encode("utf-8"), "sha256").hex() for v in distinct.dictionary.to_pylist()]
        return pa.array(keys, pa.string()).take(distinct.indices)

    return keyed_hash(column)


def pseudonymized(cleaned: DataFrame, secret: bytes) -> DataFrame:
    """The cleaned table without emails and with ``customer_key`` in place of ``customer_id``."""
    key = pseudonym(F.col("customer_id"), secret).alias("customer_key")
    return cleaned.select(*[key if c == "customer_id" else F.col(c) for c in cleaned.columns if c != "customer_email"])
