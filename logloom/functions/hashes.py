"""Deterministic hashes for pseudonymization, partition buckets and fingerprints."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    lit,
    octet_length,
    sha2,
    substring,
    unhex,
)

# Maximum number of partitions in the by-type log.
TYPE_BUCKETS = 4000

# SQL equivalent of `type_bucket` on the `entity_type` column, for persistent views.
TYPE_BUCKET_SQL = (
    f"bigint(conv(substring(sha2(entity_type, 256), 1, 8), 16, 10)) % {TYPE_BUCKETS}"
)


def sha256_hex(text: Column | str) -> Column:
    """Return the lowercase hex SHA-256 digest of a UTF-8 string.

    The hash is unsalted, so equal values stay joinable. As a result it pseudonymizes but does not
    anonymize: anyone who guesses a value can confirm it by hashing it.
    """
    return sha2(text, 256)


def type_bucket(entity_type: Column | str) -> Column:
    """Return an entity type's partition bucket: the first four bytes of its SHA-256, mod 4000."""
    prefix = substring(sha256_hex(entity_type), 1, 8)
    return conv(prefix, 16, 10).cast("bigint") % TYPE_BUCKETS


def bucket_of(entity_type: str) -> int:
    """Compute `type_bucket` in Python for a single entity type."""
    return int(hashlib.sha256(entity_type.encode()).hexdigest()[:8], 16) % TYPE_BUCKETS


def fingerprint(*columns: str) -> Column:
    """Return a null-safe 32-byte hash of the given columns.

    Jobs that only compare payloads for equality shuffle this hash instead of the full text.
    """
    string_cols = [F.col(name).cast("string") for name in columns]
    length_prefixed = [concat(octet_length(col), lit(":"), col) for col in string_cols]
    return unhex(
        sha256_hex(concat(*[coalesce(col, lit("-")) for col in length_prefixed]))
    )
