"""Column functions. Those exported here use native Spark expressions and run in the JVM."""

from logloom.functions.hashes import sha256_hex, type_bucket
from logloom.functions.moments import parse_moment
from logloom.functions.payloads import (
    json_scalar,
    key_count,
    payload_keys,
    serialize_payload,
)

__all__ = [
    "json_scalar",
    "key_count",
    "parse_moment",
    "payload_keys",
    "serialize_payload",
    "sha256_hex",
]
