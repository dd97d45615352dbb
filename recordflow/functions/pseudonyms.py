"""Pseudonymization: the unsalted postcode hash stored in records, and HMAC tokens for sharing."""

import hashlib
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.users import format_nullable

# The SHA-256 block size and the HMAC ipad and opad bytes (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def postcode_pseudonym(postcode: Column) -> Column:
    """Return the MD5 digest of a postcode as a decimal string.

    The hash is unsalted: equal postcodes hash equally, but can be recovered by brute force.
    """
    return digest_as_decimal(F.md5(format_nullable(postcode)))


def digest_as_decimal(digest: Column) -> Column:
    """Convert a 32-digit hex digest to an unpadded decimal string.

    The value can have 39 digits, one more than Spark's maximum decimal precision, so the leading
    digits and the last digit are computed separately.
    """
    high, low = (
        F.conv(digest.substr(pos, 16), 16, 10).cast("decimal(20,0)") for pos in (1, 17)
    )
    word_tens, word_units = divmod(2**64, 10)
    units = high * word_units + low
    # Multiplication and string slicing are several times faster than decimal division and modulo.
    tens = high * word_tens + F.floor(units * F.lit(Decimal("0.1")))
    digits = F.concat(tens.cast("string"), units.cast("string").substr(-1, 1))
    return F.regexp_replace(digits, "^0", "")


def hmac_sha256(spark: SparkSession, secret: str) -> Callable[[Column], Column]:
    """Return a function that computes the hex HMAC-SHA256 of a string column, preserving nulls.

    The padded keys are passed to executors as data through scalar subqueries. Literals would leak
    into query plans and therefore into event logs.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK_BYTES, b"\0")
    padded_keys = [
        bytes(byte ^ pad for byte in key) for pad in (_INNER_PAD, _OUTER_PAD)
    ]
    keys = spark.sql(
        "SELECT * FROM VALUES (?, ?) AS keys(inner_key, outer_key)", args=padded_keys
    )
    inner_key, outer_key = (keys.select(name).scalar() for name in keys.columns)

    def compute_hmac(text: Column) -> Column:
        inner_hash = F.unhex(F.sha2(F.concat(inner_key, text.cast("binary")), 256))
        return F.sha2(F.concat(outer_key, inner_hash), 256)

    return compute_hmac
