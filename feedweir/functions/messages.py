"""Column expressions for message keys, payloads and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def message_key(value: Column) -> Column:
    """Cast a value of any type to a string message key, preserving nulls."""
    return value.cast("string")


def decode_payload(payload: Column) -> Column:
    """Decode a payload as UTF-8, replacing each invalid byte sequence with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def content_digest() -> Column:
    """Compute a 32-byte SHA-256 digest of a message's key and value for use in shuffles and state.

    Both lengths are hashed too, to distinguish null from empty and make the key/value boundary
    unambiguous.
    """
    parts = [F.col("msg_key"), F.col("msg_value")]
    lengths = [
        F.coalesce(F.octet_length(part), F.lit(-1)).cast("string") for part in parts
    ]
    length_prefix = F.concat_ws(":", *lengths, F.lit("")).cast("binary")
    content = [F.coalesce(part, F.lit(b"")) for part in parts]
    return F.unhex(F.sha2(F.concat(length_prefix, *content), 256))


def seconds_interval(seconds: int) -> Column:
    """Build an interval literal in seconds for timestamp arithmetic."""
    return F.expr(f"INTERVAL '{int(seconds)}' SECOND")


def time_bucket(timestamp: Column, width_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a `TIMESTAMP_NTZ` value."""
    elapsed = timestamp - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return F.call_function("div", elapsed, seconds_interval(width_seconds))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to `TIMESTAMP_NTZ` in UTC, regardless of the session time zone."""
    since_epoch = F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(timestamp)
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
