"""Time arithmetic on TIMESTAMP_NTZ values in UTC, independent of the session time zone."""

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_micros(timestamp: str) -> str:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    return f"(({timestamp} - {_EPOCH}) DIV {_MICROSECOND})"


def from_micros(micros: str) -> str:
    """Convert microseconds since the Unix epoch to a TIMESTAMP_NTZ."""
    return f"({_EPOCH} + {_MICROSECOND} * ({micros}))"


def epoch_units(micros: str, micros_per_unit: int) -> str:
    """Convert epoch microseconds to whole units, rounding down even before the epoch."""
    return f"(({micros} - pmod({micros}, {micros_per_unit})) DIV {micros_per_unit})"


def truncate(micros: str, micros_per_unit: int) -> str:
    """Truncate `micros` to the start of its hour, day or other unit, as a TIMESTAMP_NTZ."""
    return from_micros(f"{micros} - pmod({micros}, {micros_per_unit})")
