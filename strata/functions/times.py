"""Coercion of mixed epoch numbers and date-time text to UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.numbers import DECIMAL_SYNTAX, MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS
from strata.functions.text import null_if_token, strip

# A number above this counts nanoseconds, anything else seconds. Millisecond and
# microsecond epochs are above it too and so land in January 1970; callers that
# know their unit should convert explicitly instead.
NANOS_THRESHOLD = 100_000_000_000

_MIN_MICROS = MIN_EPOCH_SECONDS * 1_000_000
_MAX_MICROS = MAX_EPOCH_SECONDS * 1_000_000 + 999_999

# Wide enough for nanosecond epochs with a fraction.
_EPOCH_DECIMAL = "decimal(38,9)"


def coerce_timestamp(c: Column) -> Column:
    """Mixed epoch-number or ISO-8601 text -> UTC timestamp, microsecond precision.

    Null tokens give NULL. A number n above 1e11 is nanoseconds since the epoch,
    any other number seconds; digits finer than a microsecond are dropped. Other
    text is parsed as an ISO-8601 date-time, taking its zone or offset when given
    and UTC otherwise (the session zone must be UTC). Unparsable text and results
    outside years 1-9999 give NULL.
    """
    t = strip(null_if_token(c))
    n = F.when(t.rlike(DECIMAL_SYNTAX), F.regexp_replace(t, r"(\.\d{9})\d+$", "$1").try_cast(_EPOCH_DECIMAL))
    micros = F.when(
        n > F.lit(NANOS_THRESHOLD),
        F.floor(n / F.lit(1000)),
    ).otherwise(F.floor(n * F.lit(1_000_000)))
    from_number = F.when(
        micros.between(_MIN_MICROS, _MAX_MICROS), F.timestamp_micros(micros.cast("long"))
    )
    dated = F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}([T ]|$)"), t.try_cast("timestamp"))
    from_text = F.when(F.unix_micros(dated).between(_MIN_MICROS, _MAX_MICROS), dated)
    return F.when(t.rlike(DECIMAL_SYNTAX), from_number).otherwise(from_text)


def repaired_time(c: Column) -> Column:
    """The instant of a text that counts something else than whole epoch seconds; NULL if it can't be told.

    13 digits are milliseconds, digits with a point and zeros are seconds, and an
    ISO date-time with seconds is taken in its own offset, or in UTC without one.
    """
    t = strip(c)
    seconds = F.when(t.rlike(r"^\d+\.0*$"), F.regexp_replace(t, r"\..*$", "").try_cast("long"))
    seconds = F.when(seconds <= MAX_EPOCH_SECONDS, F.timestamp_seconds(seconds))
    dated = F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"), t.try_cast("timestamp"))
    dated = F.when(F.unix_micros(dated).between(_MIN_MICROS, _MAX_MICROS), dated)
    return F.when(t.rlike(r"^\d{13}$"), F.timestamp_millis(t.try_cast("long"))).otherwise(F.coalesce(seconds, dated))


def to_utc(df, cols):
    """Make the named time columns UTC timestamps with microsecond precision.

    Zone-less values (``timestamp_ntz`` or text without an offset) are taken as
    UTC, which requires the session zone to be UTC; columns absent from ``df``
    are skipped.
    """
    from pyspark.sql import types as T

    present = {f.name: f.dataType for f in df.schema.fields}
    out = {}
    for c in cols:
        if c not in present:
            continue
        dtype = present[c]
        if isinstance(dtype, T.TimestampType):
            continue
        out[c] = F.col(c).try_cast("timestamp")
    return df.withColumns(out) if out else df
