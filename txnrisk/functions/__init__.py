"""Column expressions; all run JVM-side inside whole-stage code generation."""

from txnrisk.functions.columns import (
    cyclic_hour,
    day_name,
    day_of_week,
    hour_of_day,
    hours_between,
    ip_to_int,
    is_missing,
    nan_to_null,
    parse_timestamp,
)
