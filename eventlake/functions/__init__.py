"""Column functions: event time, calendar parts and payload decoding."""

from eventlake.functions.decode import all_fields_null, parse_payload, payload_text
from eventlake.functions.time import (
    calendar_parts,
    day_of_week,
    epoch_second,
    epoch_seconds,
    event_time,
    format_epoch,
    iso_week,
    utc_date,
    with_event_time,
)

__all__ = [
    "all_fields_null",
    "calendar_parts",
    "day_of_week",
    "epoch_second",
    "epoch_seconds",
    "event_time",
    "format_epoch",
    "iso_week",
    "parse_payload",
    "payload_text",
    "utc_date",
    "with_event_time",
]
