"""SQL expressions for date and time arithmetic on ``timestamp_ntz`` values.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` convert these values through the session
time zone and give incorrect results around daylight-saving transitions. These helpers avoid that
conversion.
"""


def date_key(timestamp: str) -> str:
    """Return the date as a yyyyMMdd integer key."""
    return f"(year({timestamp}) * 10000 + month({timestamp}) * 100 + day({timestamp}))"


def month_start(timestamp: str) -> str:
    """Return the first day of the month."""
    return f"trunc(date({timestamp}), 'month')"


def month_index(timestamp: str) -> str:
    """Return a sequential month number, so that differences count month boundaries."""
    return f"(year({timestamp}) * 12 + month({timestamp}))"


def truncate_to_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of the hour."""
    return f"(cast(date({timestamp}) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp})))"


def minute_index(timestamp: str) -> str:
    """Return the number of whole wall-clock minutes since the Unix epoch."""
    return f"(unix_date(date({timestamp})) * 1440L + hour({timestamp}) * 60 + minute({timestamp}))"


def seconds_between(start: str, end: str) -> str:
    """Return the seconds from ``start`` to ``end``, including fractional seconds."""
    return f"double(cast({end} - {start} AS decimal(18, 6)))"


def time_sort_key(timestamp: str, row_id: str, column: str) -> str:
    """Build a struct that sorts by timestamp, then id (both nulls last), and carries ``column``."""
    time_is_null = f"{timestamp} IS NULL AS undated"
    id_is_null = f"{row_id} IS NULL AS unnumbered"
    return f"struct({time_is_null}, {timestamp}, {id_is_null}, {row_id}, {column})"


def earliest_value(column: str, timestamp: str, row_id: str) -> str:
    """Build an aggregate that selects ``column`` from the first row by ``time_sort_key``."""
    return f"min({time_sort_key(timestamp, row_id, column)}).{column}"
