"""DuckDB expressions shared by the reference SQL queries."""

LAST_RUN_TIMESTAMP = "TIMESTAMP '2024-07-01 06:00:00'"
NEXT_RUN_TIMESTAMP = "TIMESTAMP '2024-07-29 06:00:00'"
LAST_LOAD_DATE = "DATE '2024-07-01'"


def parse_utc_timestamp(text: str) -> str:
    """Return SQL that parses a string as a UTC timestamp, yielding null if it is invalid."""
    text = f"trim({text}, ' ')"
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    offset_pattern = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"
    return rf"""
    CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d([ T]{time_pattern}{offset_pattern}?)?') AND {text} >= '0001' THEN
        try_cast(regexp_replace({text}, '{offset_pattern}$', '') AS TIMESTAMP)
        - CASE WHEN regexp_matches({text}, '[+-]\d\d:\d\d$')
               THEN try_cast({text}[-6] || '1' AS INT)
                    * (try_cast({text}[-5:-4] AS INT) * 60 + try_cast({text}[-2:] AS INT))
               ELSE 0 END * INTERVAL 1 MINUTE
    END"""


def seconds_between(start: str, end: str) -> str:
    return f"date_diff('second', date_trunc('second', {start}), date_trunc('second', {end}))"


def divide_rounded(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL for the exact quotient of two integers, rounded half away from zero to `scale` decimal places."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif(({denominator})::HUGEINT, 0)"
    scaled_quotient = f"sign({dividend}) * sign({divisor}) * ((abs({dividend}) * {2 * 10**scale} + abs({divisor})) // (2 * abs({divisor})))"
    return f"(({scaled_quotient})::DECIMAL(30, 0) * {10**-scale:.{scale}f})"


def percentage(part: str, total: str) -> str:
    return f"{divide_rounded(f'100 * {part}', total, 2)}::DECIMAL(5, 2)"


def days(start: str, end: str) -> str:
    return f"{divide_rounded(seconds_between(start, end), '86400', 2)}::DECIMAL(12, 2)::DOUBLE"


def to_calendar_date(timestamp: str) -> str:
    """Return SQL that casts a timestamp to a date, yielding null outside the calendar range."""
    return (
        f"CASE WHEN year({timestamp}) BETWEEN 2020 AND 2030 THEN {timestamp}::DATE END"
    )


MEAN_TRANSIT_DAYS = (
    "sum(round(transit_days * 100)::BIGINT) / nullif(100 * count(transit_days), 0)"
)
