"""Week calculations relative to a forecast origin, plus weekday and month names."""

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def week_number(origin: str, date_expr: str) -> str:
    """Return a date's week number relative to the origin. Week 1 starts on the origin; earlier weeks are 0 or less."""
    return f"int(floor(datediff({date_expr}, {origin}) / 7) + 1)"


def week_start(origin: str, week: str) -> str:
    return f"date_add({origin}, 7 * ({week} - 1))"


def in_trailing_window(date_expr: str, end_date: str, days: int) -> str:
    """Check whether a date falls in the window of ``days`` days ending on ``end_date``, inclusive."""
    return f"({date_expr} BETWEEN date_sub({end_date}, {days - 1}) AND {end_date})"
