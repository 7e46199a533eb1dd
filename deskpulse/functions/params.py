"""Validation of report parameters.

Report parameters arrive as dates, strings or numbers (from a form, a
scheduler or a notebook).  They are validated on the Python side before any
plan is built, so a bad value fails fast with ValueError instead of producing
an empty or wrong report.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable


def parse_date(value: object, name: str = "date") -> dt.date:
    """A `datetime.date` from a date, a datetime (its day) or an ISO string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        text = value.strip()
        if not text:
            raise ValueError(f"{name} is empty")
        try:
            return dt.date.fromisoformat(text)
        except ValueError as exc:
            raise ValueError(f"{name} {value!r} is not a date (YYYY-MM-DD)") from exc
    raise ValueError(f"{name} {value!r} is not a date")


def parse_instant(value: object, name: str = "as_of") -> dt.datetime:
    """A `datetime.datetime` without a zone; a date means its first instant."""
    if isinstance(value, str):
        try:
            value = dt.datetime.fromisoformat(value.strip())
        except ValueError as exc:
            raise ValueError(f"{name} {value!r} is not a time (YYYY-MM-DD HH:MM:SS)") from exc
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            raise ValueError(f"{name} {value} has a time zone; the tables' times have none")
        return value
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    raise ValueError(f"{name} {value!r} is not a time")


def parse_status(value: object) -> int:
    """One status code; text such as '6' is read as the integer 6."""
    if isinstance(value, bool):
        raise ValueError(f"status {value!r} is not an integer")
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        text = value.strip()
        if text.lstrip("-").isdigit():
            return int(text)
    raise ValueError(f"status {value!r} is not an integer")


def parse_statuses(value: object) -> tuple[int, ...]:
    """One status or a list of them, as a tuple of distinct integers."""
    if isinstance(value, (str, int)) and not isinstance(value, bool):
        items: Iterable[object] = [value]
    elif isinstance(value, Iterable):
        items = list(value)
    else:
        raise ValueError(f"statuses {value!r} are not integers")
    out = tuple(dict.fromkeys(parse_status(v) for v in items))
    if not out:
        raise ValueError("no status given")
    return out


def parse_page(value: object) -> int | None:
    """The requested page as an integer, or None when it is missing or not an integer.

    None means page 1; out-of-range integers are resolved against the page
    count by the paging operator.
    """
    if value is None or isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        try:
            return int(value)
        except ValueError:
            return None
    return None


def resolve_page(requested: object, total: int, size: int) -> tuple[int, int]:
    """(page number, page count) for a result of `total` rows.

    A missing or non-integer page gives page 1; any integer outside
    1..page count, including 0 and negatives, gives the last page.  An empty
    result has one empty page.
    """
    if size < 1:
        raise ValueError("page size must be positive")
    num_pages = max(1, -(-total // size))
    page = parse_page(requested)
    if page is None:
        return 1, num_pages
    if page < 1 or page > num_pages:
        return num_pages, num_pages
    return page, num_pages
