"""Column functions used by the reports and their display layers.

Each function takes and returns `Column`s built from `pyspark.sql.functions`,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse.constants import FALLBACK_AREA, PREVIEW_WIDTH, STATUS_LABELS

DASH = "—"
ELLIPSIS = "…"


def day_start(day: dt.date) -> Column:
    """Literal timestamp (no zone) for 00:00:00 of `day`."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def instant(at: dt.datetime) -> Column:
    """Literal timestamp (no zone)."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def exact_sum(micros: Column) -> Column:
    """The sum of whole numbers, as a double.

    Microseconds of some hundred thousand tickets and years do not fit into a long.
    """
    return F.sum(micros.cast("decimal(20,0)")).cast("double")


def hours(micros: Column) -> Column:
    """Hours, with fractions, of a number of microseconds."""
    return micros / F.lit(3.6e9)


def opened_in_range(date_col: Column, start: dt.date, end: dt.date,
                    whole_end_day: bool = False) -> Column:
    """start 00:00:00 <= date <= end 00:00:00, or < end + 1 day with `whole_end_day`.

    The default keeps the report's rule that the end date means midnight, so a
    ticket opened later on the last day is outside the range.  A NULL date is
    never in range and a reversed range is simply empty.
    """
    if whole_end_day:
        return (date_col >= day_start(start)) & (date_col < day_start(end + dt.timedelta(days=1)))
    return (date_col >= day_start(start)) & (date_col <= day_start(end))


def value_at_level(level: Column, value: Column, target: int = 2,
                   carried: Column | None = None) -> Column:
    """`value` where the stored level equals `target`, else `carried` (NULL by default)."""
    expr = F.when(level == F.lit(target), value)
    return expr if carried is None else expr.otherwise(carried)


def area_or_fallback(name: Column, fallback: str = FALLBACK_AREA) -> Column:
    """The area path, or the fallback label when the ticket has no area."""
    return F.coalesce(name, F.lit(fallback))


def score_as_double(score: Column) -> Column:
    return score.cast("double")


def round_mean(x: Column) -> Column:
    """Round to two decimals as Python's round() does on the exact binary double.

    `format_number` rounds the exact decimal expansion of the double (so 33/8
    = 4.125 gives 4.12 while 107/40, stored just above 2.675, gives 2.68 only
    if the binary value is above the midpoint).  Its grouping commas are
    removed before the cast back to double.
    """
    return F.regexp_replace(F.format_number(x, 2), ",", "").cast("double")


def mean_or_zero(x: Column) -> Column:
    """Two-decimal mean, 0.0 when there is nothing to average."""
    return F.coalesce(round_mean(x), F.lit(0.0))


def _lookup(mapping: Mapping[object, str], key: Column) -> Column:
    if not mapping:
        return F.lit(None).cast("string")
    pairs = []
    for k, v in mapping.items():
        pairs.extend([F.lit(k), F.lit(v)])
    return F.try_element_at(F.create_map(*pairs), key)


def area_label(area: Column, labels: Mapping[str, str] | None = None) -> Column:
    """Display label of an area path, falling back to the path itself."""
    return F.coalesce(_lookup(labels or {}, area), area)


def status_label(status: Column, labels: Mapping[int, str] = STATUS_LABELS) -> Column:
    """Display name of a status code; NULL for codes without one."""
    return _lookup(labels, status)


def month_start(ts: Column) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(ts), "month")


def month_to_date_range(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """The pre-filled report range: the first of `as_of`'s month to `as_of`."""
    return as_of.replace(day=1), as_of


def display_date(d: Column, fmt: str = "dd/MM/yyyy") -> Column:
    """Day/month/year for the page; pass "yyyy-MM-dd" for file names."""
    return F.date_format(d, fmt)


def comment_or_dash(comment: Column) -> Column:
    """'—' for a NULL or empty comment, the comment otherwise."""
    return F.coalesce(F.nullif(comment, F.lit("")), F.lit(DASH))


def comment_preview(comment: Column, width: int = PREVIEW_WIDTH) -> Column:
    """The comment cut to `width` code points, the last being '…' when cut.

    NULL and empty comments show '—'.  Lengths count Unicode code points, so a
    decomposed accent counts as two.
    """
    if width < 1:
        raise ValueError("width must be positive")
    cut = F.concat(F.substring(comment, 1, width - 1), F.lit(ELLIPSIS))
    shown = F.when(F.length(comment) > width, cut).otherwise(comment)
    return F.when(comment.isNull() | (comment == ""), F.lit(DASH)).otherwise(shown)


def display_mean(media: Column) -> Column:
    """Always two decimals, as in 3.20."""
    return F.format_string("%.2f", media)


def shortest_number(x: Column) -> Column:
    """A double printed the shortest way Python prints it (3.2, 0.0, 4.12)."""
    return x.cast("string")


def ticket_link(ticket_id: Column, base_url: str) -> Column:
    """Link to a ticket: the base URL followed by the id digits."""
    return F.concat(F.lit(base_url), ticket_id.cast("string"))


def summary_text(template: str, *values: Column) -> Column:
    """Fill `{}` placeholders of `template` with the values cast to string."""
    parts = template.split("{}")
    if len(parts) != len(values) + 1:
        raise ValueError("template placeholders do not match the values")
    cols: list[Column] = []
    for text, value in zip(parts, [*values, None]):
        if text:
            cols.append(F.lit(text))
        if value is not None:
            cols.append(value.cast("string"))
    return F.concat(*cols)
