"""Display labels exactly as the app renders them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbwatch.functions.text import nz

# Fallback author names: the feed and map, and the rank card and profile screen.
UNKNOWN_AUTHOR = "Neznámý uživatel"
DEFAULT_USER = "Uživatel"

# Local zone and format of time labels: day, month, year, hour and minute.
LOCAL_ZONE = "Europe/Prague"
TIME_LABEL_FORMAT = "dd. MM. yyyy HH:mm"

# Leaderboard words: medals of positions 1-3 and the Czech label suffixes.
MEDALS = ("gold", "silver", "bronze")
POINTS_SUFFIX = " bodů"
REPORTS_SUFFIX = " reportů"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed4(c: Column | str) -> Column:
    """JavaScript ``x.toFixed(4)``: round the exact binary value, ties away from zero.

    ``format_number`` rounds the exact value but breaks exact ties to even; the
    only exact ties at four decimals are multiples of 1/32 with an odd numerator,
    and those ``format_string`` rounds up correctly.  A '-' is kept for any
    value below zero, also when it rounds to zero.
    """
    x = _col(c)
    a = F.abs(x)
    tie = (a * 32) % 2 == 1
    body = F.when(tie, F.format_string("%.4f", a)).otherwise(
        F.regexp_replace(F.format_number(a, 4), ",", ""))
    return F.when(x.isNull(), F.lit(None)).otherwise(
        F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), body))


def coordinate_label(lat: Column | str, lon: Column | str) -> Column:
    """``"<lat>, <lon>"`` with four decimals each."""
    return F.concat(fixed4(lat), F.lit(", "), fixed4(lon))


def local_time(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Wall-clock time of a UTC instant in ``zone`` (daylight saving followed)."""
    return F.convert_timezone(None, F.lit(zone), _col(ts))


def time_label(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """``DD. MM. YYYY HH:mm`` in ``zone``; NULL for a NULL time."""
    return F.date_format(local_time(ts, zone), TIME_LABEL_FORMAT)


def address_label(name, street, city, subregion, region, country) -> Column:
    """Non-empty address parts joined by ', '; the subregion stands in for a missing city."""
    parts = [nz(_col(name)), nz(_col(street)),
             F.coalesce(nz(_col(city)), nz(_col(subregion))),
             nz(_col(region)), nz(_col(country))]
    return nz(F.concat_ws(", ", *parts))


def display_name(username: Column | str, fallback: str) -> Column:
    """The username unless it is NULL or '', else ``fallback``."""
    return F.coalesce(nz(_col(username)), F.lit(fallback))


def birthdate_label(c: Column | str) -> Column:
    """A date as ``DD.MM.YYYY``."""
    return F.date_format(_col(c), "dd.MM.yyyy")


def medal(position: Column | str) -> Column:
    p = _col(position)
    return (F.when(p == 1, F.lit(MEDALS[0])).when(p == 2, F.lit(MEDALS[1]))
            .when(p == 3, F.lit(MEDALS[2])))


def points_label(total: Column | str) -> Column:
    return F.concat(_col(total).cast("string"), F.lit(POINTS_SUFFIX))


def reports_label(total: Column | str) -> Column:
    return F.concat(_col(total).cast("string"), F.lit(REPORTS_SUFFIX))


def rank_label(rank: Column | str) -> Column:
    return F.concat(_col(rank).cast("string"), F.lit("."))
