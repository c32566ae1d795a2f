"""Publication-time resolution and KST calendar helpers.

Feeds write dates in many shapes. ``published_instant`` accepts exactly three
families and rewrites each into one ISO 8601 string before a single strict
parse, so a string that looks right but names an impossible date (Feb 30,
hour 24) yields NULL instead of a silently shifted value.

Nothing here depends on the session time zone: instants stay instants, and
calendar values are taken from the explicit ``Asia/Seoul`` wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KST = "Asia/Seoul"

ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ssXXX"

# RFC 822 zone names and their fixed UTC offsets. US abbreviations are read as
# the fixed offsets RFC 822 gives them, never as a region's rules.
RFC822_ZONES = {
    "GMT": "Z", "UT": "Z", "Z": "Z",
    "EST": "-05:00", "EDT": "-04:00",
    "CST": "-06:00", "CDT": "-05:00",
    "MST": "-07:00", "MDT": "-06:00",
    "PST": "-08:00", "PDT": "-07:00",
}

# English month abbreviations in calendar order.
MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"

_RFC822_RE = (
    r"^(?:[A-Za-z]{3},\s*)?(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})\s+"
    r"(\d{2}):(\d{2}):(\d{2})\s+(GMT|UT|Z|EST|EDT|CST|CDT|MST|MDT|PST|PDT|[+-]\d{4})$"
)
_ISO_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:Z|[+-]\d{2}:\d{2})$"
_ZONELESS_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_STRICT_DATETIME_RE = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _rfc822_as_iso(s: Column) -> Column:
    def part(i):
        return F.regexp_extract(s, _RFC822_RE, i)

    pos = F.instr(F.lit(MONTHS), F.initcap(part(2)))
    month = F.when((pos > 0) & (pos % 3 == 1), ((pos + 2) / 3).cast("int"))
    zone = part(7)
    zone_map = F.create_map(*[F.lit(x) for kv in RFC822_ZONES.items() for x in kv])
    offset = F.coalesce(
        F.element_at(zone_map, zone),
        F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2)),
    )
    iso = F.format_string(
        "%s-%02d-%02dT%s:%s:%s%s",
        part(3), month, part(1).cast("int"), part(4), part(5), part(6), offset,
    )
    return F.when(s.rlike(_RFC822_RE) & month.isNotNull(), iso)


def published_instant(published) -> Column:
    """Parse a feed's publication string into an instant, or NULL.

    Accepted, first match wins:
      * RFC 822: optional weekday, 1- or 2-digit day, English month, 4-digit
        year, HH:mm:ss, zone GMT/UT/Z, +hhmm/-hhmm or a US abbreviation;
      * ISO 8601 ``yyyy-MM-ddTHH:mm:ss`` with ``Z`` or ``+hh:mm``;
      * zoneless ``yyyy-MM-dd HH:mm:ss``, read as Korea Standard Time.
    """
    s = F.trim(_col(published))
    iso = F.coalesce(
        _rfc822_as_iso(s),
        F.when(s.rlike(_ISO_RE), s),
        F.when(s.rlike(_ZONELESS_RE), F.concat(F.regexp_replace(s, " ", "T"), F.lit("+09:00"))),
    )
    return F.try_to_timestamp(iso, F.lit(ISO_PATTERN))


def resolve_published(published, fetched_at):
    """Return ``(published_at, date_imputed)``: the parsed instant, or the fetch
    time when the string is missing or unreadable (never NULL)."""
    parsed = published_instant(published)
    return F.coalesce(parsed, _col(fetched_at)), parsed.isNull()


def kst_wall(ts) -> Column:
    """Korea Standard Time wall clock of an instant, as TIMESTAMP_NTZ."""
    return F.convert_timezone(None, F.lit(KST), _col(ts))


def kst_date(ts) -> Column:
    return F.to_date(kst_wall(ts))


def kst_date_str(ts) -> Column:
    return F.date_format(kst_wall(ts), "yyyy-MM-dd")


def kst_time_str(ts) -> Column:
    return F.date_format(kst_wall(ts), "HH:mm:ss")


def kst_hour(ts) -> Column:
    return F.hour(kst_wall(ts))


def article_time(pub_date, pub_time) -> Column:
    """Rebuild the stored publication time as TIMESTAMP_NTZ.

    ``pub_date || ' ' || pub_time`` must read exactly ``yyyy-MM-dd HH:mm:ss``
    and name a real calendar time; anything else (either part NULL, ``nan``,
    ``2026-13-40``, ``2026/11/03``) gives NULL.
    """
    s = F.concat(_col(pub_date), F.lit(" "), _col(pub_time))

    def part(i):
        return F.regexp_extract(s, _STRICT_DATETIME_RE, i).cast("int")

    made = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6).cast("decimal(8,6)"))
    return F.when(s.rlike(_STRICT_DATETIME_RE), made)


def hours_between(later, earlier) -> Column:
    """(later - earlier) in hours as a double, exact to the microsecond."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3_600_000_000.0)
