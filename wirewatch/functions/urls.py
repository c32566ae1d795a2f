"""URL helpers as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hosts of the Korean security-news outlets in the feed registry. A feed URL
# holding one of them (case-sensitive substring) counts as domestic.
DOMESTIC_DOMAINS = (
    "secu-daily.example.kr",
    "boan-ilbo.example.kr",
    "cert-notice.example.or.kr",
    "hanbit-secu.example.co.kr",
    "jeongbo-news.example.kr",
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_host(url) -> Column:
    """Text after the first '://' up to the first '/', '?', '#' or ':',
    trimmed and lower-cased; NULL when the URL is NULL or has no '://'."""
    u = _col(url)
    sep = F.instr(u, "://")
    rest = u.substr(sep + 3, F.length(u))
    host = F.regexp_extract(rest, "^([^/?#:]*)", 1)
    return F.when(sep > 0, F.lower(F.trim(host)))


def is_domestic(url, domains: Sequence[str] = DOMESTIC_DOMAINS) -> Column:
    """True when the URL contains one of ``domains``, case-sensitively and
    without trimming. An empty list makes every flag false."""
    u = _col(url)
    if not domains:
        return F.lit(False)
    hit = F.lit(False)
    for d in domains:
        hit = hit | F.coalesce(u.contains(d), F.lit(False))
    return hit


def normalize_feed_url(url) -> Column:
    """Registry form of a feed URL: surrounding whitespace trimmed, scheme and
    host (the text before the first '/' after '://') lower-cased, and one
    trailing '/' removed when the path is longer than '/'. Query strings and
    path case are kept."""
    u = F.regexp_replace(_col(url), "^\\s+|\\s+$", "")
    sep = F.instr(u, "://")
    after = u.substr(sep + 3, F.length(u))
    slash = F.instr(after, "/")
    head_len = sep + 2 + F.when(slash > 0, slash - 1).otherwise(F.length(after))
    head = u.substr(F.lit(1), head_len)
    path = F.when(slash > 0, after.substr(slash, F.length(after))).otherwise(F.lit(""))
    path = F.when((F.length(path) > 1) & path.endswith("/"), path.substr(F.lit(1), F.length(path) - 1)).otherwise(path)
    return F.when(sep > 0, F.concat(F.lower(head), path)).otherwise(u)
