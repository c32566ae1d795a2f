"""Text normalisation expressed as JVM-side column expressions.

Everything here returns a ``Column`` so it stays inside whole-stage codegen;
no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.isspace() set: ASCII tab..CR, the four information separators,
# space, NEL, NBSP, OGHAM SPACE MARK, EN QUAD..HAIR SPACE, LINE and PARAGRAPH
# SEPARATOR, NARROW NBSP, MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
# Java's \s misses most of these, so the class is spelled out.
UNICODE_SPACE_CLASS = (
    "[\\t\\n\\x0b\\f\\r\\x1c-\\x20\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)

# A markup tag: the shortest '<...>' span that holds no line feed.
TAG_PATTERN = "<[^>\\n]*>"

# Precomposed Hangul syllables.
HANGUL_SYLLABLE_PATTERN = "[\\x{ac00}-\\x{d7a3}]"
# Hangul Jamo, compatibility Jamo and syllables.
HANGUL_ANY_PATTERN = "[\\x{1100}-\\x{11ff}\\x{3130}-\\x{318f}\\x{ac00}-\\x{d7a3}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_space(c) -> Column:
    """Collapse runs of Unicode whitespace to one space and trim both ends."""
    collapsed = F.regexp_replace(_col(c), UNICODE_SPACE_CLASS + "+", " ")
    # After collapsing, only a plain space can sit at either end.
    return F.trim(collapsed)


def clean_text(c) -> Column:
    """Feed text as it is stored: NULL becomes '', tags are deleted without
    inserting a space, Unicode whitespace runs become one space, ends trimmed.

    Entities are left alone, and a '<' ... '>' pair on one line is a tag even
    when it is prose (``1 < 2 and 3 > 2`` becomes ``1 2``).
    """
    untagged = F.regexp_replace(F.coalesce(_col(c), F.lit("")), TAG_PATTERN, "")
    return collapse_space(untagged)


def strip_text(c) -> Column:
    """NULL becomes ''; leading and trailing Unicode whitespace is removed and
    the inner text is left unchanged."""
    lead = "^" + UNICODE_SPACE_CLASS + "+"
    # Anchored patterns only: strip the head, then the head of the reversed
    # text, so long bodies are not rescanned at every position for '$'.
    head = F.regexp_replace(F.coalesce(_col(c), F.lit("")), lead, "")
    return F.reverse(F.regexp_replace(F.reverse(head), lead, ""))


def is_blank(c) -> Column:
    """True when the value is NULL or holds only Unicode whitespace."""
    return _col(c).isNull() | _col(c).rlike("^" + UNICODE_SPACE_CLASS + "*$")


def has_hangul_syllable(c) -> Column:
    return F.coalesce(_col(c).rlike(HANGUL_SYLLABLE_PATTERN), F.lit(False))


def has_hangul(c) -> Column:
    """True when the text holds any Hangul letter (Jamo or syllable)."""
    return F.coalesce(_col(c).rlike(HANGUL_ANY_PATTERN), F.lit(False))


def null_as_empty(c) -> Column:
    return F.coalesce(_col(c), F.lit(""))


def match_text(title, summary) -> Column:
    """The text keywords are looked for in: lower(title + ' ' + summary)."""
    return F.lower(F.concat(null_as_empty(title), F.lit(" "), null_as_empty(summary)))
