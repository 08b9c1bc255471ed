"""Text standardisation as built-in Column expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space (U+2000-U+200A), line separator, paragraph separator,
# narrow no-break space, medium mathematical space, ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A word starts after any character that is not a letter, a decimal digit or an
# apostrophe ("Mary-Jane O'neil", "St.Louis" -> "St.Louis").
_WORD_BREAK = r"(?<=[^\p{L}\p{Nd}'])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (spaces, tabs, newlines...).

    Spark's ``trim`` removes only the space character, so the full set is named.
    """
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def normalize_lower(c: Column | str) -> Column:
    """Trim, then lower-case (labels, e-mails, channels)."""
    return F.lower(trim_text(c))


def normalize_upper(c: Column | str) -> Column:
    """Trim, then upper-case (codes, regions, currencies)."""
    return F.upper(trim_text(c))


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter and every letter after anything but a letter, digit or apostrophe.

    All others become lower case. ``initcap`` only breaks words on spaces ("Mary-jane").
    """
    words = F.split(_col(c), _WORD_BREAK)

    def capitalised(word: Column, place: Column) -> Column:
        # What the text begins with may stand before its first letter: 's-Gravenhage.
        ahead = F.when(place == 0, F.length(F.regexp_extract(word, r"^[^\p{L}]*", 0))).otherwise(0)
        return F.concat(F.upper(F.left(word, ahead + 1)), F.lower(F.substr(word, ahead + 2)))

    return F.array_join(F.transform(words, capitalised), "")


def normalize_title(c: Column | str) -> Column:
    """Trim, then title-case (names, cities)."""
    return title_case(trim_text(c))


def blank_to_default(c: Column | str, default: str) -> Column:
    """Replace NULL or exactly ``''`` by ``default``; applied before any trimming."""
    return F.coalesce(F.nullif(_col(c), F.lit("")), F.lit(default))


def is_blank(c: Column | str) -> Column:
    """True for text that is empty after trimming Unicode white space; NULL stays NULL."""
    return trim_text(c) == F.lit("")


def hierarchy_path(*levels: Column | str, sep: str = " > ") -> Column:
    """Join hierarchy levels with ``sep``; NULL if any level is NULL."""
    parts: list[Column] = []
    for i, level in enumerate(levels):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(level))
    return F.concat(*parts)
