"""Text helpers for the cleaning jobs and the comment filters.

All of them are built-in regular-expression and string functions, so they stay
inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space collapsed by the cleaning jobs: space, tab, LF, VT, FF, CR.
ASCII_WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"

# White space in the Unicode sense, as Python's ``str.split()`` uses it:
# ASCII controls 9-13 and 28-31, space, NEL, no-break space, ogham space mark,
# the en quad to hair space block, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
UNICODE_WHITESPACE_RUN = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)

NON_ASCII = r"[^\x00-\x7F]"
URL = r"https?://\S+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text) -> Column:
    """Legacy cleaning, in this order: collapse white-space runs to one space,
    trim spaces, turn double quotes into single quotes, delete non-ASCII
    characters, lower-case. Deleting after trimming can leave doubled or edge
    spaces, which is kept as the exported data has always had it. Null stays null.
    """
    t = F.regexp_replace(_col(text), ASCII_WHITESPACE_RUN, " ")
    t = F.trim(t)
    t = F.translate(t, '"', "'")
    t = F.regexp_replace(t, NON_ASCII, "")
    return F.lower(t)


def word_count(cleaned, compat: bool = False) -> Column:
    """Maximal runs of non-space characters; 0 for empty text, null for null.

    ``compat=True`` counts the pieces of a split on single spaces instead, as
    the legacy export did: doubled and edge spaces add empty words and an
    empty text is one word.
    """
    c = _col(cleaned)
    if compat:
        return F.size(F.split(c, " ", -1)).cast("int")
    return F.regexp_count(c, F.lit("[^ ]+")).cast("int")


def url_count(text, compat: bool = False) -> Column:
    """Non-overlapping ``http(s)://`` links followed by non-white-space characters.

    ``compat=True`` gives the legacy export's figure, the number of pieces of
    a split on links, which is one more than the number of links.
    """
    c = _col(text)
    n = F.regexp_count(c, F.lit(URL)).cast("int")
    return n + 1 if compat else n


def caps_word_count(text) -> Column:
    """Shouted words: white-space tokens longer than one character that hold an
    upper-case letter and no lower-case or title-case letter. Digits and
    punctuation may appear. Null or empty text gives 0.
    """
    tokens = F.split(F.coalesce(_col(text), F.lit("")), UNICODE_WHITESPACE_RUN)
    shouted = F.filter(
        tokens,
        lambda tok: (F.length(tok) > 1)
        & tok.rlike(r"\p{IsUppercase}")
        & ~tok.rlike(r"[\p{IsLowercase}\p{IsTitlecase}]"),
    )
    return F.size(shouted).cast("int")


def is_moderator_name(author) -> Column:
    """True when the name contains ``moderator`` in any case; false for null.

    This tests the name, not a role: ``not_a_moderator`` matches, ``mod`` does not.
    """
    return F.coalesce(F.lower(_col(author)).contains("moderator"), F.lit(False))


def trim_spaces(text) -> Column:
    """Strip leading and trailing spaces (only U+0020), as the legacy job did."""
    return F.trim(_col(text))


def preview(text, n_chars: int = 100) -> Column:
    """The first ``n_chars`` characters (code points); null stays null."""
    return F.substring(_col(text), 1, n_chars)
