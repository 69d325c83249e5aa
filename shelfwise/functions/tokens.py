"""Genre and language lists: comma-separated text split into tokens.

All of these are higher-order array expressions evaluated in the JVM; none
needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions._util import as_col

# The characters with the Unicode White_Space property: tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham
# space mark, the spaces from en quad to hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_space(column) -> Column:
    """Text with Unicode white space removed from both ends.

    ``btrim`` with the White_Space characters runs in generated code, several
    times faster than a Unicode-aware regular expression.
    """
    return F.btrim(as_col(column), F.lit(UNICODE_WHITE_SPACE))


def raw_pieces(column, sep: str = ",") -> Column:
    """The pieces between separators, exactly as written (spaces and empties kept).

    ``'A, , B'`` gives ``['A', ' ', ' B']`` and ``''`` gives ``['']``. NULL stays NULL.
    The separator is taken literally.
    """
    return F.split(as_col(column), _literal_pattern(sep))


def stripped_pieces(column, sep: str = ",") -> Column:
    """The pieces with Unicode white space stripped; empty pieces are kept."""
    return F.transform(raw_pieces(column, sep), strip_space)


def exact_tokens(column, sep: str = ",") -> Column:
    """Distinct non-empty stripped pieces, in first-seen order; case is kept.

    A NULL list gives NULL and a blank list gives an empty array.
    """
    return F.array_distinct(F.filter(stripped_pieces(column, sep), lambda t: t != ""))


def _literal_pattern(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
