"""White-space handling shared by every parsed field."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a field: the Unicode White_Space set
# (tab, LF, VT, FF, CR, space, U+0085, no-break space, ogham space, U+2000-U+200A,
# line and paragraph separators, narrow no-break space, medium math space,
# ideographic space) plus the information separators U+001C-U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (see WHITE_SPACE); NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE))


def clean_field(col: Column | str) -> Column:
    """Strip white space and turn an empty result into NULL."""
    return F.nullif(strip_ws(col), F.lit(""))
