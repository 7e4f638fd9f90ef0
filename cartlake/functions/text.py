"""Text cleaning: Unicode-aware trim, lower case, title case, full name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

# Characters after which a new word starts in title case (white space too);
# an apostrophe does not start a word.
WORD_BREAKS = r"\[\]{}()/|\\<>!?@\"^#$&~_,.:;*%+\-"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c) -> Column:
    """Remove Unicode white space at both ends; NULL stays NULL."""
    return F.regexp_replace(_col(c), f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$", "")


def lower_text(c) -> Column:
    """Lower case of the trimmed text."""
    return F.lower(trim_text(c))


def title_case(c) -> Column:
    """Title case of the trimmed text.

    The text is split just after every white space or word-break character;
    each piece then starts a word, so its first character is upper-cased and
    the rest lower-cased.
    """
    pieces = F.split(trim_text(c), f"(?<=[{WHITE_SPACE}{WORD_BREAKS}])")
    capitalised = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 2**31 - 1)))
    )
    return F.when(_col(c).isNotNull(), F.array_join(capitalised, ""))


def full_name(first, last) -> Column:
    """First name, one space, last name; NULL when either is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))
