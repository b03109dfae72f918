"""Text rendering used by posts and chart labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine lower-case Polish letters and their ASCII foldings, in order.
POLISH_LOWER = "ąćęłńóśźż"
ASCII_FOLDED = "acelnoszz"

# Plain characters and their Unicode mathematical sans-serif bold forms:
# A-Z from U+1D5D4, a-z from U+1D5EE, 0-9 from U+1D7EC.
PLAIN_ALNUM = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ"
               "abcdefghijklmnopqrstuvwxyz"
               "0123456789")
BOLD_ALNUM = ("".join(chr(0x1D5D4 + i) for i in range(26))
              + "".join(chr(0x1D5EE + i) for i in range(26))
              + "".join(chr(0x1D7EC + i) for i in range(10)))

# Characters Python's str.split() treats as white space: the ASCII controls
# TAB LF VT FF CR, the separators U+001C-U+001F, space, NEL, no-break space,
# and the Unicode space separators, line and paragraph separators.
WHITESPACE_CLASS = ("[\\t\\n\\x{0B}\\x{0C}\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}"
                    "\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}"
                    "\\x{202F}\\x{205F}\\x{3000}]")

WATCH_URL_PREFIX = "https://www.youtube.com/watch?v="


def fold_diacritics(text: Column) -> Column:
    """Replace the nine lower-case Polish letters with ASCII; capitals stay."""
    return F.translate(text, POLISH_LOWER, ASCII_FOLDED)


def bold_text(text: Column) -> Column:
    """Map A-Z, a-z and 0-9 to sans-serif bold; other characters stay."""
    return F.translate(text, PLAIN_ALNUM, BOLD_ALNUM)


def category_hashtag(name: Column) -> Column:
    """'#' + name, spaces to '_', then '&' to 'and'."""
    return F.concat(F.lit("#"), F.replace(F.replace(name, F.lit(" "), F.lit("_")),
                                          F.lit("&"), F.lit("and")))


def channel_hashtag(name: Column) -> Column:
    """'#' + name with spaces turned to '_'; '&' is kept."""
    return F.concat(F.lit("#"), F.replace(name, F.lit(" "), F.lit("_")))


def display_label(name: Column) -> Column:
    """Underscores become spaces."""
    return F.replace(name, F.lit("_"), F.lit(" "))


def words(text: Column) -> Column:
    """Pieces of ``text`` between runs of white space, empty pieces dropped."""
    return F.array_remove(F.split(text, WHITESPACE_CLASS + "+"), "")


def wrap_label(text: Column) -> Column:
    """One word per line: white-space runs become a single newline."""
    return F.array_join(words(text), "\n")


def watch_url(video_id: Column) -> Column:
    return F.concat(F.lit(WATCH_URL_PREFIX), video_id)


def media_id(receipt: Column) -> Column:
    """Text after the first 'media_id=' up to the next ',' or ')'; NULL if absent or empty."""
    return F.nullif(F.regexp_extract(receipt, r"media_id=([^,)]*)", 1), F.lit(""))
