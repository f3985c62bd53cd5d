"""Column expressions for the text the monitor reads and writes.

Everything here is a plain Spark SQL expression, so it runs inside the JVM
and inside whole-stage code generation wherever Spark allows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space: tab, line feed, vertical tab, form feed, carriage
# return, space, next line, no-break space, ogham space mark, the spaces
# U+2000 to U+200A, line separator, paragraph separator, narrow no-break
# space, medium mathematical space and ideographic space.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# A string whose code points all lie below U+0300 is already in NFC: no such
# character decomposes, and combining marks start at U+0300.  Only strings
# with a higher code point need the (slower, reflective) composition call.
_MAY_NEED_NFC = r"[^\x{0000}-\x{02FF}]"

# Flags in the criticality workbook that mark a set as critical, after
# trimming and upper-casing.
CRITICAL_FLAGS = ("SIM", "S", "TRUE", "1")

# Characters that Markdown alerts escape with a backslash.
_MARKDOWN_SPECIAL = r"([_*\[`\\])"


def nfc(col: Column) -> Column:
    """Unicode NFC of a string column, computed on the JVM with ICU."""
    composed = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), col, F.lit(False)
    )
    return F.when(col.rlike(_MAY_NEED_NFC), composed).otherwise(col)


def trim_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(col, F.lit(WHITE_SPACE_CHARS))


def collapse_space(col: Column) -> Column:
    """Every run of Unicode white space becomes one space: each white-space
    character is mapped to a space with translate, then runs of spaces are
    merged by a plain regular expression."""
    spaced = F.translate(col, WHITE_SPACE_CHARS, " " * len(WHITE_SPACE_CHARS))
    return F.regexp_replace(spaced, " {2,}", " ")


def blank_to_null(col: Column) -> Column:
    """Empty text becomes null; nullif evaluates its argument once."""
    return F.nullif(col, F.lit(""))


def set_name(col: Column) -> Column:
    """Canonical set name: NFC, white-space runs to one space, trimmed,
    upper-cased with accents kept; blank becomes null.

    The composition call is not deterministic in Spark's eyes, so it is never
    shared between references; every step here refers to it exactly once."""
    return blank_to_null(F.upper(F.trim(collapse_space(nfc(col)))))


def flag_text(col: Column) -> Column:
    """A criticality flag as compared: NFC, trimmed and upper-cased."""
    return F.upper(trim_space(nfc(col)))


def is_critical_flag(col: Column) -> Column:
    """True when a workbook flag marks its set critical; null flags are not."""
    return F.coalesce(flag_text(col).isin(*CRITICAL_FLAGS), F.lit(False))


def close_text(col: Column) -> Column:
    """The raw close time trimmed, blank as null."""
    return blank_to_null(trim_space(col))


def parse_wall_time(col: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` text naming a real calendar time into a
    TIMESTAMP_NTZ; any other text gives null."""
    shaped = col.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    return F.when(shaped, col.try_cast("timestamp_ntz"))


def markdown_escape(col: Column) -> Column:
    """Put a backslash before each Markdown special character."""
    return F.regexp_replace(col, _MARKDOWN_SPECIAL, r"\\$1")

