"""Normalise manufacturer names and specialty paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters, plus the separators U+001C to U+001F. The highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

UNKNOWN_SPECIALTY = "Unknown"


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Spark's `trim` would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalised(name: Column | str) -> Column:
    """Uppercase and strip a name, so that variants differing in case or padding compare equal."""
    return F.when(_is_unpadded(name), F.upper(name)).otherwise(
        strip_whitespace(F.upper(name))
    )


def top_specialty(path: Column | str) -> Column:
    """Return the first level of a path such as `Doctors|Adult Medicine|Heart Care`, or `Unknown` for null input."""
    level = F.substring_index(path, "|", 1)
    return F.when(_is_unpadded(level), level).otherwise(
        F.coalesce(strip_whitespace(level), F.lit(UNKNOWN_SPECIALTY))
    )


def leaf_specialty(path: Column | str) -> Column:
    """Return the last level of a specialty path, or null for null input."""
    return strip_whitespace(F.substring_index(path, "|", -1))


def _is_unpadded(text: Column | str) -> Column:
    """Return true only if the first and last characters are visible ASCII. This is cheaper than a no-op strip."""
    text = F.col(text) if isinstance(text, str) else text
    return text.between("!", "~") & F.substring(text.cast("binary"), -1, 1).between(
        b"!", b"~"
    )
