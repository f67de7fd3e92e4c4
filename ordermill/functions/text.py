"""String normalisation helpers."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    length,
    lit,
    nullif,
    octet_length,
    translate,
    trim,
    when,
)

# The Unicode space separators (category Zs). Excludes tabs and line breaks.
SPACE_SEPARATORS = " \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def trim_spaces(text: Column) -> Column:
    """Trim leading and trailing Unicode space separators."""
    # Trimming a character set is several times slower than a plain trim, which is sufficient for ASCII text.
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, trim(text)).otherwise(btrim(text, lit(SPACE_SEPARATORS)))


def ascii_upper(text: Column) -> Column:
    """Convert ASCII letters to upper case, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)
