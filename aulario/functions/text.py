"""Name normalization for matching. These expressions only build keys; stored text is unchanged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate, trim, upper, when

from aulario.functions.delimited import reread_as_utf8

# Accented Latin-1 uppercase letters and their unaccented equivalents.
_ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝ"
_UNACCENTED = "AAAAAACEEEEIIIINOOOOOUUUUY"

# Matches ASCII and the UTF-8 bytes of Latin-1 letters and combining accents. Other valid byte pairs
# are excluded as they also occur in correctly decoded text, such as "Í" before a no-break space.
_MOJIBAKE_PATTERN = r"\A(?:[\x00-\x7f]|[\xc2\xc3\xcc][\x80-\xbf])*+\z"


def repair_encoding(text: Column) -> Column:
    """Repair UTF-8 text decoded as Latin-1, as in ``CAÃ\\x91AR``. Other text is unchanged."""
    return when(text.rlike(_MOJIBAKE_PATTERN), reread_as_utf8(text)).otherwise(text)


def folded(name: Column) -> Column:
    """Build a match key ignoring case, accents, Unicode form, punctuation, spacing and mojibake."""
    normalized = translate(upper(repair_encoding(name)), _ACCENTED, _UNACCENTED)
    unaccented = regexp_replace(normalized, r"\p{M}", "")
    return trim(regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " "))
