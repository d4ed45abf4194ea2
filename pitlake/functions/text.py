"""Text normalization for string comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_replace, translate, trim, upper

# Portuguese accented uppercase letters and their ASCII equivalents.
_ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
_UNACCENTED = "AAAAAEEEEIIIIOOOOOUUUUCN"


def folded(text: Column) -> Column:
    """Normalize to single-spaced uppercase words without accents or punctuation; null if empty."""
    unaccented = regexp_replace(
        translate(upper(text), _ACCENTED, _UNACCENTED), r"\p{M}", ""
    )
    return nullif(trim(regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " ")), lit(""))
