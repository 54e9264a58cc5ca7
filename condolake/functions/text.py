"""Text normalization for matching inconsistently entered names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, reflect, regexp_replace, trim, when


def decompose(text: Column) -> Column:
    """Apply Unicode canonical decomposition (NFD) using the ICU library bundled with Spark."""
    compatibility = lit(False)
    nfd = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, compatibility
    )
    return when(text.isNotNull(), nfd)


def fold_name(name: Column) -> Column:
    """Normalize a name: strip accents, lowercase, and collapse and trim whitespace."""
    unaccented = regexp_replace(decompose(name), r"\p{M}+", "")
    return trim(regexp_replace(lower(unaccented), r"(?U)\s+", " "))
