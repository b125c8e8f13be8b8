"""Text normalization for place names and comments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lowercase accented Portuguese letters and their ASCII equivalents.
_ACCENTED_CHARS = "áàâãéêíóôõúüç"
_UNACCENTED_CHARS = "aaaaeeiooouuc"


def title_case(text: Column) -> Column:
    """Capitalize each run of letters, so `vila d'areia-açu` becomes `Vila D'Areia-Açu`.

    `initcap` alone starts a word only after a blank.
    """
    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+\P{L}*|\P{L}+"), 0)
    return F.array_join(F.transform(tokens, _capitalize), "")


def _capitalize(piece: Column) -> Column:
    return F.concat(
        F.upper(F.substring(piece, 1, 1)), F.lower(F.substr(piece, F.lit(2)))
    )


def fold_case_and_accents(text: Column) -> Column:
    """Convert to lowercase and strip Portuguese accents, for comparing user-entered text."""
    return F.translate(F.lower(F.upper(text)), _ACCENTED_CHARS, _UNACCENTED_CHARS)
