"""Text cleaning for club and player spellings.

Providers spell the same club differently (case, doubled spaces, punctuation, accents). Two
expressions compare them:

- ``club_key``: the matching key used to resolve spellings against the club directory.
- ``normalize_name``: the cleaned display form, with a few whole-value aliases.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters other than letters and digits of any script, underscore, white space and hyphen.
# (?U) makes \s match Unicode white space as Python's str methods do.
_DROP = r"(?U)[^\p{L}\p{N}_\s-]"
_SPACES = r"(?U)\s+"

# Whole-value aliases applied after cleaning: cleaned spelling -> canonical form.
CLUB_ALIASES = {
    "manchester united": "man utd",
    "man utd": "man utd",
    "man u": "man utd",
    "tottenham hotspur": "tottenham",
    "spurs": "tottenham",
    "liverpool fc": "liverpool",
    "fc liverpool": "liverpool",
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def club_key(c: str | Column) -> Column:
    """Lower-case, drop punctuation, collapse white space, trim. Null stays null."""
    cleaned = F.regexp_replace(F.lower(_col(c)), _DROP, "")
    return F.trim(F.regexp_replace(cleaned, _SPACES, " "))


def normalize_name(c: str | Column, aliases: dict[str, str] | None = None) -> Column:
    """Strip, drop punctuation, collapse white space, lower-case, then apply whole-value aliases.

    Stripping comes first, so a character dropped at the end can leave a trailing space
    (``"Arsenal *"`` gives ``"arsenal "``), as the cleaning rule prescribes.
    """
    aliases = CLUB_ALIASES if aliases is None else aliases
    stripped = F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
    cleaned = F.lower(F.regexp_replace(F.regexp_replace(stripped, _DROP, ""), _SPACES, " "))
    if not aliases:
        return cleaned
    lookup = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    return F.coalesce(F.element_at(lookup, cleaned), cleaned)
