"""Branch label cleaning.

Raw branch labels carry the brand word as a prefix in varying case, with or
without a hyphen or en dash, and with tabs or no-break spaces. Two key rules
exist because the two scoring families clean labels differently:

* the peer key (batch peer study): trim, lower-case, strip the brand prefix,
  collapse whitespace; valid unless empty, ``total`` or without any [a-z0-9];
* the scorecard key (served scorecard): trim, lower-case, collapse whitespace,
  strip the brand prefix, trim, apply aliases (``.`` becomes ``unknown``);
  valid unless empty, ``total``, ``totals``, ``all branches``, ``grand total``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Brand word that prefixes raw branch labels in the exports.
BRAND = "quillo"
# Display form of the brand used in published branch names.
BRAND_DISPLAY = "Quillo"
# Scorecard aliases applied to the cleaned key.
SCORECARD_ALIASES: dict[str, str] = {".": "unknown"}
# Keys that name report rows rather than branches, per scoring family.
SCORECARD_INVALID = ("", "total", "totals", "all branches", "grand total")
PEER_INVALID = ("", "total")


def strip_ws(c: Column) -> Column:
    """Trim Unicode whitespace (tabs, no-break spaces) from both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def collapse_ws(c: Column) -> Column:
    """Collapse every run of Unicode whitespace to one space."""
    return F.regexp_replace(c, r"(?U)\s+", " ")


def _strip_brand(c: Column, brand: str) -> Column:
    return F.regexp_replace(c, r"(?U)^" + brand + r"\s*[-–]?\s*", "")


def peer_key(c: Column, brand: str = BRAND) -> Column:
    """Peer-family join key of a raw branch label."""
    return collapse_ws(_strip_brand(F.lower(strip_ws(c)), brand))


def peer_key_valid(key: Column) -> Column:
    """True for keys that name a branch under the peer rule."""
    return ~key.isin(*PEER_INVALID) & key.rlike("[a-z0-9]")


def scorecard_key(
    c: Column, brand: str = BRAND, aliases: Mapping[str, str] = SCORECARD_ALIASES
) -> Column:
    """Scorecard-family join key of a raw branch label."""
    k = strip_ws(_strip_brand(collapse_ws(F.lower(strip_ws(c))), brand))
    out = k
    for src, dst in aliases.items():
        out = F.when(k == F.lit(src), F.lit(dst)).otherwise(out)
    return out


def scorecard_key_valid(key: Column) -> Column:
    """True for keys that name a branch under the scorecard rule."""
    return key.isNotNull() & ~key.isin(*SCORECARD_INVALID)


def title_case(c: Column) -> Column:
    """Capitalise every letter that follows a non-letter, lower-case the rest.

    ``initcap`` only treats spaces as word breaks; here digits, hyphens and
    apostrophes also start a new word (``o'neil 2b`` becomes ``O'Neil 2B``).
    """
    chars = F.split(c, "")
    return F.array_join(
        F.transform(
            chars,
            lambda ch, i: F.when(
                (i == 0) | ~F.element_at(chars, i).rlike(r"^\p{L}$"), F.upper(ch)
            ).otherwise(F.lower(ch)),
        ),
        "",
    )


def display_name(key: Column, brand_display: str = BRAND_DISPLAY) -> Column:
    """Published branch name: brand plus the title-cased key."""
    return strip_ws(F.concat(F.lit(brand_display + " "), title_case(key)))
