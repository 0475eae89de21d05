"""Parsing of printed measure text.

Exports print money with thousands separators, ``-`` for zero, ``(5.00)`` for
negatives and ``%`` signs. Three policies are used by the jobs:

* lenient: drop commas and ``%``, keep only digits, ``.`` and ``-``, parse;
  anything unparseable is 0 (so ``(5.00)`` reads as 5 and ``1e3`` as 13);
* strict: drop commas and outer whitespace; only a plain decimal number with
  optional exponent parses, anything else is null;
* plain: a plain number (or nan/infinity words) after trimming, with
  unparseable, NaN and infinite values as 0; thousands separators fail.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from branchlens.functions.text import strip_ws

DECIMAL_RE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_PLAIN_WORDS_RE = r"(?i)^[+-]?(nan|inf|infinity)$"


def lenient_number(c: Column) -> Column:
    s = F.regexp_replace(F.regexp_replace(strip_ws(c), "[,%]", ""), r"[^0-9.\-]", "")
    parsed = F.when(s.isin("", "-", ".", "-."), F.lit(0.0)).otherwise(s.try_cast("double"))
    return F.coalesce(parsed, F.lit(0.0))


def strict_number(c: Column) -> Column:
    s = strip_ws(F.regexp_replace(c, ",", ""))
    return F.when(s.rlike(DECIMAL_RE), s.try_cast("double"))


def peer_number(c: Column) -> Column:
    """Strict parse with failures and nulls as 0 (the peer panel's rule)."""
    v = strict_number(c)
    return F.when(v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")), F.lit(0.0)).otherwise(v)


def plain_number_or_zero(c: Column) -> Column:
    """Sanitise a loaded measure: plain numbers parse; anything else, NaN or inf is 0."""
    s = strip_ws(c.cast("string"))
    v = F.when(s.rlike(DECIMAL_RE) | s.rlike(_PLAIN_WORDS_RE), s.try_cast("double"))
    return F.when(v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")), F.lit(0.0)).otherwise(v)
