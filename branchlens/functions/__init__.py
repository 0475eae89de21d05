"""Column expressions shared by the jobs: key cleaning, number parsing, math."""

from branchlens.functions.mathx import clip, sdiv, round_half_away
from branchlens.functions.numbers import (
    lenient_number,
    strict_number,
    peer_number,
    plain_number_or_zero,
)
from branchlens.functions.text import (
    BRAND,
    collapse_ws,
    display_name,
    peer_key,
    peer_key_valid,
    scorecard_key,
    scorecard_key_valid,
    strip_ws,
    title_case,
)
from branchlens.functions.flags import beverage_flag, food_flag, modifier_flag

__all__ = [
    "BRAND",
    "beverage_flag",
    "clip",
    "collapse_ws",
    "display_name",
    "food_flag",
    "lenient_number",
    "modifier_flag",
    "peer_key",
    "peer_key_valid",
    "peer_number",
    "plain_number_or_zero",
    "round_half_away",
    "scorecard_key",
    "scorecard_key_valid",
    "sdiv",
    "strict_number",
    "strip_ws",
    "title_case",
]
