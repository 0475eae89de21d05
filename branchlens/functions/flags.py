"""Keyword tags on category and item texts (case-insensitive substrings)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings that mark a category as beverage or food.
BEVERAGE_WORDS = ("bev",)
FOOD_WORDS = ("food",)
# Substrings that mark an item as an add-on modifier.
MODIFIER_WORDS = ("extra", "shot", "oat", "almond", "syrup")


def _any_word(c: Column, words) -> Column:
    low = F.lower(c)
    return reduce(lambda acc, w: acc | low.contains(w), words[1:], low.contains(words[0]))


def beverage_flag(c: Column, words=BEVERAGE_WORDS) -> Column:
    return F.coalesce(_any_word(c, words), F.lit(False))


def food_flag(c: Column, words=FOOD_WORDS) -> Column:
    return F.coalesce(_any_word(c, words), F.lit(False))


def modifier_flag(c: Column, words=MODIFIER_WORDS) -> Column:
    return F.coalesce(_any_word(c, words), F.lit(False))
