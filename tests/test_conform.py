import pytest

from branchlens.sources.conform import find_column, require_columns


def test_the_leftmost_matching_column_wins():
    assert find_column(["x", "Cost", "Total Cost"], ["total cost", "cost"]) == "Cost"
    assert find_column(["total_cost_pct", "total_cost"], ["total cost"]) == "total_cost"
    assert find_column(["a", "b"], ["c"]) is None


def test_missing_required_columns_are_named():
    with pytest.raises(ValueError, match="total_profit"):
        require_columns(["branch", "category", "cost"], "category_export", ["branch", "total_cost", "total_profit"])
