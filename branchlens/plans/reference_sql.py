"""Reference SQL for the jobs whose result is fully determined by the rules.

Each constant is a DuckDB query over the tables registered as views under
their names; the test suite runs it and compares it with the Spark job of
the same name. Shared cleaning rules are spelled once below and spliced in.
"""

from __future__ import annotations

# Unicode whitespace, as the key rules trim and collapse it.
_WS = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_DEC = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _collapse(x: str) -> str:
    return f"regexp_replace({x}, '{_WS}+', ' ', 'g')"


def _brand(x: str) -> str:
    return f"regexp_replace({x}, '^quillo{_WS}*[-–]?{_WS}*', '')"


def _peer_key(x: str) -> str:
    return _collapse(_brand(f"lower({_strip(x)})"))


def _peer_valid(k: str) -> str:
    return f"({k} NOT IN ('', 'total') AND regexp_matches({k}, '[a-z0-9]'))"


def _sc_key(x: str, more: str = "") -> str:
    k = _strip(_brand(_collapse(f"lower({_strip(x)})")))
    return f"(CASE {k} WHEN '.' THEN 'unknown' {more} ELSE {k} END)"


def _sc_valid(k: str) -> str:
    return f"({k} NOT IN ('', 'total', 'totals', 'all branches', 'grand total'))"


def _strict(x: str) -> str:
    s = _strip(f"replace({x}, ',', '')")
    return f"(CASE WHEN regexp_full_match({s}, '{_DEC}') THEN TRY_CAST({s} AS DOUBLE) END)"


def _peer_num(x: str) -> str:
    return f"coalesce({_strict(x)}, 0.0)"


def _lenient(x: str) -> str:
    s = f"regexp_replace(regexp_replace({_strip(x)}, '[,%]', '', 'g'), '[^0-9.\\-]', '', 'g')"
    return f"coalesce(CASE WHEN {s} IN ('', '-', '.', '-.') THEN 0.0 ELSE TRY_CAST({s} AS DOUBLE) END, 0.0)"


def _sdiv(a: str, b: str) -> str:
    return f"(CASE WHEN ({b}) = 0 OR ({b}) IS NULL OR ({a}) IS NULL THEN 0.0 ELSE ({a}) / ({b}) END)"


_MONTH_DATE = "strptime(label, '%b_%Y')::DATE"

_PEER_MONTHLY = f"""
peer_monthly AS (
  SELECT {_peer_key('branch')} AS branch_id, {_MONTH_DATE} AS date, {_peer_num('cell')} AS revenue
  FROM (UNPIVOT (SELECT branch, coalesce(COLUMNS('^[a-z]{{3}}_[0-9]{{4}}$'), '') FROM monthly_export)
        ON COLUMNS('^[a-z]{{3}}_[0-9]{{4}}$') INTO NAME label VALUE cell)
  WHERE {_peer_valid(_peer_key('branch'))}
),
monthly_long AS (SELECT branch_id, date, sum(revenue) AS revenue FROM peer_monthly GROUP BY ALL)"""

_PEER_RATIOS = f"""
cat_rows AS (
  SELECT {_peer_key('branch')} AS branch_id, lower({_strip('category')}) AS category,
         {_peer_num('total_cost')} + {_peer_num('total_profit')} AS revenue, {_peer_num('total_profit')} AS profit
  FROM category_export
),
ratios AS (
  SELECT branch_id,
    CASE WHEN sum(revenue) > 0 THEN sum(profit) / sum(revenue) ELSE 0.0 END AS profit_ratio,
    CASE WHEN sum(revenue) > 0 THEN sum(CASE WHEN category = 'food' THEN revenue ELSE 0 END) / sum(revenue) ELSE 0.0 END AS food_share,
    CASE WHEN sum(revenue) > 0 THEN sum(CASE WHEN category = 'beverages' THEN revenue ELSE 0 END) / sum(revenue) ELSE 0.0 END AS beverage_share
  FROM cat_rows GROUP BY branch_id
)"""

_PANEL = f"""WITH {_PEER_MONTHLY}, {_PEER_RATIOS},
panel AS (
  SELECT m.branch_id, m.date, m.revenue,
    m.revenue * coalesce(r.profit_ratio, 0) AS profit,
    m.revenue * coalesce(r.food_share, 0) AS food_revenue,
    m.revenue * coalesce(r.beverage_share, 0) AS beverage_revenue
  FROM monthly_long m LEFT JOIN ratios r USING (branch_id)
)"""

MONTHLY_UNPIVOT_SQL = f"WITH {_PEER_MONTHLY} SELECT branch_id, date, revenue FROM monthly_long"
BRANCH_PROFIT_RATIO_SQL = f"WITH {_PEER_RATIOS} SELECT branch_id, profit_ratio FROM ratios"
CATEGORY_SHARE_PIVOT_SQL = f"WITH {_PEER_RATIOS} SELECT branch_id, food_share, beverage_share FROM ratios"
BRANCH_MONTHLY_PANEL_SQL = f"{_PANEL} SELECT * FROM panel"
PANEL_COVERAGE_SQL = f"""{_PANEL}
SELECT count(*) AS branches, min(n) AS min_months, max(n) AS max_months
FROM (SELECT branch_id, count(DISTINCT date) AS n FROM panel GROUP BY branch_id)"""

_FEATURES = f"""{_PANEL},
agg AS (
  SELECT branch_id, avg(revenue) AS avg_revenue, sum(revenue) AS total_revenue, sum(profit) AS total_profit,
    sum(food_revenue) AS fr, sum(beverage_revenue) AS br, stddev_samp(revenue) AS sd,
    arg_min(revenue, date) AS first_rev, arg_max(revenue, date) AS last_rev
  FROM panel GROUP BY branch_id
),
features AS (
  SELECT branch_id, avg_revenue, total_revenue, total_profit,
    {_sdiv('total_profit', 'total_revenue')} AS margin,
    {_sdiv('last_rev - first_rev', 'first_rev')} AS growth,
    coalesce({_sdiv('sd', 'avg_revenue')}, 0.0) AS volatility,
    {_sdiv('fr', 'total_revenue')} AS food_share,
    {_sdiv('br', 'total_revenue')} AS beverage_share
  FROM agg
)"""
BRANCH_FEATURES_SQL = f"{_FEATURES} SELECT * FROM features"

# ----------------------------------------------------------- scorecard

_LOAD = """
  SELECT {key} AS branch_key, {label} AS {label_name},
    {qty} AS qty, {cost} AS total_cost, {profit} AS total_profit, {price} AS total_price_raw,
    {cost} + {profit} AS revenue_true
  FROM {table} WHERE {valid}"""


def _loaded(table: str, label: str, label_expr: str) -> str:
    return _LOAD.format(
        key=_sc_key("branch"), label=label_expr, label_name=label, qty=_lenient("qty"),
        cost=_lenient("total_cost"), profit=_lenient("total_profit"), price=_lenient("total_price"),
        table=table, valid=_sc_valid(_sc_key("branch")),
    )


_CATS = f"cats AS ({_loaded('category_export', 'category', 'lower(' + _strip('category') + ')')})"
_PRODS = f"prods AS ({_loaded('product_export', 'item', _strip('item'))})"

LOAD_CATEGORY_SUMMARY_SQL = f"WITH {_CATS} SELECT branch_key, category, qty, total_cost, total_profit, total_price_raw, revenue_true FROM cats"
LOAD_PRODUCT_PROFITABILITY_SQL = f"WITH {_PRODS} SELECT branch_key, item, qty, total_cost, total_profit, total_price_raw, revenue_true FROM prods"

_MIX = f"""{_CATS},
mix AS (
  SELECT branch_key, sum(revenue_true) AS total_revenue, sum(total_profit) AS total_profit,
    sum(CASE WHEN contains(lower(category), 'bev') THEN revenue_true ELSE 0 END) AS beverage_revenue,
    sum(CASE WHEN contains(lower(category), 'food') THEN revenue_true ELSE 0 END) AS food_revenue,
    sum(CASE WHEN contains(lower(category), 'bev') THEN total_profit ELSE 0 END) AS beverage_profit,
    sum(CASE WHEN contains(lower(category), 'food') THEN total_profit ELSE 0 END) AS food_profit
  FROM cats GROUP BY branch_key
)"""
CATEGORY_MIX_SQL = f"""WITH {_MIX}
SELECT *, {_sdiv('beverage_revenue', 'total_revenue')} AS beverage_share, {_sdiv('food_revenue', 'total_revenue')} AS food_share,
  {_sdiv('total_profit', 'total_revenue')} AS overall_margin FROM mix"""

_ROLLUP = f"""{_PRODS},
rollup AS (
  SELECT branch_key, item, sum(qty) AS qty, sum(revenue_true) AS revenue, sum(total_profit) AS profit
  FROM prods GROUP BY branch_key, item
),
ranked AS (
  SELECT *, {_sdiv('profit', 'revenue')} AS margin,
    row_number() OVER (PARTITION BY branch_key ORDER BY profit DESC, item ASC) AS rank
  FROM rollup
)"""
PRODUCT_ROLLUP_SQL = f"WITH {_ROLLUP} SELECT branch_key, item, qty, revenue, profit, margin FROM ranked"
TOP_PRODUCTS_SQL = f"WITH {_ROLLUP} SELECT branch_key, rank, item, qty, profit, margin FROM ranked WHERE rank <= 10"
TOP5_PROFIT_SHARE_SQL = f"""WITH {_ROLLUP}
SELECT branch_key, {_sdiv('sum(CASE WHEN rank <= 5 THEN profit ELSE 0 END)', 'sum(profit)')} AS top5_profit_share
FROM ranked GROUP BY branch_key"""
PRODUCT_SUMMARY_SQL = f"""WITH {_PRODS}
SELECT branch_key, sum(total_profit) AS total_profit, sum(revenue_true) AS total_revenue,
  count(DISTINCT item) AS sku_count,
  {_sdiv("sum(CASE WHEN regexp_matches(lower(item), 'extra|shot|oat|almond|syrup') THEN qty ELSE 0 END)", 'sum(qty)')} AS modifier_rate
FROM prods GROUP BY branch_key"""

_POINTS = f"""
sc_cells AS (
  SELECT {_sc_key('branch')} AS branch_key, {_MONTH_DATE} AS date, {_lenient('cell')} AS revenue
  FROM (UNPIVOT (SELECT branch, coalesce(COLUMNS('^[a-z]{{3}}_[0-9]{{4}}$'), '') FROM monthly_export)
        ON COLUMNS('^[a-z]{{3}}_[0-9]{{4}}$') INTO NAME label VALUE cell)
  WHERE {_sc_valid(_sc_key('branch'))}
),
points AS (SELECT branch_key, date, sum(revenue) AS revenue FROM sc_cells GROUP BY ALL)"""
BRANCH_MONTHLY_SERIES_SQL = f"""WITH {_POINTS}
SELECT branch_key, strftime(date, '%Y-%m') AS month, revenue FROM points WHERE revenue <> 0"""

_TREND = f"""{_POINTS},
trend_agg AS (
  SELECT branch_key, count(CASE WHEN revenue <> 0 THEN 1 END) AS n,
    avg(CASE WHEN revenue <> 0 THEN revenue END) AS mean, sum(CASE WHEN revenue <> 0 THEN revenue END) AS total,
    stddev_pop(CASE WHEN revenue <> 0 THEN revenue END) AS sd,
    arg_min(revenue, date) FILTER (WHERE revenue <> 0) AS first_v,
    arg_max(revenue, date) FILTER (WHERE revenue <> 0) AS last_v
  FROM points GROUP BY branch_key
),
trend AS (
  SELECT branch_key, coalesce(mean, 0.0) AS avg_monthly_revenue, coalesce(total, 0.0) AS monthly_revenue_total,
    CASE WHEN n < 2 THEN 0.0 ELSE least(greatest((last_v - first_v) / abs(first_v), -1.0), 2.0) END AS growth_rate,
    CASE WHEN coalesce(mean, 0) = 0 THEN 0.0 ELSE least(greatest(sd / mean, 0.0), 1.5) END AS volatility
  FROM trend_agg
),
drop_agg AS (
  SELECT {_sc_key('branch')} AS branch_key, sum({_lenient('apr_2025')}) AS a, sum({_lenient('jun_2025')}) AS j
  FROM monthly_export WHERE {_sc_valid(_sc_key('branch'))} GROUP BY 1
),
drops AS (
  SELECT branch_key, CASE WHEN a = 0 OR j = 0 THEN 0.0 ELSE least(greatest((a - j) / a, -1.0), 1.0) END AS may_june_drop
  FROM drop_agg
)"""
BRANCH_TREND_FEATURES_SQL = f"WITH {_TREND} SELECT * FROM trend"
BRANCH_PERIOD_DROP_SQL = f"WITH {_TREND} SELECT * FROM drops"

_DATASET = f"""{_TREND}, {_MIX}, {_ROLLUP},
prod AS (
  SELECT branch_key, {_sdiv('sum(CASE WHEN rank <= 5 THEN profit ELSE 0 END)', 'sum(profit)')} AS top5_profit_share,
    count(*) AS sku_count FROM ranked GROUP BY branch_key
),
dataset AS (
  SELECT coalesce(t.branch_key, m.branch_key, p.branch_key) AS branch_key,
    coalesce(t.avg_monthly_revenue, 0.0) AS avg_monthly_revenue,
    coalesce(t.monthly_revenue_total, 0.0) AS monthly_revenue_total,
    coalesce(t.growth_rate, 0.0) AS growth_rate, coalesce(t.volatility, 0.0) AS volatility,
    coalesce(d.may_june_drop, 0.0) AS may_june_drop,
    coalesce({_sdiv('m.total_profit', 'm.total_revenue')}, 0.0) AS overall_margin,
    coalesce({_sdiv('m.beverage_revenue', 'm.total_revenue')}, 0.0) AS beverage_share,
    coalesce({_sdiv('m.food_revenue', 'm.total_revenue')}, 0.0) AS food_share,
    coalesce(p.top5_profit_share, 0.0) AS top5_profit_share,
    coalesce(p.sku_count, 0) AS sku_count,
    coalesce(m.total_revenue, t.monthly_revenue_total, 0.0) AS branch_revenue_est,
    coalesce(m.total_profit, 0.0) AS branch_profit_est
  FROM trend t JOIN drops d USING (branch_key)
  FULL JOIN mix m ON m.branch_key = t.branch_key
  FULL JOIN prod p ON p.branch_key = coalesce(t.branch_key, m.branch_key)
)"""
BRANCH_DATASET_SQL = f"WITH {_DATASET} SELECT * FROM dataset"


def _c(x: str) -> str:
    return f"least(greatest({x}, 0.0), 1.0)"


HEALTH_ABSOLUTE_SQL = f"""WITH {_DATASET}
SELECT branch_key, least(greatest(100 * (0.35 * {_c('overall_margin / 0.40')} + 0.25 * {_c('(growth_rate + 0.20) / 0.40')}
  + 0.20 * {_c('1 - volatility / 0.40')} + 0.10 * {_c('1 - abs(beverage_share - 0.5) / 0.5')}
  + 0.10 * {_c('1 - top5_profit_share')}), 0.0), 100.0) AS health_score
FROM dataset"""

_RAW = """raw_branches AS (
  SELECT branch AS raw FROM monthly_export UNION SELECT branch FROM category_export UNION SELECT branch FROM product_export
)"""
BRANCH_FILTER_VALID_SQL = f"""WITH {_RAW}
SELECT raw, {_peer_valid(_peer_key('raw'))} AS peer_valid, {_sc_valid(_sc_key('raw'))} AS scorecard_valid FROM raw_branches"""

KEYWORD_FLAGS_SQL = """
SELECT DISTINCT kind, text, contains(lower(text), 'bev') AS beverage, contains(lower(text), 'food') AS food,
  regexp_matches(lower(text), 'extra|shot|oat|almond|syrup') AS modifier
FROM (SELECT 'category' AS kind, category AS text FROM category_export
      UNION ALL SELECT 'item', item FROM product_export)"""

_TEXTS = """texts AS (
  SELECT DISTINCT raw FROM (
    SELECT unnest([jan_2025, feb_2025, mar_2025, apr_2025, may_2025, jun_2025, jul_2025, aug_2025, sep_2025,
                   oct_2025, nov_2025, dec_2025, jan_2026, total_2025, total_2026, total]) AS raw FROM monthly_export
    UNION ALL SELECT unnest([qty, total_price, total_cost, total_cost_pct, total_profit, total_profit_pct]) FROM category_export
    UNION ALL SELECT unnest([qty, total_price, total_cost, total_cost_pct, total_profit, total_profit_pct]) FROM product_export
  ) WHERE raw IS NOT NULL
)"""
MEASURES_CLEAN_LENIENT_SQL = f"WITH {_TEXTS} SELECT raw, {_lenient('raw')} AS value FROM texts"
MEASURES_CLEAN_STRICT_SQL = f"WITH {_TEXTS} SELECT raw, {_strict('raw')} AS value FROM texts"

# --------------------------------------------------------------- bundles

_CURRENT = """current AS (
  SELECT branch_id, item_id, month, arg_max(units_sold, reported_at) AS units_sold,
    arg_max(revenue, reported_at) AS revenue, arg_max(cost, reported_at) AS cost, max(reported_at) AS reported_at
  FROM item_sales GROUP BY ALL
)"""
ITEM_SALES_CURRENT_SQL = f"WITH {_CURRENT} SELECT * FROM current"

ITEM_UNIT_ECONOMICS_SQL = """
WITH e AS (
  SELECT *, CASE WHEN units_sold <> 0 THEN revenue / units_sold END AS p,
    CASE WHEN units_sold <> 0 THEN cost / units_sold END AS uc FROM item_sales
)
SELECT branch_id, item_id, month, coalesce(units_sold, 0.0) AS units_sold, coalesce(revenue, 0.0) AS revenue,
  coalesce(cost, 0.0) AS cost, reported_at, coalesce(p, 0.0) AS price, coalesce(uc, 0.0) AS unit_cost,
  coalesce(p - uc, 0.0) AS unit_profit, coalesce(CASE WHEN p <> 0 THEN (p - uc) / p END, 0.0) AS unit_margin
FROM e"""

_BASKETS = """baskets AS (
  SELECT branch_id, receipt_id, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
  FROM receipt_lines WHERE item_id IS NOT NULL GROUP BY branch_id, receipt_id
)"""
BASKETS_SQL = f"WITH {_BASKETS} SELECT branch_id, receipt_id::VARCHAR AS basket_id, items FROM baskets"

_MEMBERS = """members AS (SELECT DISTINCT branch_id, receipt_id, item_id::VARCHAR AS item FROM receipt_lines WHERE item_id IS NOT NULL),
n_b AS (SELECT branch_id, count(DISTINCT receipt_id) AS n FROM members GROUP BY branch_id),
n_i AS (SELECT branch_id, item, count(*) AS n FROM members GROUP BY ALL)"""
PAIR_SUPPORT_LIFT_SQL = f"""WITH {_MEMBERS},
n_p AS (
  SELECT x.branch_id, x.item AS a, y.item AS b, count(*) AS n
  FROM members x JOIN members y ON x.branch_id = y.branch_id AND x.receipt_id = y.receipt_id AND x.item < y.item
  GROUP BY ALL
)
SELECT p.branch_id, p.a, p.b, p.n / nb.n AS support, p.n * nb.n / (ia.n * ib.n::DOUBLE) AS lift
FROM n_p p JOIN n_b nb USING (branch_id)
JOIN n_i ia ON ia.branch_id = p.branch_id AND ia.item = p.a
JOIN n_i ib ON ib.branch_id = p.branch_id AND ib.item = p.b"""
RECEIPT_PAIRS_STREAM_SQL = PAIR_SUPPORT_LIFT_SQL

_ROLL = f"""{_CURRENT},
roll AS (
  SELECT branch_id, item_id::VARCHAR AS item_id, sum(coalesce(units_sold, 0)) AS units,
    sum(coalesce(revenue, 0)) AS revenue, sum(coalesce(cost, 0)) AS cost
  FROM current GROUP BY ALL
),
econ AS (
  SELECT *, {_sdiv('revenue', 'units')} AS price, {_sdiv('cost', 'units')} AS cu FROM roll
),
econ2 AS (SELECT *, {_sdiv('price - cu', 'price')} AS unit_margin FROM econ),
cuts AS (
  SELECT branch_id, quantile_cont(units, 0.3) AS slow_cut, quantile_cont(units, 0.7) AS anchor_cut
  FROM econ2 GROUP BY branch_id
),
slow AS (SELECT e.*, c.slow_cut AS threshold FROM econ2 e JOIN cuts c USING (branch_id) WHERE units <= slow_cut),
anchors AS (
  SELECT * FROM (
    SELECT e.*, units * unit_margin AS strength,
      row_number() OVER (PARTITION BY branch_id ORDER BY units * unit_margin DESC, item_id ASC) AS rank
    FROM econ2 e JOIN cuts c USING (branch_id) WHERE units >= anchor_cut AND unit_margin >= 0.10
  ) WHERE rank <= 30
)"""
SLOW_SELLERS_SQL = f"WITH {_ROLL} SELECT branch_id, item_id, units, threshold FROM slow"
ANCHOR_ITEMS_SQL = f"WITH {_ROLL} SELECT branch_id, item_id, units, unit_margin, strength, rank FROM anchors"

_CANDS = f"""{_ROLL}, {_MEMBERS},
cands AS (
  SELECT s.branch_id, s.item_id AS slow_id, a.item_id AS anchor_id, s.units AS slow_units, a.units AS anchor_units
  FROM slow s JOIN anchors a ON a.branch_id = s.branch_id AND a.item_id <> s.item_id
),
n_p AS (
  SELECT c.branch_id, c.slow_id, c.anchor_id, count(*) AS n
  FROM cands c JOIN members x ON x.branch_id = c.branch_id AND x.item = c.slow_id
  JOIN members y ON y.branch_id = c.branch_id AND y.receipt_id = x.receipt_id AND y.item = c.anchor_id
  GROUP BY ALL
),
aff AS (
  SELECT c.*, CASE WHEN p.n > 0 THEN p.n / nb.n ELSE 0.0 END AS support,
    CASE WHEN p.n > 0 THEN p.n * nb.n / (si.n * ai.n::DOUBLE) ELSE 1.0 END AS lift
  FROM cands c LEFT JOIN n_p p USING (branch_id, slow_id, anchor_id)
  LEFT JOIN n_b nb USING (branch_id)
  LEFT JOIN n_i si ON si.branch_id = c.branch_id AND si.item = c.slow_id
  LEFT JOIN n_i ai ON ai.branch_id = c.branch_id AND ai.item = c.anchor_id
),
scored AS (SELECT *, 0.5 * anchor_units + 10 * lift + 20 * support - 0.1 * slow_units AS score FROM aff),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY branch_id, slow_id ORDER BY score DESC, anchor_id DESC) AS r FROM scored
  ) WHERE r = 1
),
priced0 AS (
  SELECT b.*, sa.price + an.price AS full_price, sa.cu + an.cu AS full_cost, sa.unit_margin < 0 AS loss_maker
  FROM best b JOIN econ2 sa ON sa.branch_id = b.branch_id AND sa.item_id = b.slow_id
  JOIN econ2 an ON an.branch_id = b.branch_id AND an.item_id = b.anchor_id
),
priced1 AS (
  SELECT *, CASE WHEN 0.85 * full_price > 0 THEN least(0.25, greatest(0.0, 1 - full_cost / (0.85 * full_price))) ELSE 0.0 END AS d0
  FROM priced0
),
priced AS (
  SELECT *, CASE WHEN d0 < 0.01 THEN 0.0 ELSE d0 END AS discount FROM priced1
),
priced2 AS (
  SELECT *, full_price * (1 - discount) AS bundle_price, full_price * (1 - discount) - full_cost AS expected_profit
  FROM priced
),
kept AS (SELECT * FROM priced2 WHERE expected_profit > 0),
suggest AS (
  SELECT branch_id::VARCHAR AS branch_id, anchor_id || '+' || slow_id AS bundle_items,
    round(discount * 100, 1) AS discount_pct, round(bundle_price, 2) AS bundle_price,
    round(expected_profit, 2) AS expected_profit, round(support, 4) AS support, round(lift, 3) AS lift,
    CASE WHEN loss_maker THEN 'Loss-making item covered by bundle' ELSE 'Boost low-seller using strong anchor' END AS reason
  FROM kept
),
top AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY branch_id
      ORDER BY expected_profit + 2 * lift + 50 * support DESC, bundle_items ASC) AS r FROM suggest
  ) WHERE r <= 10
)"""
BUNDLE_CANDIDATES_SQL = f"WITH {_CANDS} SELECT branch_id, slow_id, anchor_id, support, lift, score FROM scored"
BEST_ANCHOR_SQL = f"WITH {_CANDS} SELECT branch_id, slow_id, anchor_id, score, support, lift FROM best"
BUNDLE_PRICING_SQL = f"""WITH {_CANDS}
SELECT branch_id, slow_id, anchor_id, full_price, full_cost, discount, bundle_price, expected_profit, loss_maker FROM kept"""
BUNDLE_SUGGESTIONS_SQL = f"WITH {_CANDS} SELECT * FROM top"
BUNDLES_FOR_BRANCH_SQL = f"""WITH {_CANDS}
SELECT branch_id, bundle_items, discount_pct, bundle_price, expected_profit, reason, lift, support FROM top WHERE branch_id = '7'"""

# --------------------------------------------------------------- reports

REPORT_HEADERS_SQL = f"""
SELECT file_name, (pos - 1)::INT AS position,
  CASE WHEN {_strip('cell')} = '' THEN NULL ELSE {_strip('cell')} END AS name
FROM (
  SELECT file_name, unnest(cells) AS cell, unnest(range(1, len(cells) + 1)) AS pos FROM (
    SELECT file_name, cells FROM category_report WHERE line_no = 4
    UNION ALL SELECT file_name, cells FROM item_report WHERE line_no = 4
    UNION ALL SELECT file_name, cells FROM group_report WHERE line_no = 4)
)"""

CATEGORY_REPORT_BODY_SQL = f"""
SELECT file_name, line_no, list_filter(cells, lambda c, i: i - 1 NOT IN (3, 7, 9)) AS cells
FROM (SELECT *, {_strip('cells[1]')} AS c0 FROM category_report)
WHERE line_no > 4 AND c0 IS NOT NULL AND c0 <> '' AND NOT regexp_full_match(c0, '[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{2}}')
  AND lower(c0) <> 'category' AND NOT starts_with(c0, 'REP')"""


_MONTH_NAMES = "['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december']"
_YEAR = "^(19|20)[0-9]{2}$"

_MONTHLY_LONG = f"""
ml_found AS (
  SELECT file_name, line_no, cells,
    list_filter(
      list_transform(range(1, len(cells) + 1),
        lambda i: {{'pos': i - 1, 'month': list_position({_MONTH_NAMES}, lower({_strip('cells[i]')}))}}),
      lambda s: s.month IS NOT NULL) AS found
  FROM monthly_report
),
ml_maps AS (
  SELECT *, CASE WHEN len(list_distinct(list_transform(found, lambda s: s.month))) >= 3 THEN found END AS own_map
  FROM ml_found
),
ml_carry AS (
  SELECT *, last_value(own_map IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS month_map
  FROM ml_maps
),
ml_year AS (
  SELECT *, TRY_CAST({_strip('cells[list_filter(range(1, len(cells) + 1), lambda i: regexp_full_match(coalesce(' + _strip('cells[i]') + ", ''), '" + _YEAR + "') AND NOT list_contains(list_transform(coalesce(month_map, []), lambda s: s.pos), i - 1))[1]]")} AS INT) AS year_here,
    {_strip("list_filter(cells, lambda c: regexp_matches(coalesce(c, ''), '(?i)\\bquillo\\b'))[1]")} AS branch
  FROM ml_carry
),
ml_lines AS (
  SELECT *, last_value(year_here IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS year
  FROM ml_year
),
ml_long AS (
  SELECT branch, year, m.month AS month,
    coalesce(CASE WHEN v IN ('', '-', '.', '-.') THEN 0.0 ELSE TRY_CAST(v AS DOUBLE) END, 0.0) AS value
  FROM (
    SELECT branch, year, unnest(month_map) AS m, cells FROM ml_lines
    WHERE own_map IS NULL AND year IS NOT NULL AND month_map IS NOT NULL AND branch IS NOT NULL
  ), LATERAL (SELECT regexp_replace(coalesce(cells[m.pos + 1], ''), '[^0-9.\\-]', '', 'g') AS v)
)"""
MONTHLY_REPORT_LONG_SQL = f"WITH {_MONTHLY_LONG} SELECT branch, year, month::INT AS month, value FROM ml_long"
MONTHLY_WINDOW_SUM_SQL = f"""WITH {_MONTHLY_LONG}
SELECT lower({_strip("regexp_replace(" + _strip('branch') + ", '(?i)^quillo" + _WS + "*-?" + _WS + "*', '')")}) AS branch,
  make_date(year, month, 1) AS month, sum(value) AS revenue
FROM ml_long WHERE make_date(year, month, 1) BETWEEN DATE '2025-01-01' AND DATE '2026-01-01'
GROUP BY ALL"""

ITEM_REPORT_NUMERIC_COLUMNS_SQL = f"""
WITH hdr AS (SELECT file_name, cells AS header FROM item_report WHERE line_no = 4),
body AS (
  SELECT r.file_name, r.cells, h.header FROM item_report r JOIN hdr h USING (file_name)
  WHERE r.line_no > 4 AND NOT coalesce(
    contains(r.cells[1], 'Page') OR contains(r.cells[1], 'REP_') OR contains(r.cells[1], 'Copyright')
    OR regexp_full_match({_strip('r.cells[1]')}, '[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{2}}')
    OR {_strip('r.cells[1]')} = {_strip('h.header[1]')}, false)
),
cells AS (
  SELECT file_name, header, unnest(range(1, len(cells) + 1)) AS pos, unnest(cells) AS cell FROM body
)
SELECT file_name, {_strip('any_value(header)[pos]')} AS "column", count({_strict('cell')}) > 0 AS numeric
FROM cells WHERE pos > 1 GROUP BY file_name, pos HAVING count(cell) > 0"""

PANEL_SANITIZE_SQL = f"""
SELECT branch, category, {', '.join(
    "coalesce(CASE WHEN regexp_full_match(" + _strip(c) + ", '" + _DEC + "') THEN CASE WHEN isfinite(TRY_CAST(" + _strip(c) + " AS DOUBLE)) THEN TRY_CAST(" + _strip(c) + " AS DOUBLE) END END, 0.0) AS " + c
    for c in ("qty", "total_price", "total_cost", "total_cost_pct", "total_profit", "total_profit_pct"))}
FROM category_export"""


def _title(x: str) -> str:
    chars = f"string_split({x}, '')"
    return (
        f"array_to_string(list_transform(range(1, len({chars}) + 1), lambda i: CASE WHEN i = 1 OR NOT "
        f"regexp_full_match({chars}[i - 1], '\\pL') THEN upper({chars}[i]) ELSE lower({chars}[i]) END), '')"
    )


BRANCH_KEYS_SQL = f"""WITH {_RAW}
SELECT raw, {_sc_key('raw')} AS branch_key, {_strip("'Quillo ' || " + _title(_sc_key('raw')))} AS branch FROM raw_branches"""

_LOAD_MONTHLY_COLS = ", ".join(
    f"{_lenient(m)} AS {m}"
    for m in ("jan_2025", "feb_2025", "mar_2025", "apr_2025", "may_2025", "jun_2025", "jul_2025", "aug_2025",
              "sep_2025", "oct_2025", "nov_2025", "dec_2025", "jan_2026")
)
_LOADED_KEY = _sc_key("branch", "WHEN 'alay' THEN 'aley'")
LOAD_MONTHLY_SALES_SQL = f"""
SELECT branch AS branch_raw, {_LOAD_MONTHLY_COLS}, total_2025, total_2026, total,
  {_LOADED_KEY} AS branch_key, {_strip("'Quillo ' || " + _title(_LOADED_KEY))} AS branch
FROM monthly_export WHERE {_sc_valid(_LOADED_KEY)}"""

_STRUCT = ("overall_margin", "growth_rate", "volatility", "beverage_share", "top5_profit_share")
IMPUTE_MEDIAN_SQL = f"""WITH {_DATASET},
med AS (SELECT {', '.join(f'median({c}) AS {c}' for c in _STRUCT)} FROM dataset)
SELECT d.branch_key, {', '.join(f'coalesce(d.{c}, m.{c}, 0.0) AS {c}' for c in _STRUCT)} FROM dataset d, med m"""
STANDARDIZE_FEATURES_SQL = f"""WITH {_DATASET},
st AS (SELECT {', '.join(f'avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}' for c in _STRUCT)} FROM dataset)
SELECT d.branch_key, {', '.join(f'CASE WHEN s_{c} = 0 OR s_{c} IS NULL THEN 0.0 ELSE (d.{c} - m_{c}) / s_{c} END AS {c}' for c in _STRUCT)}
FROM dataset d, st"""


_ALIASES = {
    "branch": ("branch", "store", "location"),
    "category": ("category",),
    "item": ("item", "product", "description", "itemdescription"),
    "qty": ("qty", "quantity"),
    "total_cost": ("totalcost", "cost"),
    "total_profit": ("totalprofit", "profit"),
    "total_price": ("totalprice", "revenue", "totalamount"),
}
_CANONICALS = {
    "monthly_export": ("branch",),
    "category_export": ("branch", "category", "qty", "total_cost", "total_profit", "total_price"),
    "product_export": ("branch", "item", "qty", "total_cost", "total_profit", "total_price"),
}


def _conform_rows() -> str:
    rows = []
    for table, canonicals in _CANONICALS.items():
        for c in canonicals:
            names = _ALIASES[c] + (("price",) if table == "product_export" and c == "total_price" else ())
            rows.append(f"('{table}', '{c}', {list(names)})")
    return ", ".join(rows)


CONFORM_COLUMNS_SQL = f"""
WITH wanted(table_name, canonical, aliases) AS (VALUES {_conform_rows()}),
cols AS (
  SELECT table_name, column_name, ordinal_position,
    regexp_replace(lower(column_name), '[^a-z0-9]+', '', 'g') AS norm
  FROM information_schema.columns WHERE table_name IN ('monthly_export', 'category_export', 'product_export')
)
SELECT w.table_name, w.canonical, arg_min(c.column_name, c.ordinal_position) AS source
FROM wanted w LEFT JOIN cols c ON c.table_name = w.table_name AND list_contains(w.aliases, c.norm)
GROUP BY w.table_name, w.canonical"""

_PEER_COLS = ("avg_revenue", "total_revenue", "total_profit", "margin", "growth", "volatility", "food_share", "beverage_share")
FEATURE_DESCRIBE_SQL = f"""{_FEATURES},
longf AS (
  SELECT name AS "column", x FROM features,
  LATERAL (SELECT unnest([{', '.join(repr(c) for c in _PEER_COLS)}]) AS name,
                  unnest([{', '.join(_PEER_COLS)}]) AS x)
),
nums AS (
  SELECT "column", count(x) AS count, avg(x) AS mean, CASE WHEN count(x) > 1 THEN stddev_samp(x) END AS std,
    min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
    max(x) AS max, NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS freq
  FROM longf GROUP BY "column"
),
freqs AS (SELECT branch_id, count(*) AS n FROM features GROUP BY branch_id),
txt AS (
  SELECT 'branch_id' AS "column", sum(n)::BIGINT AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std,
    NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max,
    count(*)::BIGINT AS "distinct", arg_min(branch_id, (-n, branch_id)) AS top, max(n)::BIGINT AS freq
  FROM freqs
)
SELECT * FROM nums UNION ALL SELECT * FROM txt"""


_CAT_BODY = f"""
cat_body AS (
  SELECT file_name, line_no, list_filter(cells, lambda c, i: i - 1 NOT IN (3, 7, 9)) AS cells
  FROM (SELECT *, {_strip('cells[1]')} AS c0 FROM category_report)
  WHERE line_no > 4 AND c0 IS NOT NULL AND c0 <> '' AND NOT regexp_full_match(c0, '[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{2}}')
    AND lower(c0) <> 'category' AND NOT starts_with(c0, 'REP')
)"""
CATEGORY_REPORT_TO_TIDY_SQL = f"""WITH {_CAT_BODY},
lab AS (SELECT *, cells[1] AS label, contains(lower(cells[1]), 'quillo') AS is_branch FROM cat_body),
carried AS (
  SELECT *, last_value(CASE WHEN is_branch THEN label END IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM lab
)
SELECT lower({_strip("regexp_replace(" + _strip('b') + ", '(?i)^quillo" + _WS + "*[-–]?" + _WS + "*', '')")}) AS "Branch",
  lower({_strip('label')}) AS "Category", cells[2] AS "Qty", cells[3] AS "Total Price", cells[4] AS "Total Cost",
  cells[5] AS "Total Cost %", cells[6] AS "Total Profit", cells[7] AS "Total Profit %"
FROM carried WHERE NOT is_branch AND NOT contains(lower(label), 'total')"""

def _context_col(tag: str) -> str:
    value = _strip("regexp_extract(label, '^[^:]*:\\s*(.*)$', 1)")
    return (
        f"last_value(CASE WHEN starts_with(label, '{tag}:') THEN {value} END IGNORE NULLS) "
        f'OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS "{tag}"'
    )


_CONTEXT_COLS = ", ".join(_context_col(t) for t in ("Branch", "Division", "Group"))

_GROUP_LINES = f"""
g_body AS (
  SELECT file_name, line_no, cells, {_strip('cells[1]')} AS label FROM group_report
  WHERE line_no > 4 AND NOT coalesce({_strip('cells[1]')} IS NULL OR {_strip('cells[1]')} = ''
    OR contains({_strip('cells[1]')}, 'Page') OR contains({_strip('cells[1]')}, 'REP_')
    OR regexp_full_match({_strip('cells[1]')}, '[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{2}}')
    OR {_strip('cells[1]')} = 'Description', false)
),
g_lines AS (
  SELECT *,
    {_CONTEXT_COLS},
    {_strict('cells[len(cells) - 1]')} AS "Qty", {_strict('cells[len(cells)]')} AS "Total Amount"
  FROM g_body
)"""
GROUP_REPORT_ITEMS_SQL = f"""WITH {_GROUP_LINES}
SELECT "Branch", "Division", "Group", label AS "Item", "Qty", "Total Amount" FROM g_lines
WHERE NOT regexp_matches(label, '^(Branch|Division|Group):') AND NOT starts_with(label, 'Total by')
  AND "Qty" IS NOT NULL AND "Total Amount" IS NOT NULL"""
GROUP_REPORT_TOTALS_SQL = f"""WITH {_GROUP_LINES}
SELECT CASE WHEN contains(label, 'Group') THEN 'Group' WHEN contains(label, 'Division') THEN 'Division'
    WHEN contains(label, 'Branch') THEN 'Branch' END AS "Level",
  CASE WHEN contains(label, ':') THEN {_strip("string_split(label, ':')[-1]")} END AS "Name",
  "Branch", "Division", "Group", "Qty", "Total Amount"
FROM g_lines WHERE starts_with(label, 'Total by') AND "Qty" IS NOT NULL AND "Total Amount" IS NOT NULL"""

_WIDE_MONTHS = [("Jan", 2025, 1), ("Feb", 2025, 2), ("Mar", 2025, 3), ("Apr", 2025, 4), ("May", 2025, 5),
                ("Jun", 2025, 6), ("Jul", 2025, 7), ("Aug", 2025, 8), ("Sep", 2025, 9), ("Oct", 2025, 10),
                ("Nov", 2025, 11), ("Dec", 2025, 12), ("Jan", 2026, 1)]
_WIDE_COLS = ", ".join(
    f"sum(CASE WHEN month = DATE '{y}-{m:02d}-01' THEN revenue ELSE 0 END) AS \"{a} {y}\"" for a, y, m in _WIDE_MONTHS
)
_Y25 = " + ".join(f'"{a} {y}"' for a, y, _ in _WIDE_MONTHS if y == 2025)
MONTHLY_REPORT_TO_WIDE_SQL = f"""WITH {_MONTHLY_LONG},
ws AS ({MONTHLY_WINDOW_SUM_SQL.replace("WITH " + _MONTHLY_LONG, "")}),
w AS (SELECT branch AS "Branch", {_WIDE_COLS} FROM ws GROUP BY branch),
w2 AS (SELECT *, {_Y25} AS "Total 2025" FROM w),
w3 AS (SELECT *, "Total 2025" + "Jan 2026" AS "Total" FROM w2),
allrows AS (
  SELECT * FROM w3
  UNION ALL SELECT 'total', {', '.join(f'sum("{a} {y}")' for a, y, _ in _WIDE_MONTHS)}, sum("Total 2025"), sum("Total") FROM w3
)
SELECT "Branch", {', '.join(f'round("{a} {y}", 2) AS "{a} {y}"' for a, y, _ in _WIDE_MONTHS)},
  round("Total 2025", 2) AS "Total 2025", round("Total", 2) AS "Total" FROM allrows"""


LOAD_GROUP_TOTALS_SQL = f"""WITH {_GROUP_LINES},
totals AS (
  SELECT CASE WHEN contains(label, 'Group') THEN 'Group' WHEN contains(label, 'Division') THEN 'Division'
      WHEN contains(label, 'Branch') THEN 'Branch' END AS "Level",
    CASE WHEN contains(label, ':') THEN {_strip("string_split(label, ':')[-1]")} END AS "Name",
    "Branch" AS branch_raw, "Division", "Group", "Qty", "Total Amount"
  FROM g_lines WHERE starts_with(label, 'Total by') AND "Qty" IS NOT NULL AND "Total Amount" IS NOT NULL
)
SELECT *, {_sc_key('branch_raw')} AS branch_key, {_strip("'Quillo ' || " + _title(_sc_key('branch_raw')))} AS branch
FROM totals WHERE {_sc_valid(_sc_key('branch_raw'))}"""

ITEM_REPORT_LEVELS_SQL = f"""
WITH hdr AS (SELECT file_name, cells AS header FROM item_report WHERE line_no = 4),
body AS (
  SELECT r.file_name, r.line_no, r.cells, h.header FROM item_report r JOIN hdr h USING (file_name)
  WHERE r.line_no > 4 AND NOT coalesce(
    contains(r.cells[1], 'Page') OR regexp_matches(r.cells[1], '[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{2}}')
    OR contains(r.cells[1], 'REP_') OR contains(r.cells[1], 'Copyright')
    OR {_strip('r.cells[1]')} = {_strip('h.header[1]')}, false)
),
cells AS (SELECT file_name, header, unnest(range(1, len(cells) + 1)) AS pos, unnest(cells) AS cell FROM body),
numcols AS (
  SELECT file_name, pos FROM cells WHERE pos > 1 GROUP BY file_name, pos
  HAVING count(cell) > 0 AND count({_strict('cell')}) > 0
),
lines AS (
  SELECT b.file_name, b.line_no, {_strip('b.cells[1]')} AS label,
    count({_strict('b.cells[n.pos]')}) = 0 AS is_label
  FROM body b LEFT JOIN numcols n ON n.file_name = b.file_name
  GROUP BY b.file_name, b.line_no, b.cells
),
kept AS (SELECT * FROM lines WHERE label IS NOT NULL AND label <> ''),
counted AS (
  SELECT *, sum(is_label::INT) OVER (PARTITION BY file_name ORDER BY line_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
  FROM kept
),
lev AS (
  SELECT *,
    {', '.join(
        "last_value(CASE WHEN is_label AND " + cond + " THEN label END IGNORE NULLS) OVER (PARTITION BY file_name "
        "ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS " + name
        for name, cond in (("L1", "n = 1"), ("L2", "n = 2"), ("L3", "n = 3"), ("L4", "n >= 4")))}
  FROM counted
)
SELECT "L1", "L2", "L3", "L4", label AS "Item" FROM lev WHERE NOT is_label"""


def _carry(expr: str, name: str) -> str:
    return (f"last_value({expr} IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {name}")


ITEM_REPORT_HIERARCHY_SQL = f"""
WITH hdr AS (SELECT file_name, cells AS header FROM item_report WHERE line_no = 4),
body AS (
  SELECT r.file_name, r.line_no, r.cells FROM item_report r JOIN hdr h USING (file_name)
  WHERE r.line_no > 4 AND NOT coalesce(
    contains(r.cells[1], 'Page') OR contains(r.cells[1], 'REP_') OR contains(r.cells[1], 'Copyright')
    OR regexp_full_match({_strip('r.cells[1]')}, '[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{2}}')
    OR {_strip('r.cells[1]')} = {_strip('h.header[1]')}, false)
),
cells AS (SELECT file_name, unnest(range(1, len(cells) + 1)) AS pos, unnest(cells) AS cell FROM body),
numcols AS (
  SELECT file_name, pos FROM cells WHERE pos > 1 GROUP BY file_name, pos
  HAVING count(cell) > 0 AND count({_strict('cell')}) > 0
),
lines AS (
  SELECT b.file_name, b.line_no, {_strip('b.cells[1]')} AS label,
    count({_strict('b.cells[n.pos]')}) = 0 AS is_label
  FROM body b LEFT JOIN numcols n ON n.file_name = b.file_name
  GROUP BY b.file_name, b.line_no, b.cells
),
kinds AS (
  SELECT *, upper({_collapse("replace(label, '-', ' ')")}) AS dept,
    is_label AND starts_with(lower(label), 'quillo') AS is_branch
  FROM lines WHERE label IS NOT NULL AND label <> ''
),
marks AS (
  SELECT *, is_label AND NOT is_branch AND dept IN ('TOTERS', 'TAKE AWAY', 'DINE IN', 'DELIVERY') AS is_dept FROM kinds
),
carried AS (
  SELECT *,
    {_carry("CASE WHEN is_branch THEN {'v': label} END", "br")},
    {_carry("CASE WHEN is_branch THEN {'v': NULL::VARCHAR} WHEN is_dept THEN {'v': " + _title("lower(dept)") + "} END", "dp")},
    {_carry("CASE WHEN is_branch OR is_dept THEN {'v': NULL::VARCHAR} WHEN is_label THEN {'v': label} END", "dv")}
  FROM marks
)
SELECT br.v AS "Branch", dp.v AS "Department", dv.v AS "Division", label AS "Item" FROM carried WHERE NOT is_label"""


BASKETS_WITHOUT_RECEIPTS_SQL = """
WITH sold AS (SELECT branch_id, customer_id, strftime(business_date, '%Y-%m-%d') AS day, item_id::VARCHAR AS item FROM receipt_lines WHERE item_id IS NOT NULL)
SELECT 'customer_day' AS basis, branch_id, customer_id || '_' || day AS basket_id, list_sort(list(DISTINCT item)) AS items
FROM sold WHERE customer_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'day', branch_id, day, list_sort(list(DISTINCT item)) FROM sold GROUP BY ALL"""

ITEM_SALES_TILL_CHECK_SQL = f"""WITH {_CURRENT},
lines AS (SELECT DISTINCT ON (receipt_id, line_no) * FROM receipt_lines WHERE item_id IS NOT NULL),
tills AS (
  SELECT branch_id, item_id, date_trunc('month', business_date)::DATE AS month, sum(qty) AS till_units,
    sum(coalesce(line_amount, 0)) AS till_revenue, 1 AS t
  FROM lines GROUP BY ALL
)
SELECT branch_id, item_id, month, CASE WHEN r IS NULL THEN 'tills' WHEN t IS NULL THEN 'reports' ELSE 'both' END AS found_in,
  till_units, till_revenue, units_sold AS reported_units, revenue AS reported_revenue
FROM tills FULL JOIN (SELECT *, 1 AS r FROM current) USING (branch_id, item_id, month)"""


def _faults(table: str, columns: tuple[str, ...]) -> str:
    keyed = f"SELECT *, {_sc_key('branch')} AS k FROM {table} WHERE {_sc_valid(_sc_key('branch'))}"
    plain = "-?[0-9,]*\\.?[0-9,]*%?"
    cells = " UNION ALL ".join(
        f"""SELECT k, '{c}' AS column_name, CASE WHEN coalesce({_strip(c)}, '') = '' THEN 'missing'
          WHEN {_strip(c)} <> '-' AND NOT (regexp_full_match({_strip(c)}, '{plain}') AND regexp_matches({c}, '[0-9]'))
          THEN 'misread' END AS fault, 1 AS n FROM keyed"""
        for c in columns
    )
    return f"""SELECT '{table}' AS export, k AS branch_key, column_name, fault, sum(n)::BIGINT AS occurrences FROM (
      WITH keyed AS ({keyed}) {cells}
      UNION ALL SELECT k, '*', 'repeated', copies - 1 FROM (SELECT *, count(*) AS copies FROM keyed GROUP BY ALL) WHERE copies > 1
    ) WHERE fault IS NOT NULL GROUP BY ALL"""


_MEASURES = ("qty", "total_cost", "total_profit")
_MONTHS_2025 = tuple(f"{m}_2025" for m in ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"))
SCORECARD_INPUT_FAULTS_SQL = " UNION ALL ".join(
    [_faults("monthly_export", (*_MONTHS_2025, "jan_2026")), _faults("category_export", _MEASURES), _faults("product_export", _MEASURES)]
)

_LATER = "SELECT DISTINCT branch_id, receipt_id, item_id::VARCHAR AS item FROM lines WHERE item_id IS NOT NULL AND business_date >= DATE '2025-10-01'"
BUNDLE_BACKTEST_SQL = f"""WITH lines AS (FROM receipt_lines), later AS ({_LATER}),
made AS (
  WITH item_sales AS (SELECT * FROM memory.main.item_sales WHERE reported_at < DATE '2025-10-01'),
  receipt_lines AS (SELECT * FROM memory.main.receipt_lines WHERE posted_at < DATE '2025-10-01' AND business_date < DATE '2025-10-01'),
  {_CANDS}
  SELECT t.*, k.branch_id AS b, slow_id, anchor_id, full_price * discount AS saved
  FROM top t JOIN kept k ON k.branch_id::VARCHAR = t.branch_id AND anchor_id || '+' || slow_id = bundle_items
),
counted AS (
  SELECT *, (SELECT count(DISTINCT receipt_id) FROM later l WHERE l.branch_id = b) AS n,
    (SELECT count(*) FROM later l WHERE l.branch_id = b AND item = slow_id) AS n_s,
    (SELECT count(*) FROM later l WHERE l.branch_id = b AND item = anchor_id) AS n_a,
    (SELECT count(*) FROM later x JOIN later y USING (branch_id, receipt_id)
     WHERE x.branch_id = b AND x.item = slow_id AND y.item = anchor_id) AS n_ab
  FROM made
)
SELECT branch_id, bundle_items, support, lift, n AS later_baskets, n_ab AS later_together, n_ab / nullif(n, 0) AS later_support,
  n_ab * n / nullif(n_s * n_a::DOUBLE, 0) AS later_lift, n_ab * saved AS discount_given
FROM counted"""


def reference_queries() -> dict[str, str]:
    """Query name -> reference SQL."""
    return {
        "monthly_unpivot": MONTHLY_UNPIVOT_SQL,
        "branch_profit_ratio": BRANCH_PROFIT_RATIO_SQL,
        "category_share_pivot": CATEGORY_SHARE_PIVOT_SQL,
        "branch_monthly_panel": BRANCH_MONTHLY_PANEL_SQL,
        "panel_coverage": PANEL_COVERAGE_SQL,
        "branch_features": BRANCH_FEATURES_SQL,
        "load_category_summary": LOAD_CATEGORY_SUMMARY_SQL,
        "load_product_profitability": LOAD_PRODUCT_PROFITABILITY_SQL,
        "category_mix": CATEGORY_MIX_SQL,
        "product_rollup": PRODUCT_ROLLUP_SQL,
        "top_products": TOP_PRODUCTS_SQL,
        "top5_profit_share": TOP5_PROFIT_SHARE_SQL,
        "product_summary": PRODUCT_SUMMARY_SQL,
        "branch_monthly_series": BRANCH_MONTHLY_SERIES_SQL,
        "branch_trend_features": BRANCH_TREND_FEATURES_SQL,
        "branch_period_drop": BRANCH_PERIOD_DROP_SQL,
        "branch_dataset": BRANCH_DATASET_SQL,
        "health_absolute": HEALTH_ABSOLUTE_SQL,
        "branch_filter_valid": BRANCH_FILTER_VALID_SQL,
        "keyword_flags": KEYWORD_FLAGS_SQL,
        "measures_clean_lenient": MEASURES_CLEAN_LENIENT_SQL,
        "measures_clean_strict": MEASURES_CLEAN_STRICT_SQL,
        "item_sales_current": ITEM_SALES_CURRENT_SQL,
        "item_unit_economics": ITEM_UNIT_ECONOMICS_SQL,
        "baskets": BASKETS_SQL,
        "pair_support_lift": PAIR_SUPPORT_LIFT_SQL,
        "receipt_pairs_stream": RECEIPT_PAIRS_STREAM_SQL,
        "slow_sellers": SLOW_SELLERS_SQL,
        "anchor_items": ANCHOR_ITEMS_SQL,
        "bundle_candidates": BUNDLE_CANDIDATES_SQL,
        "best_anchor": BEST_ANCHOR_SQL,
        "bundle_pricing": BUNDLE_PRICING_SQL,
        "bundle_suggestions": BUNDLE_SUGGESTIONS_SQL,
        "bundles_for_branch": BUNDLES_FOR_BRANCH_SQL,
        "report_headers": REPORT_HEADERS_SQL,
        "category_report_body": CATEGORY_REPORT_BODY_SQL,
        "monthly_report_long": MONTHLY_REPORT_LONG_SQL,
        "monthly_window_sum": MONTHLY_WINDOW_SUM_SQL,
        "item_report_numeric_columns": ITEM_REPORT_NUMERIC_COLUMNS_SQL,
        "panel_sanitize": PANEL_SANITIZE_SQL,
        "branch_keys": BRANCH_KEYS_SQL,
        "load_monthly_sales": LOAD_MONTHLY_SALES_SQL,
        "impute_median": IMPUTE_MEDIAN_SQL,
        "standardize_features": STANDARDIZE_FEATURES_SQL,
        "conform_columns": CONFORM_COLUMNS_SQL,
        "feature_describe": FEATURE_DESCRIBE_SQL,
        "category_report_to_tidy": CATEGORY_REPORT_TO_TIDY_SQL,
        "group_report_items": GROUP_REPORT_ITEMS_SQL,
        "group_report_totals": GROUP_REPORT_TOTALS_SQL,
        "monthly_report_to_wide": MONTHLY_REPORT_TO_WIDE_SQL,
        "load_group_totals": LOAD_GROUP_TOTALS_SQL,
        "item_report_levels": ITEM_REPORT_LEVELS_SQL,
        "item_report_hierarchy": ITEM_REPORT_HIERARCHY_SQL,
        "baskets_without_receipts": BASKETS_WITHOUT_RECEIPTS_SQL,
        "item_sales_till_check": ITEM_SALES_TILL_CHECK_SQL,
        "scorecard_input_faults": SCORECARD_INPUT_FAULTS_SQL,
        "bundle_backtest": BUNDLE_BACKTEST_SQL,
    }
