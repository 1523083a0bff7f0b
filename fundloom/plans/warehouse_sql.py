"""Reference SQL (DuckDB dialect) stating what the warehouse jobs return.

Each constant is an independent statement of one job's result over the
tables registered as views under their own names; the tests compare the
Spark job with it.
"""

TRADES_ONCE = "(SELECT * FROM fund_trades QUALIFY row_number() OVER (PARTITION BY trd_st_trx_serialno) = 1)"

TRADE_TYPE_DICT = """(SELECT dk_system_of_src, trim(src_dict_code) AS src, min(dict_code) AS dict_code,
        arg_min(shr_chg_dir, dict_code) AS shr_chg_dir, arg_min(income_rule, dict_code) AS income_rule
   FROM code_dict WHERE dict_type = 'TRADE_TYPE' GROUP BY 1, 2)"""

TRADE_DEDUP_STAGING_SQL = """
SELECT trd_st_trx_serialno, any_value(cserialno) AS cserialno, any_value(dk_system_of_sdata) AS dk_system_of_sdata,
       any_value(ta_cfm_date) AS ta_cfm_date, any_value(load_time) AS load_time, count(*) AS copies
FROM fund_trades GROUP BY trd_st_trx_serialno
"""


def _code(col: str, dict_type: str) -> str:
    return f"""CASE WHEN t.{col} IS NULL THEN NULL ELSE coalesce(
        (SELECT min(d.dict_code) FROM code_dict d WHERE d.dict_type = '{dict_type}'
           AND d.dk_system_of_src = t.dk_system_of_sdata AND trim(d.src_dict_code) = trim(t.{col})),
        '~' || trim(t.{col})) END"""


TRADE_CODE_TRANSLATE_SQL = f"""
SELECT t.trd_st_trx_serialno, {_code('business_code', 'TRADE_TYPE')} AS trade_type,
       {_code('dk_share_type', 'SHARE_TYPE')} AS share_type, {_code('dk_cust_type', 'CUST_TYPE')} AS cust_type,
       {_code('dk_bonus_type', 'BONUS_TYPE')} AS bonus_type
FROM {TRADES_ONCE} t
"""

TRADE_CLASSIFY_SQL = f"""
WITH t AS (SELECT t.*, {_code('business_code', 'TRADE_TYPE')} AS trade_type FROM {TRADES_ONCE} t)
SELECT t.trd_st_trx_serialno, t.trade_type, d.shr_chg_dir::INT AS shr_chg_dir, d.income_rule::INT AS income_rule,
       CASE WHEN t.trade_type IN ('120','122','137','139') THEN 'purchase'
            WHEN t.trade_type IN ('124','142') THEN 'redemption'
            WHEN t.trade_type = '143' THEN 'dividend'
            WHEN t.trade_type IN ('127','98') THEN 'transfer_in'
            WHEN t.trade_type IN ('128','99') THEN 'transfer_out'
            WHEN t.trade_type = '138' THEN 'switch_out'
            WHEN t.trade_type IN ('159','160') THEN 'plan_event'
            ELSE 'other' END AS class,
       t.dk_saletran_status = '0000' AS is_success
FROM t LEFT JOIN {TRADE_TYPE_DICT} d ON d.dk_system_of_src = t.dk_system_of_sdata AND d.src = trim(t.business_code)
"""

TRADE_OUTLET_ASSIGN_SQL = f"""
WITH t AS (SELECT trd_st_trx_serialno, agencyno, netno, ta_cfm_date,
                  CASE WHEN netno IS NOT NULL AND length(netno) >= 7
                       THEN agencyno || '.' || substr(netno, 4, 4) || '..' END AS okey,
                  agencyno || '...' AS rkey
           FROM {TRADES_ONCE}),
n AS (SELECT node_code, sk_node, effective_from, effective_to FROM org_tree WHERE dk_tree = 'CHANNEL')
SELECT trd_st_trx_serialno,
       coalesce((SELECT min(sk_node) FROM n WHERE n.node_code = t.okey AND t.ta_cfm_date BETWEEN n.effective_from AND n.effective_to),
                (SELECT min(sk_node) FROM n WHERE n.node_code = t.rkey AND t.ta_cfm_date BETWEEN n.effective_from AND n.effective_to),
                -1) AS sk_outlet,
       CASE WHEN (SELECT min(sk_node) FROM n WHERE n.node_code = t.okey AND t.ta_cfm_date BETWEEN n.effective_from AND n.effective_to) IS NOT NULL THEN 'outlet'
            WHEN (SELECT min(sk_node) FROM n WHERE n.node_code = t.rkey AND t.ta_cfm_date BETWEEN n.effective_from AND n.effective_to) IS NOT NULL THEN 'root'
            ELSE 'none' END AS level
FROM t
"""

FIRST_TRADE_OUTLET_SQL = f"""
WITH f AS (SELECT sk_tradeacco_reg, netno FROM {TRADES_ONCE}
           WHERE dk_saletran_status = '0000' AND length(netno) > 8
           QUALIFY row_number() OVER (PARTITION BY sk_tradeacco_reg ORDER BY ta_cfm_date, trd_st_trx_serialno) = 1)
SELECT a.sk_tradeacco_reg, a.agencyno,
       CASE WHEN a.netno IS NOT NULL AND a.netno <> a.agencyno THEN a.netno
            WHEN f.netno IS NOT NULL THEN f.netno ELSE a.agencyno END AS netno,
       CASE WHEN a.netno IS NOT NULL AND a.netno <> a.agencyno THEN 'account'
            WHEN f.netno IS NOT NULL THEN 'first_trade' ELSE 'root' END AS source
FROM trade_accounts a LEFT JOIN f USING (sk_tradeacco_reg)
"""

DIVIDEND_TRADES_SQL = f"""
WITH acct AS ({FIRST_TRADE_OUTLET_SQL}),
t AS (SELECT t.*, {_code('business_code', 'TRADE_TYPE')} AS trade_type FROM {TRADES_ONCE} t)
SELECT t.trd_st_trx_serialno, t.sk_tradeacco_reg, t.sk_product, t.ta_cfm_date,
       CASE WHEN dk_bonus_type = '1' THEN confirm_balance ELSE 0 END::DECIMAL(17,2) AS paid,
       CASE WHEN dk_bonus_type = '0' THEN confirm_balance ELSE 0 END::DECIMAL(17,2) AS reinvested,
       CASE WHEN dk_bonus_type = '0' THEN confirm_shares ELSE 0 END::DECIMAL(17,2) AS reinvested_shares,
       coalesce(t.netno, acct.netno) AS netno
FROM t LEFT JOIN acct USING (sk_tradeacco_reg)
WHERE t.dk_saletran_status = '0000' AND t.trade_type = '143'
"""

TRADE_FACT_LOAD_SQL = f"""
SELECT t.trd_st_trx_serialno, t.dk_system_of_sdata, (year(t.ta_cfm_date) * 100 + month(t.ta_cfm_date))::INT AS month,
       {_code('business_code', 'TRADE_TYPE')} AS trade_type, {_code('dk_share_type', 'SHARE_TYPE')} AS share_type,
       t.sk_account, t.sk_product, coalesce(t.sk_agency, -1) AS sk_agency, coalesce(t.sk_region, -1) AS sk_region,
       t.dk_saletran_status = '0000' AS is_success, t.confirm_shares, t.confirm_balance,
       (t.total_fare - t.agency_fare - t.fund_fare)::DECIMAL(17,2) AS manager_fee
FROM {TRADES_ONCE} t
WHERE t.sk_product IN (SELECT sk_product FROM fund_products)
  AND t.ta_cfm_date BETWEEN DATE '2019-01-01' AND DATE '2023-12-31'
"""

FLAT_TRADE_LOAD_SQL = f"""
SELECT t.trd_st_trx_serialno, i.dk_cust_type AS cust_type, i.dk_id_type, p.product_type, p.currency,
       d.shr_chg_dir::INT AS shr_chg_dir,
       (SELECT min(node_name) FROM org_tree n WHERE n.dk_tree = 'CHANNEL' AND n.sk_node = t.sk_agency
          AND t.ta_cfm_date BETWEEN n.effective_from AND n.effective_to) AS agency_name,
       t.confirm_balance AS amount_local
FROM {TRADES_ONCE} t
JOIN fund_products p ON p.sk_product = t.sk_product
LEFT JOIN investors i ON i.sk_invpty = t.sk_invpty
LEFT JOIN {TRADE_TYPE_DICT} d ON d.dk_system_of_src = t.dk_system_of_sdata AND d.src = trim(t.business_code)
WHERE t.ta_cfm_date BETWEEN DATE '2019-01-01' AND DATE '2023-12-31'
"""

TABLE_COPY_PARTITIONED_SQL = """
SELECT dk_system_of_sdata, (year(ta_cfm_date) * 100 + month(ta_cfm_date))::INT AS month, count(*) AS rows
FROM fund_trades GROUP BY ALL
"""

NAV_LATEST_VERSION_SQL = """
SELECT sk_product, ta_nav_date, bus_date, net_value, acc_net_value, n > 1 AS republished
FROM (SELECT *, count(*) OVER (PARTITION BY sk_product, ta_nav_date) AS n,
             row_number() OVER (PARTITION BY sk_product, ta_nav_date
                                ORDER BY load_time DESC, net_value DESC NULLS LAST) AS rn
      FROM fund_nav)
WHERE rn = 1
"""


def daily_holdings_sql(w1: str = "2019-01-01", w2: str = "2023-12-31") -> str:
    """Daily holdings by a join of versions and NAV days (range condition, no expansion)."""
    return f"""
WITH start AS (SELECT CASE dayofweek(DATE '{w1}') WHEN 1 THEN DATE '{w1}' - 3 WHEN 0 THEN DATE '{w1}' - 2
                           ELSE DATE '{w1}' - 1 END AS d),
nav AS (SELECT sk_product, ta_nav_date, net_value FROM ({NAV_LATEST_VERSION_SQL})
        WHERE net_value IS NOT NULL AND ta_nav_date BETWEEN (SELECT d FROM start) AND DATE '{w2}')
SELECT b.shr_chg_serialno, n.ta_nav_date AS nav_date, b.sk_tradeacco_reg, b.sk_product, b.shares, n.net_value,
       round_even(b.shares * n.net_value, 2)::DECIMAL(21,2) AS market_value
FROM share_balances b
JOIN nav n ON n.sk_product = b.sk_product AND n.ta_nav_date >= b.effective_from AND n.ta_nav_date < b.effective_to
LEFT JOIN fund_products p ON p.sk_product = b.sk_product
WHERE b.shares > 0
  AND NOT (p.product_type IN ('02', '03') AND p.maturity_date IS NOT NULL AND n.ta_nav_date > p.maturity_date)
"""


DAILY_HOLDINGS_LOAD_SQL = daily_holdings_sql()

FLAT_HOLDINGS_LOAD_SQL = f"""
SELECT d.shr_chg_serialno, d.nav_date, a.sk_invpty AS owner, i.dk_cust_type AS cust_type, p.product_type, p.currency,
       d.market_value, CASE WHEN p.currency = '1' THEN d.market_value END AS market_value_local
FROM ({DAILY_HOLDINGS_LOAD_SQL}) d
LEFT JOIN trade_accounts a ON a.sk_tradeacco_reg = d.sk_tradeacco_reg
LEFT JOIN investors i ON i.sk_invpty = a.sk_invpty
LEFT JOIN fund_products p ON p.sk_product = d.sk_product
"""

PRODUCT_DAILY_AUM_SQL = f"""
SELECT sk_product, nav_date, sum(shares)::DECIMAL(27,2) AS shares, sum(market_value)::DECIMAL(27,2) AS market_value,
       count(DISTINCT sk_tradeacco_reg) AS holders
FROM ({DAILY_HOLDINGS_LOAD_SQL}) GROUP BY ALL
"""

HOLDING_VERSION_AUDIT_SQL = """
WITH v AS (SELECT *, lag(effective_to) OVER (PARTITION BY sk_tradeacco_reg, sk_product, upper(trim(dk_share_type))
                                             ORDER BY effective_from, shr_chg_serialno) AS prev_to
           FROM share_balances)
SELECT shr_chg_serialno, 'inverted' AS problem FROM v WHERE effective_to <= effective_from
UNION ALL SELECT shr_chg_serialno, 'overlap' FROM v WHERE effective_from < prev_to
UNION ALL SELECT shr_chg_serialno, 'zero' FROM v WHERE shares = 0
"""

AREA_SPLIT_BATCH_SELECT_SQL = """
SELECT shr_chg_serialno, sk_tradeacco_reg, sk_product, shares, effective_from, effective_to FROM share_balances
WHERE effective_from BETWEEN DATE '2019-01-01' AND DATE '2023-12-31'
   OR effective_to BETWEEN DATE '2019-01-01' AND DATE '2023-12-31'
   OR (effective_from < DATE '2019-01-01' AND effective_to > DATE '2023-12-31')
"""

PURCHASES = f"""(SELECT t.* FROM (SELECT t.*, {_code('business_code', 'TRADE_TYPE')} AS trade_type
                                 FROM {TRADES_ONCE} t WHERE dk_saletran_status = '0000') t
                WHERE trade_type IN ('120','122','137','139'))"""

CHANNEL_MONTHLY_SALES_TOP_SQL = f"""
SELECT month, rank::INT AS rank, agencyno, amount, trades FROM (
  SELECT month, agencyno, amount, trades, row_number() OVER (PARTITION BY month ORDER BY amount DESC, agencyno) AS rank
  FROM (SELECT date_trunc('month', ta_cfm_date)::DATE AS month, agencyno,
               sum(confirm_balance)::DECIMAL(27,2) AS amount, count(*) AS trades
        FROM {PURCHASES} GROUP BY ALL))
WHERE rank <= 10
"""

REDEMPTION_RATE_MONTHLY_SQL = f"""
WITH t AS (SELECT t.*, {_code('business_code', 'TRADE_TYPE')} AS trade_type FROM {TRADES_ONCE} t
           WHERE dk_saletran_status = '0000')
SELECT sk_product, date_trunc('month', ta_cfm_date)::DATE AS month,
       sum(CASE WHEN trade_type IN ('120','122','137','139') THEN confirm_balance ELSE 0 END)::DECIMAL(27,2) AS purchases,
       sum(CASE WHEN trade_type IN ('124','142') THEN confirm_balance ELSE 0 END)::DECIMAL(27,2) AS redemptions,
       CASE WHEN purchases <> 0 THEN redemptions::DOUBLE / purchases::DOUBLE END AS rate
FROM t WHERE trade_type IN ('120','122','137','139','124','142') GROUP BY ALL
"""

LATE_TRADE_RESTATEMENT_SQL = f"""
WITH t AS (SELECT *, date_trunc('month', ta_cfm_date)::DATE AS month,
                  load_time >= (date_trunc('month', ta_cfm_date) + INTERVAL 1 MONTH + INTERVAL 5 DAY)::TIMESTAMPTZ AS late
           FROM {TRADES_ONCE})
SELECT month, count(*) FILTER (WHERE late) AS late_trades,
       sum(confirm_balance) FILTER (WHERE late)::DECIMAL(27,2) AS late_amount, count(*) AS total_trades,
       min(ta_cfm_date) FILTER (WHERE late) AS earliest_late_date
FROM t GROUP BY month HAVING count(*) FILTER (WHERE late) > 0
"""

ORG_TREE_BOUNDS_SQL = """
WITH RECURSIVE nodes AS (
  SELECT sk_node, sk_node_parent FROM org_tree
  WHERE dk_tree = 'REGION' AND DATE '2023-12-31' BETWEEN effective_from AND effective_to
  QUALIFY row_number() OVER (PARTITION BY sk_node ORDER BY effective_from DESC) = 1),
walk(sk_node, path) AS (
  SELECT sk_node, [sk_node] FROM nodes WHERE sk_node_parent IS NULL
  UNION ALL
  SELECT n.sk_node, list_append(w.path, n.sk_node) FROM walk w JOIN nodes n ON n.sk_node_parent = w.sk_node
  WHERE NOT list_contains(w.path, n.sk_node)),
sizes AS (SELECT a AS sk_node, count(*) AS size FROM (SELECT unnest(path) AS a FROM walk) GROUP BY a),
sib AS (SELECT w.sk_node, CASE WHEN len(w.path) > 1 THEN w.path[len(w.path) - 1] END AS par, s.size FROM walk w JOIN sizes s USING (sk_node)),
off AS (SELECT sk_node, 1 + 2 * coalesce(sum(size) OVER (PARTITION BY par ORDER BY sk_node ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off FROM sib),
lv AS (SELECT w.sk_node, sum(o.off) AS lval FROM (SELECT sk_node, unnest(path) AS a FROM walk) w JOIN off o ON o.sk_node = w.a GROUP BY w.sk_node)
SELECT w.sk_node, n.sk_node_parent, lv.lval::BIGINT AS lval, (lv.lval + 2 * s.size - 1)::BIGINT AS rval, len(w.path)::INT AS depth
FROM walk w JOIN lv USING (sk_node) JOIN sizes s USING (sk_node) JOIN nodes n USING (sk_node)
"""

ORG_TREE_CLOSURE_SQL = """
WITH RECURSIVE nodes AS (
  SELECT sk_node, sk_node_parent FROM org_tree
  WHERE dk_tree = 'REGION' AND DATE '2023-12-31' BETWEEN effective_from AND effective_to
  QUALIFY row_number() OVER (PARTITION BY sk_node ORDER BY effective_from DESC) = 1),
walk(sk_node, path) AS (
  SELECT sk_node, [sk_node] FROM nodes WHERE sk_node_parent IS NULL
  UNION ALL
  SELECT n.sk_node, list_append(w.path, n.sk_node) FROM walk w JOIN nodes n ON n.sk_node_parent = w.sk_node
  WHERE NOT list_contains(w.path, n.sk_node))
SELECT a.ancestor, w.sk_node, (len(w.path) - a.pos)::INT AS distance
FROM walk w, LATERAL (SELECT unnest(w.path) AS ancestor, generate_subscripts(w.path, 1) AS pos) a
"""
