"""Reference SQL (DuckDB dialect) for trade attribution.

Matching walks each trade's channel and region nodes up their parents on the
trade date (a recursive CTE) and tests every rule directly; the waterfall is
a recursive CTE stepping through the sorted matches.  Both are independent of
the mask join and the array fold the Spark jobs use.
"""

from fundloom.plans.warehouse_sql import PURCHASES, TRADES_ONCE


def _wild_text(c: str) -> str:
    return f"(r.{c} IS NULL OR r.{c} IN ('*', '', '-1'))"


def _wild_key(c: str) -> str:
    return f"(r.{c} IS NULL OR r.{c} = -1)"


def _eq_text(rc: str, fact: str) -> str:
    return f"({_wild_text(rc)} OR r.{rc} = {fact})"


def _eq_key(rc: str, fact: str) -> str:
    return f"({_wild_key(rc)} OR r.{rc} = {fact})"


def _subtree(rc: str, tree: str, fact_walk: str) -> str:
    present = (f"EXISTS (SELECT 1 FROM org_tree o WHERE o.dk_tree = '{tree}' AND o.sk_node = r.{rc} "
               f"AND t.ta_cfm_date BETWEEN o.effective_from AND o.effective_to)")
    inside = f"EXISTS (SELECT 1 FROM {fact_walk} u WHERE u.serial = t.trd_st_trx_serialno AND u.anc = r.{rc})"
    return f"({_wild_key(rc)} OR NOT {present} OR {inside})"


def matches_sql(where: str = "TRUE", rule_where: str = "TRUE") -> str:
    return f"""
WITH RECURSIVE t AS (
  SELECT t.*, p.product_type FROM {TRADES_ONCE} t LEFT JOIN fund_products p USING (sk_product)
  WHERE t.dk_saletran_status = '0000' AND {where}),
tree AS (SELECT * FROM org_tree QUALIFY row_number() OVER (PARTITION BY dk_tree, sk_node, effective_from) = 1),
ag(serial, d, anc, path) AS (
  SELECT t.trd_st_trx_serialno, t.ta_cfm_date, t.sk_agency, [t.sk_agency] FROM t
  WHERE EXISTS (SELECT 1 FROM tree o WHERE o.dk_tree = 'CHANNEL' AND o.sk_node = t.sk_agency
                AND t.ta_cfm_date BETWEEN o.effective_from AND o.effective_to)
  UNION ALL
  SELECT a.serial, a.d, o.sk_node_parent, list_append(a.path, o.sk_node_parent) FROM ag a
  JOIN tree o ON o.dk_tree = 'CHANNEL' AND o.sk_node = a.anc AND a.d BETWEEN o.effective_from AND o.effective_to
  WHERE o.sk_node_parent IS NOT NULL AND NOT list_contains(a.path, o.sk_node_parent)
    AND EXISTS (SELECT 1 FROM tree p WHERE p.dk_tree = 'CHANNEL' AND p.sk_node = o.sk_node_parent
                AND a.d BETWEEN p.effective_from AND p.effective_to)),
rg(serial, d, anc, path) AS (
  SELECT t.trd_st_trx_serialno, t.ta_cfm_date, t.sk_region, [t.sk_region] FROM t
  WHERE EXISTS (SELECT 1 FROM tree o WHERE o.dk_tree = 'REGION' AND o.sk_node = t.sk_region
                AND t.ta_cfm_date BETWEEN o.effective_from AND o.effective_to)
  UNION ALL
  SELECT a.serial, a.d, o.sk_node_parent, list_append(a.path, o.sk_node_parent) FROM rg a
  JOIN tree o ON o.dk_tree = 'REGION' AND o.sk_node = a.anc AND a.d BETWEEN o.effective_from AND o.effective_to
  WHERE o.sk_node_parent IS NOT NULL AND NOT list_contains(a.path, o.sk_node_parent)
    AND EXISTS (SELECT 1 FROM tree p WHERE p.dk_tree = 'REGION' AND p.sk_node = o.sk_node_parent
                AND a.d BETWEEN p.effective_from AND p.effective_to))
SELECT t.trd_st_trx_serialno, r.area_rule_id, r.priority, r.ratio, r.dk_anal_dymic, r.sk_org,
       r.sk_invpty_of_custmngr
FROM t JOIN area_rules r ON t.ta_cfm_date BETWEEN r.effective_from AND r.effective_to
WHERE {rule_where} AND {_wild_text('dk_agency_type')}
  AND {_eq_text('dk_tano', 't.dk_tano')} AND {_eq_text('cserialno', 't.cserialno')}
  AND {_eq_key('sk_account', 't.sk_account')} AND {_eq_key('sk_product', 't.sk_product')}
  AND {_eq_key('sk_tradeacco_reg', 't.sk_tradeacco_reg')} AND {_eq_text('agencyno', 't.agencyno')}
  AND {_eq_text('netno', 't.netno')} AND {_eq_text('dk_marketioflag', 't.marketioflag')}
  AND {_eq_text('dk_share_type', 'upper(trim(t.dk_share_type))')} AND {_eq_text('dk_cust_type', 't.dk_cust_type')}
  AND {_eq_text('sk_invpty_type', 't.dk_cust_type')} AND {_eq_text('sk_product_type', 't.product_type')}
  AND {_subtree('sk_agency', 'CHANNEL', 'ag')} AND {_subtree('sk_region', 'REGION', 'rg')}
"""


AREA_RULE_MATCHES_SQL = matches_sql()


def waterfall_sql(matches: str, facts: str) -> str:
    """Priority waterfall as a recursive CTE; ``facts`` lists (serial) of every fact."""
    return f"""
WITH RECURSIVE m AS (
  SELECT *, row_number() OVER (PARTITION BY trd_st_trx_serialno ORDER BY priority, area_rule_id) AS rn,
         ratio::DOUBLE AS r, dk_anal_dymic = 'Y' AS dyn FROM ({matches})),
f(serial, rn, lft, tier, pp, pid, pdyn, area_rule_id, sk_org, mgr, share) AS (
  SELECT serial, 0::BIGINT, 1.0::DOUBLE, 0.0::DOUBLE, NULL::BIGINT, NULL::VARCHAR, false, NULL::VARCHAR,
         NULL::BIGINT, NULL::BIGINT, NULL::DOUBLE FROM ({facts})
  UNION ALL
  SELECT f.serial, m.rn,
         f.lft - CASE WHEN m.priority = f.pp AND m.area_rule_id <> f.pid AND m.dyn AND f.pdyn
                      THEN greatest(f.tier, f.lft) * m.r ELSE least(f.lft, m.r) END,
         CASE WHEN (f.pp IS NULL OR m.priority <> f.pp) AND m.dyn THEN f.lft ELSE f.tier END,
         m.priority, m.area_rule_id, m.dyn, m.area_rule_id, m.sk_org, m.sk_invpty_of_custmngr,
         CASE WHEN m.priority = f.pp AND m.area_rule_id <> f.pid AND m.dyn AND f.pdyn
              THEN greatest(f.tier, f.lft) * m.r ELSE least(f.lft, m.r) END
  FROM f JOIN m ON m.trd_st_trx_serialno = f.serial AND m.rn = f.rn + 1
  WHERE f.lft > 1e-7)
SELECT serial AS trd_st_trx_serialno, area_rule_id, sk_org, mgr AS sk_invpty_of_custmngr, share AS div_ratio
FROM f WHERE rn > 0
UNION ALL
SELECT serial, NULL, -1, NULL, lft FROM (SELECT * FROM f QUALIFY rn = max(rn) OVER (PARTITION BY serial))
WHERE lft > 1e-7
"""


TRADE_SPLIT_FACTS = f"SELECT trd_st_trx_serialno AS serial FROM {TRADES_ONCE} WHERE dk_saletran_status = '0000'"

TRADE_AREA_SPLIT_SQL = f"""
SELECT s.*, t.confirm_balance::DOUBLE * s.div_ratio AS credited_amount, t.ta_cfm_date
FROM ({waterfall_sql(AREA_RULE_MATCHES_SQL, TRADE_SPLIT_FACTS)}) s
JOIN {TRADES_ONCE} t USING (trd_st_trx_serialno)
"""

AREA_SPLIT_REMAINDER_SQL = f"""
SELECT trd_st_trx_serialno,
       coalesce(sum(div_ratio) FILTER (WHERE area_rule_id IS NOT NULL), 0) AS attributed,
       coalesce(sum(div_ratio) FILTER (WHERE area_rule_id IS NULL), 0) AS unattributed,
       count(area_rule_id)::INT AS rules,
       coalesce(sum(div_ratio) FILTER (WHERE area_rule_id IS NOT NULL), 0) > 1 + 1e-7 AS over_allocated
FROM ({TRADE_AREA_SPLIT_SQL}) GROUP BY 1
"""

SCOPED_AREA_SPLIT_SQL = f"""
SELECT trd_st_trx_serialno, area_rule_id, sk_org, div_ratio FROM ({waterfall_sql(
    matches_sql("t.agencyno = '002'", "r.agencyno = '002'"),
    f"SELECT trd_st_trx_serialno AS serial FROM {TRADES_ONCE} WHERE dk_saletran_status = '0000' AND agencyno = '002'")})
"""

BRANCH_MONTHLY_CREDITED_SALES_SQL = f"""
SELECT sk_org, date_trunc('month', ta_cfm_date)::DATE AS month, sum(credited_amount) AS credited,
       count(DISTINCT trd_st_trx_serialno) AS trades
FROM ({TRADE_AREA_SPLIT_SQL})
WHERE trd_st_trx_serialno IN (SELECT trd_st_trx_serialno FROM {PURCHASES})
GROUP BY ALL
"""
