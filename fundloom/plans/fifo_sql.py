"""Reference SQL (DuckDB dialect) for FIFO lots, sales and slices.

Slices are found by joining every lot of a position with every sale whose
share range overlaps it: quadratic, but an independent statement of the
result the Spark sweep computes.
"""

from fundloom.plans.warehouse_sql import TRADES_ONCE, TRADE_TYPE_DICT

TYPED = f"""(SELECT t.*, d.dict_code AS trade_type, d.shr_chg_dir, d.income_rule,
        upper(trim(t.dk_share_type)) AS share_class
   FROM {TRADES_ONCE} t
   JOIN {TRADE_TYPE_DICT} d ON d.dk_system_of_src = t.dk_system_of_sdata AND d.src = t.business_code
   LEFT JOIN fund_products p ON p.sk_product = t.sk_product
   WHERE t.dk_saletran_status = '0000' AND NOT coalesce(t.dk_cust_type = '1' AND p.product_type = '04', false))"""

FIFO_LOT_OPEN_SQL = f"""
SELECT trd_st_trx_serialno AS lot_serialno, sk_account, sk_tradeacco_reg, sk_product, share_class, agencyno, netno,
       cserialno AS ori_cserialno, ta_cfm_date AS reg_date,
       CASE WHEN trade_type = '143' AND dk_bonus_type = '0' THEN 0 ELSE confirm_shares END::DECIMAL(17,2) AS ori_shares,
       CASE WHEN income_rule = -1 THEN confirm_balance
            WHEN income_rule = -2 THEN coalesce(round_even(confirm_shares * netvalue, 2), 0) ELSE 0 END::DECIMAL(17,2) AS ori_cost,
       netvalue AS ori_net_value,
       CASE WHEN trade_type = '143' AND dk_bonus_type = '1' THEN confirm_balance ELSE 0 END::DECIMAL(17,2) AS income
FROM {TYPED} WHERE shr_chg_dir = 1
"""

FIFO_ELIGIBLE_SALES_SQL = f"""
SELECT trd_st_trx_serialno, sk_account, sk_tradeacco_reg, sk_product, share_class, agencyno, netno, cserialno,
       ta_cfm_date, confirm_shares AS shares, (confirm_balance - back_fare)::DECIMAL(17,2) AS amount, total_fare,
       income_rule::INT AS income_rule, netvalue
FROM {TYPED} WHERE shr_chg_dir = -1 AND confirm_shares > 0
"""

FIFO_SALE_SLICES_SQL = f"""
WITH l AS (SELECT *, sum(ori_shares) OVER (PARTITION BY sk_account, sk_tradeacco_reg, sk_product, share_class, agencyno, netno
                                           ORDER BY reg_date, ori_cserialno, lot_serialno) AS l_end
           FROM ({FIFO_LOT_OPEN_SQL}) WHERE ori_shares > 0),
s AS (SELECT *, sum(shares) OVER (PARTITION BY sk_account, sk_tradeacco_reg, sk_product, share_class, agencyno, netno
                                  ORDER BY ta_cfm_date, cserialno, trd_st_trx_serialno) AS s_end
      FROM ({FIFO_ELIGIBLE_SALES_SQL})),
x AS (SELECT s.trd_st_trx_serialno AS sale_serialno, l.lot_serialno, s.ta_cfm_date, l.reg_date, l.ori_shares, l.ori_cost,
             s.shares AS sale_shares, s.amount, s.total_fare, s.income_rule, s.netvalue,
             greatest(l.l_end - l.ori_shares, s.s_end - s.shares) AS lo, least(l.l_end, s.s_end) AS hi
      FROM l JOIN s ON l.sk_account IS NOT DISTINCT FROM s.sk_account AND l.sk_tradeacco_reg IS NOT DISTINCT FROM s.sk_tradeacco_reg
        AND l.sk_product IS NOT DISTINCT FROM s.sk_product AND l.share_class IS NOT DISTINCT FROM s.share_class
        AND l.agencyno IS NOT DISTINCT FROM s.agencyno AND l.netno IS NOT DISTINCT FROM s.netno
      WHERE greatest(l.l_end - l.ori_shares, s.s_end - s.shares) < least(l.l_end, s.s_end)),
y AS (SELECT *, (hi - lo)::DECIMAL(17,2) AS q,
             CASE WHEN income_rule = 0 THEN 0 ELSE round_even((hi - lo) * ori_cost / ori_shares, 2) END AS raw_cost,
             CASE WHEN income_rule = 1 THEN round_even((hi - lo) * amount / sale_shares, 2)
                  WHEN income_rule = 2 THEN coalesce(round_even((hi - lo) * netvalue, 2), 0) ELSE 0 END AS part,
             round_even((hi - lo) * total_fare / sale_shares, 2) AS fee_part,
             CASE WHEN income_rule = 1 THEN amount WHEN income_rule = 2 THEN coalesce(round_even(sale_shares * netvalue, 2), 0)
                  ELSE 0 END AS sale_total
      FROM x),
z AS (SELECT *, coalesce(sum(raw_cost) OVER (PARTITION BY lot_serialno ORDER BY lo ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS released,
             sum(q) OVER (PARTITION BY sale_serialno ORDER BY lo) AS covered,
             coalesce(sum(part) OVER (PARTITION BY sale_serialno ORDER BY lo ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS part_before,
             coalesce(sum(fee_part) OVER (PARTITION BY sale_serialno ORDER BY lo ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS fee_before
      FROM y)
SELECT sale_serialno, lot_serialno, ta_cfm_date, q AS shares,
       CASE WHEN released >= ori_cost THEN 0 ELSE raw_cost END::DECIMAL(17,2) AS cost,
       CASE WHEN covered >= sale_shares THEN sale_total - part_before ELSE part END::DECIMAL(17,2) AS proceeds,
       CASE WHEN covered >= sale_shares THEN total_fare - fee_before ELSE fee_part END::DECIMAL(17,2) AS fee,
       (CASE WHEN covered >= sale_shares THEN sale_total - part_before ELSE part END
        - CASE WHEN released >= ori_cost THEN 0 ELSE raw_cost END)::DECIMAL(17,2) AS profit,
       reg_date > ta_cfm_date AS lot_after_sale
FROM z
"""
