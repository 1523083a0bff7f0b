"""Reference SQL (DuckDB dialect) for the customer metric jobs."""

from fundloom.plans.warehouse_sql import PURCHASES

SEGMENT_PURCHASES = f"(SELECT * FROM {PURCHASES} WHERE sk_product IN (SELECT sk_product FROM fund_products WHERE product_type IN ('01','02')))"

FIRST_PURCHASES_SQL = f"""
WITH f AS (SELECT sk_invpty, min(ta_cfm_date) AS first_date,
                  arg_min(sk_product, (ta_cfm_date, trd_st_trx_serialno)) AS first_product
           FROM {SEGMENT_PURCHASES} GROUP BY sk_invpty)
SELECT i.dk_id_type, i.idno, f.sk_invpty, f.first_date, f.first_product
FROM f JOIN investors i USING (sk_invpty)
QUALIFY row_number() OVER (PARTITION BY i.dk_id_type, i.idno ORDER BY f.sk_invpty DESC) = 1
"""

CUMULATIVE_BUYERS_SQL = f"""
WITH r AS (SELECT last_day(d)::DATE AS report_date
           FROM generate_series(DATE '2019-01-01', DATE '2023-12-01', INTERVAL 1 MONTH) g(d)),
t AS (SELECT r.report_date, p.sk_invpty, sum(p.confirm_balance) AS total
      FROM r JOIN {SEGMENT_PURCHASES} p ON p.ta_cfm_date <= r.report_date GROUP BY ALL)
SELECT report_date,
       (CASE WHEN total <= 10000 THEN 1 WHEN total <= 50000 THEN 2 WHEN total <= 100000 THEN 3
             WHEN total <= 200000 THEN 4 WHEN total <= 500000 THEN 5 WHEN total <= 1000000 THEN 6
             WHEN total <= 5000000 THEN 7 ELSE 8 END)::INT AS band,
       count(DISTINCT sk_invpty) AS buyers
FROM t GROUP BY ALL
"""

CUSTOMER_NAME_AUDIT_SQL = """
WITH n AS (SELECT sk_invpty, cust_name, trim(cust_name, ' ') AS nm, dk_cust_type FROM investors)
SELECT sk_invpty, cust_name,
       CASE WHEN length(nm) <= 1 THEN 'short'
            WHEN regexp_matches(nm, '[!#$%&*+=?,]') THEN 'symbol'
            WHEN (dk_cust_type = '0' AND regexp_matches(nm, '[0-9]{5}'))
              OR (coalesce(dk_cust_type, '') <> '0' AND regexp_matches(nm, '[0-9]')) THEN 'digit' END AS reason
FROM n WHERE reason IS NOT NULL
"""
