"""DuckDB SQL equivalents of the sales reports."""

from tillwatch.plans.inputs_sql import CURRENT_MERCHANTS, SALES, YEAR_MONTHS

MONTHLY_SALES_GROWTH = f"""
WITH {SALES}, {YEAR_MONTHS},
starts AS (
    SELECT reg_no, min(xmit_month) AS first_month FROM year_sales
    WHERE reg_no IS NOT NULL GROUP BY reg_no
),
totals AS (
    SELECT f.reg_no, m.xmit_month, coalesce(sum(s.app_cnt), 0)::BIGINT AS app_cnt,
           coalesce(sum(s.app_amt), 0)::BIGINT AS app_amt
    FROM starts f
    JOIN year_months m ON m.xmit_month >= f.first_month
    LEFT JOIN year_sales s ON s.reg_no = f.reg_no AND s.xmit_month = m.xmit_month
    GROUP BY f.reg_no, m.xmit_month
)
SELECT *,
       coalesce(app_cnt / nullif(lag(app_cnt) OVER history, 0) - 1, 0) AS cnt_updn_rto,
       coalesce(app_amt / nullif(lag(app_amt) OVER history, 0) - 1, 0) AS amt_updn_rto,
       coalesce(app_amt / nullif(sum(app_amt) OVER (history ROWS 5 PRECEDING), 0), 0) AS amt_rto
FROM totals
WINDOW history AS (PARTITION BY reg_no ORDER BY xmit_month)
"""

TWO_WEEK_SALES_CHANGE = f"""
WITH {SALES},
weeks AS (
    SELECT day::DATE AS week_end
    FROM generate_series(DATE '2019-12-29', DATE '2020-12-13', INTERVAL 7 DAY) AS days(day)
),
seen AS (
    SELECT week_end, reg_no, app_cnt, app_amt, week_end - sale_date < 14 AS is_recent
    FROM weeks JOIN dated_sales ON sale_date BETWEEN week_end - 27 AND week_end
)
SELECT week_end, reg_no,
       sum(if(is_recent, app_amt, 0))::BIGINT AS recent_amt,
       sum(if(is_recent, 0, app_amt))::BIGINT AS prior_amt,
       sum(if(is_recent, app_amt, -app_amt))::BIGINT AS wk2_amt_diff,
       sum(if(is_recent, app_cnt, -app_cnt))::BIGINT AS wk2_cnt_diff
FROM seen
GROUP BY week_end, reg_no
"""

SALES_GAPS = f"""
WITH {SALES},
days AS (SELECT DISTINCT reg_no, sale_date FROM dated_sales WHERE sale_date <= DATE '2020-11-30'),
steps AS (
    SELECT reg_no, sale_date AS last_sale_date,
           lead(sale_date) OVER (PARTITION BY reg_no ORDER BY sale_date) AS next_sale_date
    FROM days
)
SELECT *,
       coalesce(next_sale_date - last_sale_date - 1, DATE '2020-11-30' - last_sale_date)::INT
           AS silent_days
FROM steps
WHERE silent_days >= 30
"""

COHORT_RETENTION = f"""
WITH {SALES}, {YEAR_MONTHS},
trading AS (
    SELECT DISTINCT reg_no, step FROM year_sales JOIN year_months USING (xmit_month)
    WHERE reg_no IS NOT NULL
),
cohorts AS (SELECT reg_no, min(step) AS first_step FROM trading GROUP BY reg_no)
SELECT began.xmit_month AS cohort_month, later.step - began.step AS months_since,
       count(*) AS cohort_size, count(t.reg_no) AS trading, count(t.reg_no) / count(*) AS retention
FROM cohorts c
JOIN year_months began ON began.step = c.first_step
JOIN year_months later ON later.step >= c.first_step
LEFT JOIN trading t ON t.reg_no = c.reg_no AND t.step = later.step
GROUP BY 1, 2
"""

DISTRICT_CATEGORY_SALES = f"""
WITH {SALES}, {CURRENT_MERCHANTS}
SELECT xmit_month,
       CASE grouping(sido_nm, district_code, cd_lv2_nm)
           WHEN 0 THEN 'category' WHEN 1 THEN 'district' WHEN 3 THEN 'province' ELSE 'total'
       END AS level,
       sido_nm, district_code, cd_lv2_nm, count(DISTINCT reg_no) AS merchants,
       coalesce(sum(app_cnt), 0)::BIGINT AS app_cnt, coalesce(sum(app_amt), 0)::BIGINT AS app_amt
FROM year_sales LEFT JOIN current_merchants USING (reg_no)
GROUP BY xmit_month, ROLLUP (sido_nm, district_code, cd_lv2_nm)
"""

SALES_ARRIVAL_COMPLETENESS = f"""
WITH {SALES},
arrivals AS (
    SELECT channel, xmit_month,
           greatest(load_dtm::DATE - last_day(strptime(xmit_month, '%Y%m')), 0)::INT AS days_after,
           count(*) AS n, coalesce(sum(app_amt), 0)::BIGINT AS app_amt
    FROM year_sales
    GROUP BY 1, 2, 3
)
SELECT *, sum(n) OVER so_far / sum(n) OVER whole AS row_share,
       sum(app_amt) OVER so_far / nullif(sum(app_amt) OVER whole, 0) AS amt_share
FROM arrivals
WINDOW whole AS (PARTITION BY channel, xmit_month),
       so_far AS (PARTITION BY channel, xmit_month ORDER BY days_after)
"""

LINKED_MERCHANTS = f"""
WITH RECURSIVE {SALES},
keys AS (SELECT reg_no, max(sale_date) AS last_sale_date FROM dated_sales GROUP BY reg_no),
spokes AS (
    SELECT DISTINCT reg_no AS a, min(reg_no) OVER (PARTITION BY term_id) AS b
    FROM dated_sales
    WHERE term_id IS NOT NULL
),
links AS (SELECT unnest([a, b]) AS source, unnest([b, a]) AS target FROM spokes),
labels(reg_no, group_key) USING KEY (reg_no) AS (
    SELECT reg_no, reg_no FROM keys
    UNION ALL
    SELECT target, min(changed.group_key)
    FROM labels changed
    JOIN links ON source = changed.reg_no
    JOIN recurring.labels known ON known.reg_no = target AND changed.group_key < known.group_key
    GROUP BY target
)
SELECT reg_no, group_key, count(*) OVER linked AS group_size, last_sale_date,
       max(last_sale_date) OVER linked AS group_last_sale_date,
       group_last_sale_date > last_sale_date AS continued
FROM keys JOIN labels USING (reg_no)
WINDOW linked AS (PARTITION BY group_key)
"""
