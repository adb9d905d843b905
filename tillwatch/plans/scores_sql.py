"""DuckDB SQL equivalents of the churn score reports."""

from tillwatch.plans.inputs_sql import (
    CURRENT_MERCHANTS,
    SALES,
    SCORES,
    YEAR_MONTHS,
    grade,
)

RISK_GRADES = f"""
WITH issued AS (SELECT score_id, reg_no, if(isnan(result), NULL, result) AS result FROM score_log)
SELECT *, (result >= 0.35::DOUBLE)::INT AS predicted, {grade("result")} AS grade
FROM issued
"""

GRADE_SHARES = f"""
WITH {SCORES}
SELECT model_id, xmit_month, grade, count(*) AS scored_rows, count(DISTINCT reg_no) AS merchants,
       count(DISTINCT reg_no) / sum(count(*)) OVER (PARTITION BY model_id, xmit_month) AS share
FROM scores
GROUP BY model_id, xmit_month, grade
"""

SCORE_HISTOGRAM = f"""
WITH {SCORES},
ranges AS (
    SELECT model_id, xmit_month, if(min(result) = max(result), 0.5, 0)::DOUBLE AS widening,
           min(result) - widening AS a, max(result) + widening AS b
    FROM scores
    GROUP BY model_id, xmit_month
),
bins AS (
    SELECT model_id, xmit_month, bin::INT AS bin, a + (bin - 1) * ((b - a) / 10) AS lo,
           if(bin = 10, b, a + bin * ((b - a) / 10)) AS hi
    FROM (SELECT *, unnest(range(1, 11)) AS bin FROM ranges)
)
SELECT model_id, xmit_month, bin, lo, hi,
       count(*) FILTER (result >= lo AND (result < hi OR bin = 10)) AS n
FROM bins JOIN scores USING (model_id, xmit_month)
GROUP BY ALL
"""

GRADE_BACKTEST = f"""
WITH {SCORES}
SELECT xmit_month, grade, count(*) AS merchants, count(label) AS known,
       count(*) FILTER (label = 1) AS churners,
       avg(result) FILTER (label IS NOT NULL) AS mean_result, avg(label) AS churn_rate
FROM current_scores
GROUP BY xmit_month, grade
"""

GRADE_MIGRATION = f"""
WITH {SCORES},
months AS (SELECT m::TEXT AS month, (m - 1)::TEXT AS earlier FROM range(202004, 202011) AS t(m)),
starts AS (SELECT month, reg_no, grade FROM current_scores JOIN months ON xmit_month = earlier),
ends AS (SELECT month, reg_no, grade FROM current_scores JOIN months ON xmit_month = month),
moves AS (
    SELECT month AS xmit_month, coalesce(starts.grade, 0) AS from_grade,
           coalesce(ends.grade, 0) AS to_grade, count(*) AS merchants
    FROM starts FULL JOIN ends USING (month, reg_no)
    GROUP BY ALL
)
SELECT *, merchants / sum(merchants) OVER (PARTITION BY xmit_month, from_grade) AS share
FROM moves
"""

SALES_AT_RISK = f"""
WITH {SALES}, {SCORES}, {CURRENT_MERCHANTS},
amounts AS (
    SELECT xmit_month, reg_no, coalesce(sum(app_amt), 0) AS amount FROM sales
    WHERE xmit_month = '202010' AND reg_no IS NOT NULL
    GROUP BY ALL
)
SELECT sido_nm, cd_lv2_nm, coalesce(grade, 0) AS grade, count(*) AS merchants,
       sum(amount)::BIGINT AS app_amt, sum(result * amount) AS expected_loss
FROM amounts
LEFT JOIN current_scores USING (xmit_month, reg_no)
LEFT JOIN current_merchants USING (reg_no)
GROUP BY ALL
"""

RETENTION_WATCHLIST = f"""
WITH {SALES}, {SCORES}, {CURRENT_MERCHANTS},
amounts AS (
    SELECT reg_no, sum(app_amt) AS amount FROM sales
    WHERE xmit_month IN ('202008', '202009', '202010')
    GROUP BY reg_no
),
losses AS (
    SELECT district_code, reg_no, result, coalesce(amount, 0)::BIGINT AS app_amt,
           result * coalesce(amount, 0) AS expected_loss
    FROM current_scores JOIN current_merchants USING (reg_no) LEFT JOIN amounts USING (reg_no)
    WHERE xmit_month = '202010' AND grade >= 3 AND dbr_cflag = '1'
)
SELECT district_code,
       (row_number() OVER (PARTITION BY district_code ORDER BY expected_loss DESC, reg_no))::INT
           AS place,
       reg_no, result, app_amt, expected_loss
FROM losses
QUALIFY place <= 20
"""

AGENCY_RISK_EXPOSURE = f"""
WITH {SALES}, {SCORES},
by_agency AS (
    SELECT xmit_month, reg_no, agency_code, coalesce(sum(app_amt), 0) AS amount FROM sales
    WHERE xmit_month = '202010' AND reg_no IS NOT NULL
    GROUP BY ALL
),
assigned AS (
    SELECT xmit_month, reg_no, agency_code, sum(amount) OVER (PARTITION BY reg_no) AS total
    FROM by_agency
    QUALIFY row_number() OVER (PARTITION BY reg_no ORDER BY amount DESC, agency_code) = 1
)
SELECT agency_code, count(*) AS merchants, count(result) AS scored,
       count(*) FILTER (grade >= 3) AS at_risk, sum(total)::BIGINT AS app_amt,
       sum(if(grade >= 3, total, 0))::BIGINT AS at_risk_amt
FROM assigned LEFT JOIN current_scores USING (xmit_month, reg_no)
GROUP BY agency_code
"""

WARNING_LEAD_TIME = f"""
WITH {SALES}, {SCORES}, {YEAR_MONTHS},
departures AS (
    SELECT reg_no, max(xmit_month) AS last_sale_month, max(step) AS last_step
    FROM sales LEFT JOIN year_months USING (xmit_month)
    WHERE reg_no IS NOT NULL
    GROUP BY reg_no
    HAVING last_sale_month BETWEEN '201912' AND '202008'
),
issued AS (SELECT reg_no, step, grade FROM current_scores JOIN year_months USING (xmit_month)),
warnings AS (
    SELECT last_sale_month, count(step) > 0 AS scored,
           last_step - min(step) FILTER (grade >= 3) AS months_ahead
    FROM departures d LEFT JOIN issued i ON i.reg_no = d.reg_no AND step <= last_step
    GROUP BY d.reg_no, last_sale_month, last_step
)
SELECT last_sale_month, scored, months_ahead, count(*) AS merchants,
       count(*) / sum(count(*)) OVER (PARTITION BY last_sale_month) AS share
FROM warnings
GROUP BY last_sale_month, scored, months_ahead
"""
