"""DuckDB reference SQL for the merchant profile reports."""

from tillwatch.plans.inputs_sql import CURRENT_MERCHANTS, DIRECTORY, SALES
from tillwatch.plans.sales_sql import LINKED_MERCHANTS
from tillwatch.sources.schemas import PROFILE_SCHEMA, REAL, WHOLE, get_profile_columns

_MEASURES = get_profile_columns(WHOLE, REAL)
_MONTH_TOTALS = ", ".join(
    f"max({unit}) FILTER (xmit_month = '{202011 - lag}') AS m_0{lag}_app_{unit}"
    for lag in range(6)
    for unit in ("amt", "cnt")
)


def _finite_measures_sql(table: str) -> str:
    cast_exprs = (f"{table}.{name}::DOUBLE" for name in _MEASURES)
    return (
        "["
        + ", ".join(f"if(isfinite({expr}), {expr}, NULL)" for expr in cast_exprs)
        + "]"
    )


PROFILE_PREVIEW = f"""
SELECT (row_number() OVER (ORDER BY {", ".join(f"{c} NULLS LAST" for c in PROFILE_SCHEMA.names)}))::INT
           AS row_no,
       {", ".join(PROFILE_SCHEMA.names)}
FROM profile_score
QUALIFY row_no <= 5
"""

PROFILE_DRIFT = f"""
WITH both_sets AS (
    SELECT true AS is_train, * FROM profile_train
    UNION ALL BY NAME
    SELECT false AS is_train, * FROM profile_score
),
cells AS (
    SELECT is_train, unnest({_MEASURES}) AS measure,
           unnest({_finite_measures_sql("both_sets")}) AS value
    FROM both_sets
),
sorted AS (
    SELECT measure, list(value ORDER BY value) AS known FROM cells
    WHERE is_train AND value IS NOT NULL
    GROUP BY measure
),
edges AS (
    SELECT measure, [known[(k * len(known) + 9) // 10] FOR k IN range(1, 10)] AS edges FROM sorted
),
binned AS (
    SELECT measure, is_train,
           if(value IS NULL, 10, coalesce(len([e FOR e IN edges IF e < value]), 0)) AS bin
    FROM cells LEFT JOIN edges USING (measure)
),
counts AS (
    SELECT measure, bin,
           count(*) FILTER (is_train) AS train, count(*) FILTER (NOT is_train) AS score,
           (train + 0.5::DOUBLE) / ((SELECT count(*) FROM profile_train) + 5.5::DOUBLE) AS t,
           (score + 0.5::DOUBLE) / ((SELECT count(*) FROM profile_score) + 5.5::DOUBLE) AS s
    FROM (SELECT measure, unnest(range(11)) AS bin FROM unnest({_MEASURES}) AS names(measure))
    LEFT JOIN binned USING (measure, bin)
    GROUP BY measure, bin
)
SELECT measure, max(train) FILTER (bin = 10) AS train_missing,
       max(score) FILTER (bin = 10) AS score_missing, sum((s - t) * ln(s / t)) AS psi
FROM counts
GROUP BY measure
"""

CATEGORY_JOIN_AUDIT = f"""
WITH {DIRECTORY},
profiles AS (
    SELECT 'train' AS dataset, reg_no FROM profile_train
    UNION ALL
    SELECT 'score', reg_no FROM profile_score
),
looked_up AS (
    SELECT p.*,
           (SELECT count(cd_lv2_nm) FROM directory d WHERE d.reg_no = p.reg_no) AS matches,
           (SELECT count(DISTINCT cd_lv2_nm) FROM directory d WHERE d.reg_no = p.reg_no) AS names,
           EXISTS (FROM merchants m WHERE m.reg_no = p.reg_no) AS known,
           length(p.reg_no) < 10
               AND EXISTS (FROM merchants m WHERE m.reg_no = lpad(p.reg_no, 10, '0'))
               AS known_if_padded
    FROM profiles p
)
SELECT dataset,
       CASE WHEN reg_no IS NULL THEN 'no_key' WHEN NOT known THEN 'unknown_merchant'
            WHEN matches = 0 THEN 'no_category' WHEN matches = 1 THEN 'single'
            WHEN names = 1 THEN 'repeated' ELSE 'conflicting' END AS outcome,
       count(*) AS profile_rows, sum(matches)::BIGINT AS joined_rows,
       count(*) FILTER (NOT known AND known_if_padded) AS recoverable
FROM looked_up
GROUP BY ALL
"""

CHURN_RATE_BY_SEGMENT = f"""
WITH {CURRENT_MERCHANTS},
labelled AS (
    SELECT reg_no, max(churn_yn = 'Y')::INT AS label, floor(max(join_term) / 12)::BIGINT AS years
    FROM profile_train
    WHERE reg_no IS NOT NULL AND churn_yn IN ('Y', 'N')
    GROUP BY reg_no
),
segments AS (
    SELECT label, unnest(['category', 'province', 'tenure']) AS dimension,
           unnest([cd_lv2_nm, sido_nm, years::TEXT]) AS segment
    FROM labelled LEFT JOIN current_merchants USING (reg_no)
)
SELECT dimension, segment, count(*) AS merchants, sum(label)::BIGINT AS churners,
       avg(label) AS churn_rate,
       avg(label) / nullif((SELECT avg(l.label) FROM labelled l), 0) AS lift
FROM segments
GROUP BY dimension, segment
"""

PROFILE_MONTHLY_MEASURES = f"""
WITH {SALES},
months AS (
    SELECT reg_no, xmit_month, sum(app_cnt)::BIGINT AS cnt, sum(app_amt)::BIGINT AS amt,
           CASE xmit_month WHEN '202011' THEN 1 WHEN '202010' THEN -1 ELSE 0 END AS sign
    FROM dated_sales
    WHERE xmit_month BETWEEN '202006' AND '202011'
    GROUP BY reg_no, xmit_month
)
SELECT reg_no, avg(amt) AS avg_mm_amt, avg(cnt) AS avg_mm_cnt,
       sum(sign * amt)::BIGINT AS bf_month_diff_amt, sum(sign * cnt)::BIGINT AS bf_month_diff_cnt,
       last(xmit_month ORDER BY amt, xmit_month)::BIGINT
           - last(xmit_month ORDER BY amt DESC, xmit_month)::BIGINT AS high_lw_term,
       stddev_samp(amt) FILTER (xmit_month >= '202009') AS m3_sd_amt,
       stddev_samp(cnt) FILTER (xmit_month >= '202009') AS m3_sd_cnt,
       {_MONTH_TOTALS},
       last(xmit_month ORDER BY amt, xmit_month) AS max_amt_month,
       last(xmit_month ORDER BY amt DESC, xmit_month) AS min_amt_month,
       min(amt) AS min_mm_amt, min(cnt) AS min_mm_cnt, count(*) AS month_cnt,
       max(amt) AS mx_mm_amt, max(cnt) AS mx_mm_cnt,
       stddev_samp(amt) AS sd_mm_amt, stddev_samp(cnt) AS sd_mm_cnt,
       sum(amt)::BIGINT AS sum_amt, sum(cnt)::BIGINT AS sum_cnt
FROM months
GROUP BY reg_no
"""

PROFILE_DAILY_MEASURES = f"""
WITH {SALES},
days AS (
    SELECT reg_no, strftime(sale_date, '%Y%m%d') AS day, sum(app_cnt) AS cnt, sum(app_amt) AS amt,
           CASE WHEN day >= '20201117' THEN 1 WHEN day >= '20201103' THEN -1 ELSE 0 END AS sign
    FROM dated_sales
    WHERE xmit_month BETWEEN '202006' AND '202011'
    GROUP BY reg_no, day
),
tenures AS (
    SELECT reg_no, datediff('month', min(sale_date), DATE '2020-11-01') AS join_term
    FROM dated_sales
    GROUP BY reg_no
)
SELECT reg_no, count(*) AS amt_day_cnt, avg(amt) AS avg_amt, avg(cnt) AS avg_cnt,
       stddev_samp(amt) AS sd_amt, min(day) AS min_xmit_date, max(day) AS mx_xmit_date,
       max(day) AS last_xmit_date, sum(sign * amt)::BIGINT AS wk2_amt_diff,
       sum(sign * cnt)::BIGINT AS wk2_cnt_diff, join_term
FROM days JOIN tenures USING (reg_no)
GROUP BY reg_no, join_term
"""

DERIVED_PROFILES = f"""
SELECT {", ".join(PROFILE_SCHEMA.names)}
FROM ({PROFILE_MONTHLY_MEASURES}) JOIN ({PROFILE_DAILY_MEASURES}) USING (reg_no)
"""

CHURN_LABELS = f"""
WITH {SALES},
relative AS (
    SELECT month, reg_no, sale_date, datediff('month', strptime(month, '%Y%m'), sale_date) AS ahead
    FROM (SELECT *, unnest(['202005', '202006', '202007', '202008']) AS month FROM dated_sales)
)
SELECT month AS xmit_month, reg_no,
       max(sale_date) FILTER (ahead BETWEEN -5 AND 0) AS last_sale_date,
       min(sale_date) FILTER (ahead BETWEEN 1 AND 3) AS next_sale_date,
       if(next_sale_date IS NULL, 'Y', 'N') AS churn_yn
FROM relative
GROUP BY month, reg_no
HAVING last_sale_date IS NOT NULL
"""

LINKED_CHURN_LABELS = f"""
WITH {SALES},
linked AS ({LINKED_MERCHANTS}),
group_days AS (SELECT DISTINCT group_key, sale_date FROM dated_sales JOIN linked USING (reg_no))
SELECT xmit_month, reg_no, group_key, churn_yn,
       if(EXISTS (FROM group_days d WHERE d.group_key = linked.group_key
                  AND datediff('month', strptime(xmit_month, '%Y%m'), sale_date) BETWEEN 1 AND 3),
          'N', 'Y') AS group_churn_yn
FROM ({CHURN_LABELS}) JOIN linked USING (reg_no)
"""

PROFILE_RECONCILIATION = f"""
WITH pairs AS (
    SELECT unnest({_MEASURES}) AS measure, unnest({_finite_measures_sql("p")}) AS a,
           unnest({_finite_measures_sql("d")}) AS b, p.delivered, d.reg_no AS seller
    FROM (SELECT *, true AS delivered FROM profile_score) p
    FULL JOIN ({DERIVED_PROFILES}) d ON p.reg_no = d.reg_no
),
gaps AS (SELECT *, if(a = b, 0, abs(a - b) / greatest(abs(a), abs(b))) AS gap FROM pairs)
SELECT measure, count(gap) AS compared, count(*) FILTER (gap <= 0.01) AS agreeing,
       count(*) FILTER ((a IS NULL) <> (b IS NULL)) AS one_sided, avg(gap) AS mean_gap,
       count(*) - count(seller) AS only_delivered, count(*) - count(delivered) AS only_derived
FROM gaps
GROUP BY measure
"""
