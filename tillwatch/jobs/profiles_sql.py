"""DuckDB reference SQL for the profile validation job."""

from tillwatch.plans.inputs_sql import parse_date_sql
from tillwatch.sources.schemas import REAL, get_profile_columns

_NONFINITE_PREDICATE = " OR ".join(
    f"NOT isfinite({name})" for name in get_profile_columns(REAL)
)


def _monthly_sum_sql(suffix: str) -> str:
    return " + ".join(f"coalesce(m_0{i}_app_{suffix}, 0)::HUGEINT" for i in range(6))


PROFILE_VALIDATION = f"""
WITH both_sets AS (
    SELECT 'train' AS dataset, * FROM profile_train
    UNION ALL BY NAME
    SELECT 'score' AS dataset, * FROM profile_score
),
examined AS (
    SELECT *, true AS present, count(reg_no) OVER (PARTITION BY dataset, reg_no) AS rows_with_key,
           EXISTS (FROM merchants m WHERE m.reg_no = p.reg_no) AS registered,
           {parse_date_sql("min_xmit_date")} AS first_sale, {parse_date_sql("mx_xmit_date")} AS last_sale
    FROM both_sets p
),
counts AS (
    SELECT dataset, count(present) AS checked,
           count(present) FILTER (NOT regexp_full_match(coalesce(reg_no, ''), '[0-9]{{10}}'))
               AS bad_key,
           count(present) FILTER (rows_with_key > 1) AS repeated_key,
           count(reg_no) FILTER (NOT registered) AS unknown_merchant,
           count(present) FILTER (first_sale IS NULL OR last_sale IS NULL) AS bad_date,
           count(present) FILTER (first_sale > last_sale) AS reversed_dates,
           count(present) FILTER (sum_amt IS DISTINCT FROM {_monthly_sum_sql("amt")}
                                  OR sum_cnt IS DISTINCT FROM {_monthly_sum_sql("cnt")}) AS total_mismatch,
           count(present) FILTER ({_NONFINITE_PREDICATE}) AS nonfinite,
           count(present) FILTER (coalesce(churn_yn, '') NOT IN ('Y', 'N')) AS bad_label
    FROM (VALUES ('train'), ('score')) AS datasets(dataset) LEFT JOIN examined USING (dataset)
    GROUP BY dataset
)
SELECT dataset, rule, checked, failed
FROM counts UNPIVOT (failed FOR rule IN (COLUMNS(* EXCLUDE (dataset, checked))))
WHERE dataset = 'train' OR rule <> 'bad_label'
"""
