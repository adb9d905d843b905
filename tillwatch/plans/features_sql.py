"""DuckDB reference SQL for the feature tables and their statistics."""

from tillwatch.plans.inputs_sql import DIRECTORY, parse_date_sql
from tillwatch.plans.merchants_sql import CATEGORY_NUMBERS

_UNITS = ("cnt", "amt")
_PASSTHROUGH_COLUMNS = [
    *"avg_amt avg_cnt avg_mm_amt avg_mm_cnt bf_month_diff_amt bf_month_diff_cnt".split(),
    *"high_lw_term join_term m3_sd_amt m3_sd_cnt".split(),
    *(f"m_0{lag}_app_{unit}" for lag in range(6) for unit in ("amt", "cnt")),
    *"month_cnt sd_amt sd_mm_amt sd_mm_cnt sum_amt sum_cnt wk2_amt_diff wk2_cnt_diff".split(),
]


def _growth_sql(lag: int, unit: str) -> str:
    return f"coalesce(m_0{lag}_app_{unit} / nullif(m_0{lag + 1}_app_{unit}, 0) - 1, 0)"


def feature_expressions(fill_value: str) -> dict[str, str]:
    """Map each feature name to its SQL expression, using ``fill_value`` for missing measures."""
    days_sql = (
        f"({parse_date_sql('mx_xmit_date')}) - ({parse_date_sql('min_xmit_date')}) + 1"
    )
    return {
        **{
            c: f"if(isfinite({c}::DOUBLE), {c}::DOUBLE, {fill_value})"
            for c in _PASSTHROUGH_COLUMNS
        },
        **{
            f"m{lag + 1}_{unit}_rto": f"coalesce(m_0{lag}_app_{unit} / nullif(sum_{unit}, 0), 0)"
            for lag in range(6)
            for unit in _UNITS
        },
        **{
            f"m0{lag}_{unit}_updn_rto": _growth_sql(lag, unit)
            for lag in range(5)
            for unit in _UNITS
        },
        **{
            f"avg_{unit}_updn_rto": f"({' + '.join(_growth_sql(lag, unit) for lag in range(5))}) / 5"
            for unit in _UNITS
        },
        "cd_lv2_nm": "cd_lv2_nm",
        "amt_day_rto": f"coalesce(amt_day_cnt / nullif({days_sql}, 0), 0)",
    }


def _select_list(fill_value: str) -> str:
    return ", ".join(
        f"{sql} AS {name}" for name, sql in feature_expressions(fill_value).items()
    )


_VECTOR_SQL = ", ".join(feature_expressions("0")).replace("cd_lv2_nm", "category_code")
_VARIABLES = [name.replace("cd_lv2_nm", "label") for name in feature_expressions("0")]

FEATURES = f"""{DIRECTORY},
training AS (
    SELECT reg_no, (churn_yn = 'Y')::INT AS label, {_select_list("0")}
    FROM profile_train JOIN directory USING (reg_no)
    WHERE churn_yn IN ('Y', 'N') AND cd_lv2_nm IS NOT NULL
),
scoring AS (
    SELECT reg_no, {_select_list("0")}
    FROM profile_score JOIN directory USING (reg_no)
    WHERE cd_lv2_nm IS NOT NULL
)"""

SCORING_FEATURES = f"WITH {FEATURES} SELECT * FROM scoring"

ACTIVE_SCORING_FEATURES = f"""
WITH {DIRECTORY}
SELECT reg_no, {_select_list("NULL")}
FROM profile_score JOIN directory USING (reg_no)
WHERE dbr_cflag = '1' AND cd_lv2_nm IS NOT NULL
"""

FEATURE_VECTORS = f"""
WITH {FEATURES}, {CATEGORY_NUMBERS},
both_sets AS (
    SELECT 'train' AS dataset, * FROM training
    UNION ALL BY NAME
    SELECT 'score' AS dataset, * FROM scoring
)
SELECT dataset, reg_no, label, [{_VECTOR_SQL}]::DOUBLE[] AS features
FROM both_sets JOIN category_numbers USING (cd_lv2_nm)
"""

FEATURE_SUMMARY_BY_LABEL = f"""
WITH {FEATURES}
SELECT feature, label, count(*) AS n, avg(value) AS mean_value, stddev_samp(value) AS sd_value,
       min(value) AS min_value, median(value) AS median_value, max(value) AS max_value
FROM training UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (reg_no, label, cd_lv2_nm))))
GROUP BY feature, label
"""

FEATURE_CORRELATION = f"""
WITH {FEATURES},
numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * EXCLUDE (reg_no, cd_lv2_nm) FROM training
),
cells AS (SELECT * FROM numbered UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (row_no))))),
measured AS (
    SELECT a.name AS feature_a, b.name AS feature_b, corr(a.value, b.value) AS correlation
    FROM cells a JOIN cells b ON a.row_no = b.row_no AND a.name < b.name
    GROUP BY a.name, b.name
    HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value)
),
names AS (SELECT unnest({_VARIABLES}) AS name),
pairs AS (SELECT * FROM names a(feature_a) JOIN names b(feature_b) ON feature_a < feature_b)
SELECT * FROM pairs LEFT JOIN measured USING (feature_a, feature_b)
"""
