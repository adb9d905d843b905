"""Shared DuckDB CTEs and SQL expressions for the input views.

The SQL modules hard-code their own constants and columns and favour the simplest formulation,
so that they verify the Spark code independently instead of mirroring it.
"""


def is_valid_month_sql(expr: str) -> str:
    """Return a SQL predicate that checks whether ``expr`` is exactly a valid ``yyyyMM`` month."""
    return f"({parse_date_sql(f'''({expr} || '01')''')} IS NOT NULL)"


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses a ``yyyyMMdd`` string to a date, or null if it is invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') AND {expr} >= '0001' "
        f"THEN try_strptime({expr}, '%Y%m%d')::DATE END"
    )


def grade(probability: str) -> str:
    """Return SQL that buckets a non-NaN probability into a risk grade."""
    bin_edges = ("0", "0.15", "0.35", "0.5", "1")
    return (
        "("
        + " + ".join(f"({probability} >= {edge}::DOUBLE)::INT" for edge in bin_edges)
        + ")"
    )


ALL_SALES = """
all_sales AS (
    SELECT 'online' AS channel, sos_xmit_date AS xmit_date, sos_reg_no AS reg_no,
           sos_term_id AS term_id, sos_agency_code AS agency_code, sos_comm_cnt AS app_cnt,
           sos_comm_amt AS app_amt, load_dtm
    FROM online_daily
    UNION ALL
    SELECT 'cash', scs_xmit_date, scs_reg_no, scs_term_id, scs_agency_code, scs_comm_cnt,
           scs_comm_amt, load_dtm
    FROM cash_daily
)"""

SALES = f"""{ALL_SALES},
sales AS (
    SELECT *, {parse_date_sql("xmit_date")} AS sale_date,
           CASE WHEN {is_valid_month_sql("xmit_date[1:6]")} THEN xmit_date[1:6] END AS xmit_month
    FROM all_sales
    WHERE agency_code NOT LIKE 'X%' AND (channel = 'online' OR app_amt NOT IN (1004, 999111999))
),
year_sales AS (SELECT * FROM sales WHERE xmit_month BETWEEN '201912' AND '202011'),
dated_sales AS (
    SELECT reg_no, term_id, sale_date, xmit_month,
           coalesce(app_cnt, 0) AS app_cnt, coalesce(app_amt, 0) AS app_amt
    FROM sales
    WHERE reg_no IS NOT NULL AND sale_date IS NOT NULL
)"""

YEAR_MONTHS = """
year_months AS (
    SELECT step::INT AS step,
           strftime(DATE '2019-12-01' + to_months(step::INT), '%Y%m') AS xmit_month
    FROM range(12) AS steps(step)
)"""

DIRECTORY = """
directory AS (
    SELECT m.change_id, m.reg_no, m.dbr_cflag, c.map_cd,
           coalesce(r.to_nm, c.cd_lv2_nm) AS cd_lv2_nm,
           m.h_code[1:5] AS district_code, d.sido_nm, d.gungu_nm
    FROM merchants m
    LEFT JOIN category_codes c ON c.map_gubun = 'V' AND c.map_cd = m.dbr_new_svr_code
    LEFT JOIN category_recodes r ON r.from_nm = c.cd_lv2_nm
    LEFT JOIN districts d ON d.district_code = m.h_code[1:5]
)"""

CURRENT_MERCHANTS = """
latest_entries AS (
    SELECT * FROM merchants WHERE reg_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reg_no ORDER BY change_id DESC) = 1
),
latest_names AS (
    SELECT * FROM category_codes WHERE map_gubun = 'V' AND cd_lv2_nm IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY map_cd ORDER BY load_dtm DESC, cd_lv2_nm) = 1
),
current_merchants AS (
    SELECT m.reg_no, m.change_id, m.dbr_cflag, coalesce(r.to_nm, c.cd_lv2_nm) AS cd_lv2_nm,
           m.h_code[1:5] AS district_code, d.sido_nm, d.gungu_nm
    FROM latest_entries m
    LEFT JOIN latest_names c ON c.map_cd = m.dbr_new_svr_code
    LEFT JOIN category_recodes r ON r.from_nm = c.cd_lv2_nm
    LEFT JOIN districts d ON d.district_code = m.h_code[1:5]
)"""

SCORES = f"""
scores AS (
    SELECT *, {grade("result")} AS grade,
           CASE churn_yn WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS label
    FROM score_log
    WHERE NOT isnan(result) AND result BETWEEN 0 AND 1
),
outcomes AS (SELECT * FROM scores WHERE label IS NOT NULL),
current_scores AS (
    SELECT * FROM scores WHERE model_id = 'prod' AND reg_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY xmit_month, reg_no ORDER BY score_id DESC) = 1
)"""
