"""DuckDB reference SQL for the merchant register reports."""

from tillwatch.plans.inputs_sql import DIRECTORY

CATEGORY_NUMBERS = """
category_numbers AS (
    SELECT cd_lv2_nm,
           (row_number() OVER (ORDER BY min(change_id), cd_lv2_nm) - 1)::INT AS category_code
    FROM directory
    WHERE cd_lv2_nm IS NOT NULL
    GROUP BY cd_lv2_nm
)"""

MERCHANT_DIRECTORY = f"WITH {DIRECTORY} SELECT * FROM directory"

DISTINCT_CATEGORY_COUNT = f"""
WITH {DIRECTORY}
SELECT count(DISTINCT cd_lv2_nm) AS raw_categories,
       count(DISTINCT coalesce(to_nm, cd_lv2_nm)) AS categories,
       (SELECT count(DISTINCT d.cd_lv2_nm) FROM directory d) AS used_categories,
       (SELECT count(DISTINCT d.cd_lv2_nm) FROM directory d WHERE dbr_cflag = '1')
           AS active_categories
FROM category_codes LEFT JOIN category_recodes ON from_nm = cd_lv2_nm
WHERE map_gubun = 'V'
"""

CATEGORY_ENCODING = f"""
WITH {DIRECTORY}, {CATEGORY_NUMBERS}
SELECT change_id, reg_no, cd_lv2_nm, coalesce(category_code, -1) AS category_code
FROM directory LEFT JOIN category_numbers USING (cd_lv2_nm)
"""
