"""DuckDB SQL equivalents of profile export loading and column type inference."""

from tillwatch.sources.schemas import PROFILE_SCHEMA, REAL, WHOLE, get_profile_columns

_CELLS_CTE = """
split_lines AS (
    SELECT file_name, line_no,
           [trim(field, '"') FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^",]*),', 1)]
               AS fields
    FROM profile_export
    WHERE regexp_full_match(line || ',', '(("[^"]*"|[^",]*),)+')
),
headers AS (SELECT file_name, fields AS names FROM split_lines WHERE line_no = 1),
cells AS (
    SELECT file_name, line_no, unnest(names) AS name, unnest(fields) AS value
    FROM split_lines JOIN headers USING (file_name)
    WHERE line_no <> 1 AND len(fields) = len(names)
),
kinds AS (
    SELECT *,
           CASE WHEN value = '' THEN 'empty'
                WHEN regexp_full_match(value, '-?[0-9]{1,18}') THEN 'whole'
                WHEN regexp_full_match(value, '-?[0-9]{1,18}[.][0-9]+') THEN 'decimal'
                ELSE 'other' END AS kind
    FROM cells
)"""

_TYPED_COLUMNS_SQL = ", ".join(
    f"TRY_CAST(max(value) FILTER (name = '{f.name}' AND value <> '')"
    f" AS {f.dataType.simpleString()}) AS {f.name}"
    for f in PROFILE_SCHEMA
)

ACCEPTED_PROFILES_SQL = f"""
WITH {_CELLS_CTE}
SELECT file_name, line_no, {_TYPED_COLUMNS_SQL}
FROM kinds
WHERE name IN {PROFILE_SCHEMA.names}
GROUP BY file_name, line_no
HAVING count(*) = 41 AND count(DISTINCT name) = 41
   AND NOT bool_or(name IN {get_profile_columns(WHOLE)} AND kind IN ('decimal', 'other'))
   AND NOT bool_or(name IN {get_profile_columns(REAL)} AND kind = 'other')
"""

INFERRED_COLUMN_TYPES_SQL = f"""
WITH {_CELLS_CTE},
counts AS (
    SELECT name,
           count(*) FILTER (kind = 'empty') AS empty_values,
           count(*) FILTER (kind = 'whole') AS whole_values,
           count(*) FILTER (kind = 'decimal') AS decimal_values,
           count(*) FILTER (kind = 'other') AS other_values,
           count(*) FILTER (kind = 'whole' AND value LIKE '0_%') AS zero_led_values
    FROM (SELECT DISTINCT unnest(names) AS name FROM headers) LEFT JOIN kinds USING (name)
    GROUP BY name
)
SELECT name AS column_name,
       CASE WHEN other_values > 0 OR whole_values + decimal_values = 0 THEN 'string'
            WHEN decimal_values > 0 THEN 'double' ELSE 'bigint' END AS inferred_type,
       * EXCLUDE (name)
FROM counts
"""
