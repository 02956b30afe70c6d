"""DuckDB statement of the cleaned base frame, used by the reference SQL of each job.

``CLEAN_BASE_CTE`` is a ``WITH`` body over a view named ``applications``:
``base`` holds one row per record with a valid m/d/yyyy date, ``app_date``,
``day`` (days since 1970-01-01) and ``dob`` as DATE (1900 + yy).
"""

APP_DATE_SQL = (
    "CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND CAST(split_part(date, '/', 3) AS INT) >= 1 "
    "THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part(date, '/', 3) AS INT), "
    "CAST(split_part(date, '/', 1) AS INT), CAST(split_part(date, '/', 2) AS INT)) AS DATE) END"
)

DOB_SQL = (
    "CASE WHEN regexp_full_match(dob, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{1,2}') "
    "THEN TRY_CAST(printf('%04d-%02d-%02d', 1900 + CAST(split_part(dob, '/', 3) AS INT), "
    "CAST(split_part(dob, '/', 1) AS INT), CAST(split_part(dob, '/', 2) AS INT)) AS DATE) END"
)

CLEAN_BASE_CTE = f"""
distinct_rows AS (SELECT DISTINCT * FROM applications),
parsed AS (
  SELECT *, {APP_DATE_SQL} AS app_date, {DOB_SQL} AS dob_date FROM distinct_rows
),
base AS (
  SELECT record, app_date, CAST(app_date - DATE '1970-01-01' AS INTEGER) AS day, ssn, firstname, lastname,
         address, zip5, dob_date AS dob, homephone, fraud, received_at
  FROM parsed WHERE app_date IS NOT NULL
)"""
