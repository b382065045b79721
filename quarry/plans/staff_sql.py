"""Reference SQL (DuckDB dialect) for the staff load."""

STAFF_TABLES_LOAD_SQL = """
SELECT CASE WHEN trim(EmployeeID, ' ') = '' THEN 0
            WHEN regexp_full_match(trim(EmployeeID, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(EmployeeID, ' ') AS INTEGER) END AS EmployeeID,
       Jobtitle,
       CASE WHEN trim(Salary, ' ') = '' THEN 0
            WHEN regexp_full_match(trim(Salary, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(Salary, ' ') AS INTEGER) END AS Salary
FROM staff_rows WHERE lower(rtrim(target, ' ')) IN ('temp', 'permanent')
"""

STAFF_ROSTER_CORRECTIONS_SQL = """
WITH typed AS (
  SELECT TRY_CAST(EmployeeID AS INTEGER) AS number, EmployeeID, Jobtitle, Salary,
         CASE WHEN trim(Salary, ' ') = '' THEN 0
              WHEN regexp_full_match(trim(Salary, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(Salary, ' ') AS INTEGER) END AS paid
  FROM staff_rows WHERE regexp_full_match(EmployeeID, '[0-9]+')),
loaded AS (
  SELECT * FROM typed WHERE number IS NOT NULL AND coalesce(length(Jobtitle), 0) <= 100 AND (Salary IS NULL OR paid IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY number ORDER BY EmployeeID, Jobtitle NULLS FIRST, paid NULLS FIRST) = 1),
corrected AS (SELECT * FROM (VALUES (1, 'Analyst', 10000), (2, 'Specialist', 20000), (3, 'Analyst', 50000), (4, 'Specialist', 25000)) v(id, title, pay))
SELECT number AS EmployeeID, Jobtitle, paid AS Salary FROM loaded WHERE number NOT IN (SELECT id FROM corrected)
UNION ALL SELECT * FROM corrected
"""
