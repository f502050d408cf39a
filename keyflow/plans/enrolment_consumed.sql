-- Read-committed enrolment records that decode, as typed fields.
WITH r AS (WITH m0 AS (
  SELECT topic, "partition", producer_id, "offset" AS end_offset, marker,
         coalesce(lag("offset") OVER (PARTITION BY topic, "partition", producer_id ORDER BY "offset"), -1) AS prev
  FROM txn_markers
)
SELECT r.topic, r."partition", r."offset", r.key, r.value, r."timestamp"
FROM enrolment_log r WHERE NOT r.transactional
UNION ALL
SELECT r.topic, r."partition", r."offset", r.key, r.value, r."timestamp"
FROM enrolment_log r JOIN m0 m
  ON r.topic = m.topic AND r."partition" = m."partition" AND r.producer_id = m.producer_id
 AND r."offset" > m.prev AND r."offset" < m.end_offset
WHERE r.transactional AND m.marker = 'COMMIT'
),
d AS (
  SELECT topic, "partition", "offset", decode(value) AS v FROM r
  WHERE value IS NOT NULL AND json_valid(decode(value))
)
SELECT topic, "partition", "offset",
  coalesce(TRY_CAST(json_extract(v, '$."year"') AS INTEGER), 0) AS "year",
  json_extract_string(v, '$."schoolYear"') AS "schoolYear",
  json_extract_string(v, '$."geographicLevel"') AS "geographicLevel",
  json_extract_string(v, '$."geographicUnit"') AS "geographicUnit",
  json_extract_string(v, '$."group"') AS "group",
  json_extract_string(v, '$."establishmenGroup"') AS "establishmenGroup",
  json_extract_string(v, '$."sector"') AS "sector",
  json_extract_string(v, '$."establishmentSector"') AS "establishmentSector",
  json_extract_string(v, '$."sex"') AS "sex",
  json_extract_string(v, '$."sexDesc"') AS "sexDesc",
  TRY_CAST(json_extract(v, '$."studentCount"') AS INTEGER) AS "studentCount",
  json_extract_string(v, '$."dutStudents"') AS "dutStudents",
  TRY_CAST(json_extract(v, '$."dutStudentsCount"') AS DOUBLE) AS "dutStudentsCount",
  json_extract_string(v, '$."ingStudents"') AS "ingStudents",
  TRY_CAST(json_extract(v, '$."ingStudentsCount"') AS DOUBLE) AS "ingStudentsCount",
  json_extract_string(v, '$."freeData"') AS "freeData",
  json_extract_string(v, '$."data"') AS "data",
  json_extract_string(v, '$."secret"') AS "secret",
  json_extract_string(v, '$."secretData"') AS "secretData",
  json_extract_string(v, '$."geoLevel"') AS "geoLevel",
  json_extract_string(v, '$."geoLevelId"') AS "geoLevelId"
FROM d
WHERE json_type(v) = 'OBJECT'
    AND list_has_all(['year', 'schoolYear', 'geographicLevel', 'geographicUnit', 'group', 'establishmenGroup', 'sector', 'establishmentSector', 'sex', 'sexDesc', 'studentCount', 'dutStudents', 'dutStudentsCount', 'ingStudents', 'ingStudentsCount', 'freeData', 'data', 'secret', 'secretData', 'geoLevel', 'geoLevelId'], json_keys(v))
    AND (json_type(v, '$."year"') IS NULL OR json_type(v, '$."year"') = 'NULL' OR (TRY_CAST(json_extract(v, '$."year"') AS INTEGER) IS NOT NULL AND json_type(v, '$."year"') IN ('BIGINT', 'UBIGINT')))
    AND (json_type(v, '$."schoolYear"') IS NULL OR json_type(v, '$."schoolYear"') = 'NULL' OR json_type(v, '$."schoolYear"') = 'VARCHAR')
    AND (json_type(v, '$."geographicLevel"') IS NULL OR json_type(v, '$."geographicLevel"') = 'NULL' OR json_type(v, '$."geographicLevel"') = 'VARCHAR')
    AND (json_type(v, '$."geographicUnit"') IS NULL OR json_type(v, '$."geographicUnit"') = 'NULL' OR json_type(v, '$."geographicUnit"') = 'VARCHAR')
    AND (json_type(v, '$."group"') IS NULL OR json_type(v, '$."group"') = 'NULL' OR json_type(v, '$."group"') = 'VARCHAR')
    AND (json_type(v, '$."establishmenGroup"') IS NULL OR json_type(v, '$."establishmenGroup"') = 'NULL' OR json_type(v, '$."establishmenGroup"') = 'VARCHAR')
    AND (json_type(v, '$."sector"') IS NULL OR json_type(v, '$."sector"') = 'NULL' OR json_type(v, '$."sector"') = 'VARCHAR')
    AND (json_type(v, '$."establishmentSector"') IS NULL OR json_type(v, '$."establishmentSector"') = 'NULL' OR json_type(v, '$."establishmentSector"') = 'VARCHAR')
    AND (json_type(v, '$."sex"') IS NULL OR json_type(v, '$."sex"') = 'NULL' OR json_type(v, '$."sex"') = 'VARCHAR')
    AND (json_type(v, '$."sexDesc"') IS NULL OR json_type(v, '$."sexDesc"') = 'NULL' OR json_type(v, '$."sexDesc"') = 'VARCHAR')
    AND (json_type(v, '$."studentCount"') IS NULL OR json_type(v, '$."studentCount"') = 'NULL' OR (TRY_CAST(json_extract(v, '$."studentCount"') AS INTEGER) IS NOT NULL AND json_type(v, '$."studentCount"') IN ('BIGINT', 'UBIGINT')))
    AND (json_type(v, '$."dutStudents"') IS NULL OR json_type(v, '$."dutStudents"') = 'NULL' OR json_type(v, '$."dutStudents"') = 'VARCHAR')
    AND (json_type(v, '$."dutStudentsCount"') IS NULL OR json_type(v, '$."dutStudentsCount"') = 'NULL' OR json_type(v, '$."dutStudentsCount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
    AND (json_type(v, '$."ingStudents"') IS NULL OR json_type(v, '$."ingStudents"') = 'NULL' OR json_type(v, '$."ingStudents"') = 'VARCHAR')
    AND (json_type(v, '$."ingStudentsCount"') IS NULL OR json_type(v, '$."ingStudentsCount"') = 'NULL' OR json_type(v, '$."ingStudentsCount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
    AND (json_type(v, '$."freeData"') IS NULL OR json_type(v, '$."freeData"') = 'NULL' OR json_type(v, '$."freeData"') = 'VARCHAR')
    AND (json_type(v, '$."data"') IS NULL OR json_type(v, '$."data"') = 'NULL' OR json_type(v, '$."data"') = 'VARCHAR')
    AND (json_type(v, '$."secret"') IS NULL OR json_type(v, '$."secret"') = 'NULL' OR json_type(v, '$."secret"') = 'VARCHAR')
    AND (json_type(v, '$."secretData"') IS NULL OR json_type(v, '$."secretData"') = 'NULL' OR json_type(v, '$."secretData"') = 'VARCHAR')
    AND (json_type(v, '$."geoLevel"') IS NULL OR json_type(v, '$."geoLevel"') = 'NULL' OR json_type(v, '$."geoLevel"') = 'VARCHAR')
    AND (json_type(v, '$."geoLevelId"') IS NULL OR json_type(v, '$."geoLevelId"') = 'NULL' OR json_type(v, '$."geoLevelId"') = 'VARCHAR')
