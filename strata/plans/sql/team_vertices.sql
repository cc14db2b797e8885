WITH t AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY team_id
      ORDER BY nickname DESC NULLS LAST, abbreviation DESC NULLS LAST, city DESC NULLS LAST,
               arena DESC NULLS LAST, arenacapacity DESC NULLS LAST,
               yearfounded DESC NULLS LAST) AS rn
    FROM teams) WHERE rn = 1)
SELECT team_id AS identifier, 'team' AS type,
       MAP {'abbreviation': abbreviation, 'nickname': nickname, 'city': city, 'arena': arena,
            'year_founded': CAST(yearfounded AS VARCHAR)} AS properties
FROM t
