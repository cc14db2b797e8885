WITH a AS (SELECT DISTINCT * FROM medal_awards)
SELECT m.mapid, CAST(sum(a.count) AS BIGINT) AS num_medals
FROM a JOIN medals md ON md.medal_id = a.medal_id JOIN matches m ON m.match_id = a.match_id
WHERE md.name = 'Killing Spree' AND m.mapid IS NOT NULL
GROUP BY m.mapid ORDER BY num_medals DESC, m.mapid LIMIT 1
