-- Data-sufficiency notice per community.
SELECT name, priority,
       CASE priority WHEN 0 THEN 'collecting' WHEN 1 THEN 'limited' END AS status
FROM communities
