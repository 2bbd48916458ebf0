-- A whole warehouse run loads each of the 16 bronze tables once and builds the 7 silver
-- tables, the calendar and the 5 marts once, all successfully.
SELECT 'bronze' AS layer, 'SUCCESS' AS status, CAST(16 AS BIGINT) AS runs
UNION ALL SELECT 'gold', 'SUCCESS', 6
UNION ALL SELECT 'silver', 'SUCCESS', 7
