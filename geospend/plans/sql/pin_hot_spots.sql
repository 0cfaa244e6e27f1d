-- uses: exact_addresses
WITH RECURSIVE placed AS (
    SELECT *, floor(lon * 16)::BIGINT AS x, floor(lat * 16)::BIGINT AS y FROM exact_addresses
), dense AS (
    SELECT x, y FROM placed GROUP BY ALL HAVING count(*) >= 2
), reach AS (
    SELECT x, y, [x, y] AS origin FROM dense
    UNION
    SELECT d.x, d.y, origin
    FROM reach r JOIN dense d ON d.x BETWEEN r.x - 1 AND r.x + 1 AND abs(d.y - r.y) <= 1
)
SELECT spot[1] AS cell_x, spot[2] AS cell_y, count(DISTINCT (x, y)) AS cells, count(*) AS addresses,
    avg(p.lat) AS lat, avg(p.lon) AS lon
FROM placed p JOIN (SELECT x, y, min(origin) AS spot FROM reach GROUP BY ALL) USING (x, y)
GROUP BY ALL
