-- uses: address_pins
SELECT cells_per_degree, floor(p.lon * cells_per_degree)::BIGINT AS cell_x,
    floor(p.lat * cells_per_degree)::BIGINT AS cell_y, count(*) AS pins,
    count(*) FILTER (match = 'Match') AS exact_pins, avg(p.lat) AS lat, avg(p.lon) AS lon
FROM (SELECT *, unnest([1, 8, 64]) AS cells_per_degree FROM address_pins) p
GROUP BY ALL
