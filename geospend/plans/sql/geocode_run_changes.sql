-- uses: first_run_rows, second_run_points
SELECT o.match AS old_match, n.match AS new_match, count(*) AS transactions,
    coalesce(sum(amount), 0)::DECIMAL(30, 2) AS obligation,
    count(*) FILTER (o.lat != n.lat OR o.lon != n.lon) AS moved,
    max(2 * 6371.0088 * asin(sqrt(pow(sin(radians(n.lat - o.lat) / 2), 2)
        + cos(radians(o.lat)) * cos(radians(n.lat)) * pow(sin(radians(n.lon - o.lon) / 2), 2)))
    ) FILTER (o.lat != n.lat OR o.lon != n.lon) AS max_km
FROM first_run_rows o LEFT JOIN second_run_points n USING (location)
GROUP BY ALL
