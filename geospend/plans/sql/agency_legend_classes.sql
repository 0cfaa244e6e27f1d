-- uses: district_agency_pivot
WITH breaks AS (
    SELECT agency, unnest(range(1, 6))::INT AS k, list(obligation ORDER BY obligation) AS sorted
    FROM district_agency_pivot WHERE obligation > 0 GROUP BY agency
), classed AS (
    SELECT p.agency, geoid, obligation, coalesce(min(k), 0) AS legend_class,
        min(sorted[ceil(k * len(sorted) / 5)::INT]) AS class_limit
    FROM district_agency_pivot p LEFT JOIN breaks b ON b.agency = p.agency
        AND obligation > 0 AND obligation <= sorted[ceil(k * len(sorted) / 5)::INT]
    WHERE transactions > 0
    GROUP BY ALL
)
SELECT *, if(class_limit < 1000000000, round(class_limit * 0.000001)::VARCHAR,
             round(class_limit * 0.000000001, 1) || 'B') AS class_label
FROM classed
