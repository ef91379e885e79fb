SELECT CASE grouping(c.geo_country, c.geo_city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'total' END AS level,
       c.geo_country AS country, c.geo_city AS city, count(*) AS shipments
FROM fact_shipments f
JOIN dim_client c ON c.client_key = f.client_key
GROUP BY ROLLUP (c.geo_country, c.geo_city)
