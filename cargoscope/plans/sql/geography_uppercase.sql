SELECT geography_key, upper(city) AS city, country FROM geo
