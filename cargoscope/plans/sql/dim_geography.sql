SELECT geography_key, city, country FROM geo
