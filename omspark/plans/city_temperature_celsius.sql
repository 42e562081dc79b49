SELECT zipcode, city, month, avg_tmp_fahrenheit,
       CAST(round((CAST(avg_tmp_fahrenheit AS DECIMAL(30, 10)) - 32) * 5 / 9, 1) AS DECIMAL(12, 1))
         AS avg_tmp_celsius
FROM city_temperature
