SELECT
    place_id, observed_at AS date,
    if(isnan(temp_f), NULL, temp_f) AS temp, if(isnan(temp_feel), NULL, temp_feel) AS temp_feel,
    if(isnan(humidity), NULL, humidity) AS humidity, if(isnan(rain), NULL, rain) AS rain,
    ${calendar_parts}
FROM weather_stored
