SELECT
    * EXCLUDE (variables),
    len(variables[1])::INT AS temp_length, len(variables[2])::INT AS humidity_length,
    len(variables[3])::INT AS temp_feel_length, len(variables[4])::INT AS rain_length
FROM hourly_payloads
