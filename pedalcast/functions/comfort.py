"""Weather comfort index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

# The four comfort levels. These codes are categorical, not ordinal.
MUGGY, PLEASANT, DOWNPOUR, ORDINARY = 1, 2, 3, 4
COMFORT_LEVELS = (MUGGY, PLEASANT, DOWNPOUR, ORDINARY)

# Level thresholds: rain in millimetres, humidity in percent, temperature in degrees Fahrenheit.
HEAVY_RAIN_ABOVE = 10
MUGGY_HUMIDITY_ABOVE, MUGGY_TEMP_ABOVE = 80, 85
PLEASANT_HUMIDITY_BELOW = 40
PLEASANT_TEMP_RANGE = (60, 75)


def comfort_index(weather: Column | None = None) -> Column:
    """Compute the comfort level from `temp`, `humidity` and `rain` in a struct or, by default, top-level columns.

    Never returns null: rows too incomplete to qualify for another level default to `ORDINARY`.
    """
    temp, humidity, rain = (
        col(name) if weather is None else weather[name]
        for name in ("temp", "humidity", "rain")
    )
    temp_humidity_level = when(
        (humidity > MUGGY_HUMIDITY_ABOVE) & (temp > MUGGY_TEMP_ABOVE), MUGGY
    ).when(
        (humidity < PLEASANT_HUMIDITY_BELOW) & temp.between(*PLEASANT_TEMP_RANGE),
        PLEASANT,
    )
    return coalesce(
        when(rain > HEAVY_RAIN_ABOVE, DOWNPOUR).when(
            rain.isNotNull(), temp_humidity_level
        ),
        lit(ORDINARY),
    )
