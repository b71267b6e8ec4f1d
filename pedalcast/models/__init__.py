"""Models trained on ride and weather data."""
