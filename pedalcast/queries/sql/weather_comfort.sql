SELECT *, ${comfort_level} AS comfort_index FROM (${observations})
