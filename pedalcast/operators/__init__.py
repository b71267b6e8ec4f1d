"""Generic DataFrame operators, independent of the ride and weather domains."""
