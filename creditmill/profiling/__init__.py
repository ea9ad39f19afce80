"""Data profiling for nulls, values, formats and ranges. All columns are profiled in a single scan."""
