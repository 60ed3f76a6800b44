"""Query plans: functions from input DataFrames to answer DataFrames, lazy end to end."""
