"""DataFrame operators: functions from DataFrames to DataFrames, with no I/O."""
