"""DataFrame -> DataFrame operators. Each takes its inputs as DataFrames and
returns a lazy DataFrame; none collects, reads the clock or creates a session."""
