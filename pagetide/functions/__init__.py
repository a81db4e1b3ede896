"""Column expressions for dates, dump files, feed frames, JSON events and page titles."""
