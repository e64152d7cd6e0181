"""Putting operators together: the shared analysis chain, stored result
tables, incremental state and the all-teams refresh."""
