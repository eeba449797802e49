"""Registered jobs that process a table in key-ordered chunks."""
