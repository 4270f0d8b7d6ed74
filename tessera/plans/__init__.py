"""The jobs, one module per domain. Each job takes the session and the folder holding the
input tables, plus keyword parameters, and returns a DataFrame."""
