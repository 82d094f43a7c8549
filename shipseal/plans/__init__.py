"""Ready-made queries, each a function of a session and a folder of input tables.

A query never changes that folder: one that needs stored state works on a copy in scratch space.
Where SQL can state what a query returns, a DuckDB statement named after the query stands beside it,
and the tests compare the two.
"""
