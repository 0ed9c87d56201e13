"""Named jobs: each takes a session and a folder of Parquet tables and returns a DataFrame.

The jobs fix the parameters of the everyday questions (a NIT, a period, a threshold) and
wire the operators to the stored tables.  The operators themselves take DataFrames and
parameters, for use on any ledger.
"""
