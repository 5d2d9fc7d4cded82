"""sparktally: DataFrame operators for profiling, clustering and structuring large tables.

Subpackages: ``functions`` (Column expressions), ``operators`` (DataFrame operators),
``sources`` (readers, writers, generators, restart-safe tables), ``plans`` (jobs over
named tables) and ``streaming`` (their Structured Streaming versions).
"""
