"""The registered jobs, one module per input table.

Every job is a function ``(spark, folder)`` that reads its raw table from
``folder`` and returns a DataFrame.
"""
