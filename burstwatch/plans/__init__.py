"""Jobs and named queries that compose the operators over the input tables.

Every query function takes ``(spark, root)``, where ``root`` is the folder
holding the input tables, and returns a DataFrame.
"""
