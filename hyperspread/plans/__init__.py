"""Whole jobs: each reads the tables it needs from a folder and returns its result DataFrame.

Every job function takes ``(spark, tables)``, where ``tables`` is the folder
holding the input Parquet tables (``<tables>/<name>.parquet``).
"""
