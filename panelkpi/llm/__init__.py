"""Operators that prepare text corpora for training language models.

Every operator is a function of DataFrames; each module also offers one function of
``(spark, folder)`` that applies its operator to the whole table in a folder of Parquet tables.
"""
