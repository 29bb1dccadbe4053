"""Operations for preparing text corpora that train language models.

Each module holds one operation: a function over any DataFrame with an id and a
text column, and a ``*_job(spark, folder)`` that applies it to the tables of a
data folder.
"""
