"""Jobs over a data folder: each reads the tables it needs and applies the operators.

Every job has the signature ``job(spark, folder) -> DataFrame``.  Where the
result can be stated in SQL, a ``*_SQL`` constant beside the job gives the same
result over the tables registered as views, and the tests compare the two.
"""
