"""Jobs that prepare text corpora for training language models.

Each operator takes a DataFrame and returns a DataFrame; the functions of
``(spark, root)`` in ``jobs`` apply them to the stored tables.
"""
