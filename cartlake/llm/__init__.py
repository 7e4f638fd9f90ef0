"""Operators that prepare text for training language models.

Each module holds one operator with a general interface, and a job function
``(spark, folder)`` that applies it to the tables of a folder.
"""
