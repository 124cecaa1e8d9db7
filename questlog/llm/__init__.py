"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames; a ``*_job`` function
of ``(spark, data_dir)`` applies it to a whole table. The subpackage stands
alone: nothing else in the library imports it.
"""
