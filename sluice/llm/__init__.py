"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function over DataFrames plus a small entry function of
``(spark, tables_folder)``. Nothing outside this subpackage imports it.
"""
