"""The transport warehouse, with one package per subject area.

Each package's modules define transformations on DataFrames and stored tables. ``queries.py`` applies
them to a folder of raw tables through functions of ``(spark, source)``, and ``sql/`` contains the
reference SQL definitions of their results.
"""
