"""Preparing text corpora for language-model training: one module per operation.

Operators take DataFrames and return DataFrames; each module ends with a job
``(spark, folder)`` that reads the table it is meant for and runs the operator
with production parameters.
"""
