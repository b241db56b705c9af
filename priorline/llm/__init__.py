"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator over Spark DataFrames; ``jobs`` applies them to
a folder of tables. Nothing else in the library imports this subpackage.
"""
