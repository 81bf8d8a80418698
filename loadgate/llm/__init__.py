"""Operators that prepare text for training language models.

Every operator takes DataFrames and column names and returns a DataFrame;
``reports`` holds one ready-made job per operator over a folder of tables.
"""
