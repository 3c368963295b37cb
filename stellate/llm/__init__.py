"""Preparing text for training language models: filtering, de-duplication, scoring, mixing, formatting, sharding.

Every operator takes DataFrames and column names; :mod:`stellate.llm.queries` applies them to a folder of tables.
"""
