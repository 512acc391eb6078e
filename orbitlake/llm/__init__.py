"""Operators that turn a document corpus into training data for language
models: scoring, extraction, de-duplication, mixing and tokenising.

Every operator takes DataFrames and returns one; ``queries`` applies each to
the tables of a folder.
"""
