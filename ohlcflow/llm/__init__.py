"""Preparing text for language-model training: quality rules, de-duplication, decontamination,
language and quality scores, source mixing, sharding and chat reconstruction.

Every operator takes a DataFrame and the names of the columns it needs, ignores all other
columns, and returns one row per document (or message, or passage) keyed by its id, so a
caller joins the result to whatever else it keeps.
"""
