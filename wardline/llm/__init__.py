"""Preparation of language-model training data: archives, text extraction,
quality rules, language identification, fingerprints, near-duplicates,
mixing, sharding, packing and chat formatting.

Operators take and return DataFrames. Functions ending in ``_job`` take
``(spark, folder)``, read the table they need from ``folder`` and return the
operator's result over the whole table.
"""
