"""Preparing text corpora for language-model training.

Language identification, URL rules, quality rules and models, near-duplicate removal,
benchmark decontamination, licence scans, tokenisation and chat formatting, each an
operator on DataFrames. ``skylark.llm.queries`` applies them to stored tables.
"""
