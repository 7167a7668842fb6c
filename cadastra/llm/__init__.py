"""Preparation of text corpora for language-model training: formatting, filtering,
scoring, de-duplication, packing and token files."""
