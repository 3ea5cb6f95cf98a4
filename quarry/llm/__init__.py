"""Preparing large text corpora for language-model training: toxicity and
language scoring, de-duplication, extraction, tokenising and packing."""
