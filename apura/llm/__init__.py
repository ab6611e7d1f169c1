"""Preparing text corpora for language-model training: scoring, de-duplication, masking, mixing and encoding."""
