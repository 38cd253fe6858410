"""Preparation of text corpora for language-model training: quality scoring, near-duplicate
removal, decontamination, identifier and secret scans, token counts, language-model
scores, mixtures, vector search and web archives."""
