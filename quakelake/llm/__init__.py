"""Preparing text corpora for language-model training: cleaning, deduplicating, mixing and tokenizing documents."""
