"""Preparing text corpora for language-model training: filters, deduplication, decontamination and tokenisation."""
