"""Preparation of text corpora for model training: language and quality
filters, duplicate removal, decontamination, packing and storage formats."""
