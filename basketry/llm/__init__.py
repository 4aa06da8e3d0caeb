"""Preparation of text corpora for language-model training, each step one Spark job."""
