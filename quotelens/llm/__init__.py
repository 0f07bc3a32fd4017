"""Preparing text and vector corpora for training language models."""
