"""Preparation of text corpora and web pages for training language models."""
