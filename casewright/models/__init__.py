"""Spark ML classifiers and clients for hosted language models that generate or evaluate text."""
