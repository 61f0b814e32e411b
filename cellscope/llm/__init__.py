"""Operators for preparing language-model training corpora with Spark.

Each module holds one operator: chat formatting, sharding, source mixing,
near-duplicate joins over texts and vectors, quality and toxicity scores,
repeated-passage removal and sequence packing. ``queries`` applies them to
the corpus tables of a folder.
"""
