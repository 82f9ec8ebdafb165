"""Preparation of text and vector collections for training language models.

Every operator takes DataFrames and returns DataFrames. Texts are worked on in
Arrow blocks inside tasks; Spark reads, partitions and shuffles the rows.
"""
