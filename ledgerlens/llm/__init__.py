"""Preparation of text and web data for language-model training, as Spark jobs."""
