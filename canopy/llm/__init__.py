"""Preparation of training data for language models, as Spark jobs over documents, pages and vectors."""
