"""Operators that turn raw documents, pages, embeddings and conversations into training data for language models."""
