"""Operators that turn raw documents, pages, chats and embeddings into training data."""
