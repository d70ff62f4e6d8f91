"""Operators that turn raw web and document text into language-model training data."""
