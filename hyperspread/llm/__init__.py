"""Operators that prepare document, vector and conversation tables for training language models."""
