"""Preparation of text, chat and embedding tables for training language models."""
