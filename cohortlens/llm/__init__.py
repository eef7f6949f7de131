"""Preparation of text, web and embedding tables for training language models."""
