"""Readers and writers of the lake's layers and of its input tables."""
