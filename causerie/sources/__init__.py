"""Readers for the inputs of the chat jobs."""
