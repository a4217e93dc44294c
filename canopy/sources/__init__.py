"""Readers and writers: message topics, click logs and text outputs."""
