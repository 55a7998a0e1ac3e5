"""Readers and writers: input tables, status messages, CSV corpora and sinks."""
