"""Readers and writers: the message bus, saved tables, landing folders, sinks."""
