"""Data sources and sinks: catalog tables, text files and the message bus."""
