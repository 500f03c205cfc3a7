"""Readers and writers: source tables, observation feed, provider payloads, archives, store."""
