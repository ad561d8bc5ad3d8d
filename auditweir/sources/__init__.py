"""Readers and writers for audit logs, topics, the event store and streaming output tables."""
