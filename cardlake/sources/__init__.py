"""Readers and writers: input tables, lakehouse storage, CSV zone, Kafka."""
