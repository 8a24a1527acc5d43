"""Readers, writers, JDBC connectors and catalog tables."""
