"""Readers and writers for the catalog service, landed pages, stored tables and exports."""
