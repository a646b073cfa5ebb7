"""Licence detection for files in a source tree."""
