"""Readers for the shop's raw tables and the sinks the jobs write to."""
