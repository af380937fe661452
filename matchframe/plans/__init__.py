"""Wiring from landed tables to stored tables, and the registered queries."""
