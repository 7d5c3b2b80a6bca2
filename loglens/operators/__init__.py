"""Relational operators: ranking, sessions, merges and graph analysis."""
