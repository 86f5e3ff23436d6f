"""Readers and writers at the edges: raw tables, landed pages, the warehouse."""
