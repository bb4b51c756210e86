"""Relational and sequence operators built from DataFrame primitives."""
