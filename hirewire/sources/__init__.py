"""Readers for landed tables, landing files and the term dictionary."""
