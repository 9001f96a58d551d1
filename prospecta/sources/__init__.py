"""Readers: registry tables, stored extracts and the landing folder of archives."""
