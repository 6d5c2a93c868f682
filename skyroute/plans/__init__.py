"""Runnable jobs: each reads the landed tables from a source folder and returns a DataFrame."""
