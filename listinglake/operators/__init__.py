"""Reusable DataFrame transformations that avoid sending an entire large group to a single task."""
