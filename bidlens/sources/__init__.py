"""Readers: raw log text (text and CSV rules), the app dictionary, the stop list and stored tables."""
