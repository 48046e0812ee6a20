"""Readers for external data: delivered files, the delivery archive and exported tables."""
