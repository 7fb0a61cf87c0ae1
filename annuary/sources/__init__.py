"""Data ingestion: planning requests, downloading, and decoding responses and flat feeds."""
