"""Reading stored tables and landed payloads, decoding feeds, planning requests."""
