"""Reading landed logs and decoding their payloads."""
