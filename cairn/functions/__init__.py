"""Column helpers: calendar parts, ids, formatting, timestamps and script decoding."""
