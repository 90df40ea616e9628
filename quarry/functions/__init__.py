"""Column functions: text rules, the hashed encoder, HTML and URL helpers."""
