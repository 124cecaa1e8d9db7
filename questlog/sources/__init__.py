"""Reading the model tables, parsing landed payloads and writing table versions."""
