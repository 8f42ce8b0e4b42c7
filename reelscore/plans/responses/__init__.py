"""Jobs that parse the raw album service response log and derive popularity history from it."""
