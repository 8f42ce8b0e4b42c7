"""Column expressions for titles, dates, albums, JSON documents and numbers."""
