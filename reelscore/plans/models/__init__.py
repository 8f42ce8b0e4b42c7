"""Statistical and predictive models for movies and their albums."""
