"""Views that run individual steps of the larger jobs over full tables, for data inspection and debugging."""
