"""Jobs that flatten, import, export and deduplicate the stored documents."""
