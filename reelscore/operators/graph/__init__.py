"""Graph algorithms implemented with DataFrame joins and aggregations."""
