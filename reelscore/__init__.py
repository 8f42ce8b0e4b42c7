"""Spark jobs that find, store, clean and analyse the soundtrack albums of a film catalog."""
