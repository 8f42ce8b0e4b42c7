"""Match soundtracks to movies and group related movies."""
