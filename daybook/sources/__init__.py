"""Readers and decoders for every format in which order events are delivered."""
