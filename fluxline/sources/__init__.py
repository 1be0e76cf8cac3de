"""Readers, decoders and encoders for the landed topic, commands and scoring requests."""
