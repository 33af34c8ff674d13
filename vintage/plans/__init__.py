"""Dataflows that chain operators with reads, writes and gates."""
