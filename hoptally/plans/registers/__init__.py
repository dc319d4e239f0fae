"""Registers: last-write-wins integer values, reconstructed from their request log."""
