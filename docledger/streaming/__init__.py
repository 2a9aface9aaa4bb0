"""Structured Streaming versions of shredding, segment revenue, change screening and admission."""
