"""Structured Streaming versions of the silver documents and the monthly balance."""
