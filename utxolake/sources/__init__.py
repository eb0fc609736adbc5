"""Typed readers for the landed feed and the exported lake."""
