"""Pipelines that load source data into the star schema and maintain it."""
