"""Composed plans: Silver and Gold builds, refresh jobs, semantic layer, analyses, models."""
