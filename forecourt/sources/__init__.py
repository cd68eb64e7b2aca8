"""Readers for partner data: raw tables, the landing zone and dealer links."""
