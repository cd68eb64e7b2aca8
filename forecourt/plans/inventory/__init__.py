"""Dealer vehicle inventory: stock feeds, the inventory table and product exports."""
