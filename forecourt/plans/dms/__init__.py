"""Dealer management systems: repair orders, vehicle sales and service appointments."""
