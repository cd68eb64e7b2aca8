"""Service bookings made through a scheduling vendor."""
