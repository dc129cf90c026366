"""Read-only sales reports."""
