"""Batch and streaming readers for bookings and topics."""
