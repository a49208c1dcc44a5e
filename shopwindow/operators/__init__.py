"""Reusable DataFrame operators that know nothing about sales or films."""
