"""Reusable DataFrame operators: ledger preparation, customer-day running totals and calendars."""
