"""Payroll reports that combine workforce data with finance data or exchange rates."""
