"""Structured Streaming jobs that keep stored tables up to date.

Data may arrive arbitrarily late, so state is kept in the stored tables instead of a watermarked state store.
Every job converges to the same result as its batch equivalent, however the input is split, ordered or replayed.
"""
