"""The general domain: calendar, country and exchange-rate reference data shared by the other domains."""
