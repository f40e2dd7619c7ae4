FROM ${currency_rates_with_inverse}
