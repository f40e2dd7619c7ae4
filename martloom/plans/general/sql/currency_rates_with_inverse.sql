SELECT * EXCLUDE (is_reversed) FROM ${directed_quotes}
