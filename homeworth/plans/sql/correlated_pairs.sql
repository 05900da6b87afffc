SELECT * EXCLUDE (is_high) FROM $correlation_matrix WHERE is_high
