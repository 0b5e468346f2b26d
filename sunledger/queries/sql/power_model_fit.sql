SELECT plant_id, n_rows, b1, b2, gamma_estimate
FROM regression_fits
WHERE purpose = 'all days'
