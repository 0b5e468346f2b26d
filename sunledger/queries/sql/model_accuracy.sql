SELECT
    plant_id,
    model,
    n_test,
    round(mae_kw::DECIMAL(38, 8), 1)::DOUBLE AS mae_kw,
    round((100 * nmae)::DECIMAL(38, 8), 1)::DOUBLE AS nmae_pct,
    round(bias_kw::DECIMAL(38, 8), 1)::DOUBLE AS bias_kw,
    round(r2::DECIMAL(38, 10), 3)::DOUBLE AS r2,
    round(gamma_estimate::DECIMAL(38, 11), 4)::DOUBLE AS gamma_per_degc,
    n_test_days,
    test_days
FROM model_validation
