SELECT * FROM daily_energy
