SELECT * FROM plant_losses
